"""Alignment of two tokenizers' tokens over the same bytes.

Every token is an interval of byte offsets. All intervals of both tokenizers
are sorted by start, and a running maximum of their ends shows where nothing
reaches across: there both tokenizers end a token, and a group ends. Within a
group the intervals that overlap are expanded into pairs.

Two tokens that end together differ by a prefix only, one is a suffix of the
other. The vocabularies alone therefore bound how many different pairs a corpus
can hold, and the table of their counts never grows beyond that.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.byte_bpe import SPLIT_PATTERN
from shopfloor.llm.texts import by_size, texts_of
from shopfloor.llm.word_ids import read_vocabulary, vocabulary_path
from shopfloor.llm.work_tables import written

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
SLICE_BYTES = 1_000_000
INTS = pa.list_(pa.int32())


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@dataclass
class Alignment:
    """The tokens of several texts in a row, and how they align.

    ``a_group`` and ``b_group`` number each token's group, ``a_ends`` and
    ``b_ends`` are byte offsets over all texts, and ``a_at`` and ``b_at`` give the
    positions of the tokens of every overlapping pair. ``a_counts``, ``b_counts``
    and ``group_counts`` say how many belong to each text.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    a_at: np.ndarray
    b_at: np.ndarray
    a_counts: np.ndarray
    b_counts: np.ndarray
    group_counts: np.ndarray


class TokenPair:
    """A byte-level BPE vocabulary (A) and a sentencepiece model (B)."""

    def __init__(self, vocabulary: str, model: bytes):
        letters = byte_letters()
        tokens = json.loads(vocabulary)
        special = {t["content"] for t in tokens.get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in token): i for token, i in tokens["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(pieces)
        ]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.a_sizes[list(ranks.values())] = [len(t) for t in ranks]
        self.b_sizes = np.array([len(p) for p in self.b_bytes])
        self.pairs = self.possible_pairs(ranks)

    def possible_pairs(self, ranks: dict[bytes, int]) -> np.ndarray:
        """Codes of all id pairs of which one token is a suffix of the other, in order."""
        same: dict[bytes, list[int]] = {}
        for i, piece in enumerate(self.b_bytes):
            same.setdefault(piece, []).append(i)
        of_b = [(ranks[p[k:]], i) for p, ids in same.items() for k in range(len(p)) if p[k:] in ranks for i in ids]
        of_a = [(a, i) for t, a in ranks.items() for k in range(1, len(t)) for i in same.get(t[k:], ())]
        a, b = np.array(of_b + of_a, dtype=np.int64).reshape(-1, 2).T
        return np.unique(self.code(a, b))

    def code(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.astype(np.int64) * len(self.b_bytes) + b

    def tokens(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """Both tokenizers' ids of a space and the text; none where the tokens don't spell exactly that."""
        none = np.zeros(0, dtype=np.int64)
        if not text:
            return none, none
        whole = text.decode(errors="replace")
        pieces = self.b.encode(whole)
        if b"".join(map(self.b_bytes.__getitem__, pieces)) != b" " + text:
            return none, none
        return self.a.encode_to_numpy(" " + whole, disallowed_special=()).astype(np.int64), np.array(pieces, dtype=np.int64)

    def align(self, texts: list[bytes | None]) -> Alignment:
        both = [self.tokens(text) for text in texts]
        a_ids, b_ids = (np.concatenate([np.zeros(0, dtype=np.int64), *ids]) for ids in zip(*both)) if both else (np.zeros(0, dtype=np.int64),) * 2
        a_counts, b_counts = (np.array([len(pair[i]) for pair in both], dtype=np.int64) for i in (0, 1))
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        a_starts, b_starts = a_ends - self.a_sizes[a_ids], b_ends - self.b_sizes[b_ids]
        starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
        # Both sides are in order already, so one key sorts them in a single merge.
        order = np.lexsort((starts,))
        reach = np.maximum.accumulate(ends[order])
        new = np.ones(len(order), dtype=np.int64)
        new[1:] = starts[order][1:] >= reach[:-1]
        group = np.empty(len(order), dtype=np.int64)
        group[order] = np.cumsum(new) - 1
        first = np.searchsorted(b_ends, a_starts, side="right")
        overlaps = np.searchsorted(b_starts, a_ends, side="left") - first
        a_at = np.repeat(np.arange(len(a_ids)), overlaps)
        b_at = np.arange(len(a_at)) - np.repeat(np.cumsum(overlaps) - overlaps - first, overlaps)
        a_group, b_group = group[: len(a_ids)], group[len(a_ids) :]
        done = np.append(0, a_group + 1)[np.cumsum(a_counts)]
        return Alignment(a_ids, b_ids, a_ends, b_ends, a_group, b_group, a_at, b_at, a_counts, b_counts, np.diff(done, prepend=0))


@lru_cache(maxsize=2)
def token_pair(vocabulary: str, model: bytes) -> TokenPair:
    """The worker's own pair of tokenizers, kept from task to task."""
    return TokenPair(vocabulary, model)


def read_pair(a_path: str | None, b_path: str | None) -> tuple[str, bytes]:
    with open(vocabulary_path(b_path, PIECE_MODEL), "rb") as file:
        return read_vocabulary(a_path, BYTE_VOCABULARY), file.read()


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """The values in a row cut into one list for each count."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values, pa.int32()))


def aligned_tokens(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Both tokenizers' tokens of every text, their groups, and the pairs that overlap.

    Returns doc_id; a_ids and b_ids; a_group and b_group, each token's group
    from 0; and a_at and b_at, the positions of the tokens of each overlapping
    pair. Both tokenizers read a space and the text, and the strings of special
    tokens as plain text. One row for each input row; a text that is null, empty
    or not spelled byte for byte by both (the piece model reads U+2581 as a
    space) has empty lists.
    """
    vocabulary, model = read_pair(a_path, b_path)
    names = ["a_ids", "b_ids", "a_group", "b_group", "a_at", "b_at"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(vocabulary, model)
        for batch in chain.from_iterable(by_size(b, SLICE_BYTES) for b in batches):
            found = pair.align([text.as_py() for text in batch["text"]])
            text_of_a = np.repeat(np.arange(batch.num_rows), found.a_counts)
            overlaps = np.bincount(text_of_a[found.a_at], minlength=batch.num_rows)
            before = [np.cumsum(n) - n for n in (found.a_counts, found.b_counts, found.group_counts)]
            columns = [
                lists(found.a_ids, found.a_counts),
                lists(found.b_ids, found.b_counts),
                lists(found.a_group - np.repeat(before[2], found.a_counts), found.a_counts),
                lists(found.b_group - np.repeat(before[2], found.b_counts), found.b_counts),
                lists(found.a_at - np.repeat(before[0], overlaps), overlaps),
                lists(found.b_at - np.repeat(before[1], overlaps), overlaps),
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", *names])

    return texts_of(docs).mapInArrow(align, "doc_id long, " + ", ".join(f"{name} array<int>" for name in names))


def group_digests(found: Alignment, largest: int) -> list[str]:
    """For each text a SHA-256 of its groups: ``a1,a2|b1;a3|b2,b3`` with decimal ids; '' without tokens.

    All ids are below ``largest``.
    """
    a_last = np.append(found.a_group[1:] != found.a_group[:-1], True)[: len(found.a_ids)]
    b_last = np.append(found.b_group[1:] != found.b_group[:-1], True)[: len(found.b_ids)]
    # Within a group all A tokens come before the B tokens.
    a_place = np.arange(len(found.a_ids)) + np.searchsorted(found.b_group, found.a_group, side="left")
    b_place = np.arange(len(found.b_ids)) + np.searchsorted(found.a_group, found.b_group, side="right")
    texts = numerals(largest)
    parts = np.empty(len(a_place) + len(b_place), dtype=object)
    parts[a_place] = texts[found.a_ids, np.where(a_last, 1, 0)]
    parts[b_place] = texts[found.b_ids, np.where(b_last, 2, 0)]
    stops = np.cumsum(found.a_counts + found.b_counts).tolist()
    return [
        hashlib.sha256(b"".join(parts[start:stop].tolist())[:-1]).hexdigest() if stop > start else "" for start, stop in zip([0, *stops], stops)
    ]


@lru_cache(maxsize=1)
def numerals(count: int) -> np.ndarray:
    """Each number below ``count`` as decimal digits followed by a comma, a bar or a semicolon."""
    return np.array([[b"%d," % i, b"%d|" % i, b"%d;" % i] for i in range(count)], dtype=object)


def alignment_statistics(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """How well two tokenizers agree on every text, and how usual its token pairs are in the corpus.

    Returns doc_id, n_a, n_b, n_groups; n_links (pairs of tokens that end
    together), n_best (links whose pair is the most frequent one of its B token
    in the corpus, ties included), count_sum (the corpus counts of all links) and
    groups_sha256. One row for each input row; a text without tokens
    has zeros and an empty digest.
    """
    vocabulary, model = read_pair(a_path, b_path)
    pair = token_pair(vocabulary, model)
    fields = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(vocabulary, model)
        for batch in chain.from_iterable(by_size(b, SLICE_BYTES) for b in batches):
            found = pair.align([text.as_py() for text in batch["text"]])
            together = found.a_ends[found.a_at] == found.b_ends[found.b_at]
            a_at, b_at = found.a_at[together], found.b_at[together]
            links = np.searchsorted(pair.pairs, pair.code(found.a_ids[a_at], found.b_ids[b_at]))
            text_of_a = np.repeat(np.arange(batch.num_rows), found.a_counts)
            per_text = np.bincount(text_of_a[a_at], minlength=batch.num_rows)
            counts = [pa.array(n, pa.int64()) for n in (found.a_counts, found.b_counts, found.group_counts)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *counts, pa.array(group_digests(found, max(len(pair.a_sizes), len(pair.b_sizes))), pa.string()), lists(links, per_text)],
                names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"],
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(pa.compute.list_flatten(batch["links"]).to_numpy(), minlength=size)
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["pair", "n"])

    size = len(pair.pairs)
    # A dictionary of all pairs fits this page, so a link takes about two bytes.
    aligned = written(texts_of(docs).mapInArrow(align, fields), "token-alignment", {"parquet.dictionary.page.size": str(8 * size)})
    counted = aligned.select("links").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(size, dtype=np.int64)
    counts[[row["pair"] for row in counted]] = [row["n"] for row in counted]
    of_b = pair.pairs % len(pair.b_bytes)
    highest = np.zeros(len(pair.b_bytes), dtype=np.int64)
    np.maximum.at(highest, of_b, counts)
    best = counts == highest[of_b]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch["links"]
            flat = pa.compute.list_flatten(links).to_numpy()
            n_links = pa.compute.list_value_length(links).to_numpy().astype(np.int64)
            stops = np.cumsum(n_links)
            sums = [np.append(0, np.cumsum(values[flat], dtype=np.int64)) for values in (best, counts)]
            added = [pa.array(s[stops] - s[stops - n_links]) for s in sums]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(n_links), *added, batch["groups_sha256"]],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )

    return aligned.mapInArrow(add, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
