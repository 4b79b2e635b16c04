"""Alignment of two tokenizers against plain loops over their libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from shopfloor.llm import token_alignment
from tests.llm.samples import by_id, documents, sample_texts

# Made-up texts with odd characters.
ODD = ["naïve  café\t\n\n x", " lead", "a▁b", "<s> </s> <unk> <0x41>", "日本語のテキスト", "👩‍👩‍👧 ok", "  wide", "1234567 it's", "\x00\x01", "é" * 50, "<|endoftext|>"]


def tokens_with_bytes(text: str, a: Tokenizer, b: sentencepiece.SentencePieceProcessor) -> tuple[list, list]:
    letters = token_alignment.byte_letters()
    coded = a.encode(" " + text, add_special_tokens=False)
    left = [(i, bytes(letters[c] for c in token)) for i, token in zip(coded.ids, coded.tokens)]
    right = []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        right.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    if b"".join(t for _, t in left) != whole or b"".join(t for _, t in right) != whole:
        return [], []
    return left, right


def spans(tokens: list) -> list[tuple[int, int, int]]:
    found, at = [], 0
    for i, data in tokens:
        found.append((i, at, at + len(data)))
        at += len(data)
    return found


def test_statistics_and_pairs_equal_plain_loops(spark):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_VOCABULARY))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_MODEL))
    docs = documents(spark, [*sample_texts(), *ODD])
    both = {row["doc_id"]: tuple(map(spans, tokens_with_bytes(row["text"], a, b) if row["text"] else ([], []))) for row in docs.collect()}
    links = {doc: [(i, j) for i, _, end in left for j, _, stop in right if end == stop] if len(left) < 3000 else together(left, right) for doc, (left, right) in both.items()}
    counts = Counter(link for found in links.values() for link in found)
    highest: dict[int, int] = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))

    rows = by_id(token_alignment.alignment_statistics(docs))
    aligned = by_id(token_alignment.aligned_tokens(docs))
    assert rows.keys() == aligned.keys() == both.keys()
    for doc, (left, right) in both.items():
        ends = sorted({end for *_, end in left} & {end for *_, end in right})
        groups = []
        for start, stop in zip([0, *ends], ends):
            inside = [",".join(str(i) for i, s, e in side if start <= s and e <= stop) for side in (left, right)] if len(left) < 3000 else None
            groups.append(inside and "|".join(inside))
        found = rows[doc]
        assert (found["n_a"], found["n_b"], found["n_groups"], found["n_links"]) == (len(left), len(right), len(ends), len(links[doc]))
        assert found["n_best"] == sum(counts[link] == highest[link[1]] for link in links[doc])
        assert found["count_sum"] == sum(counts[link] for link in links[doc])
        if len(left) < 3000:
            assert found["groups_sha256"] == (hashlib.sha256(";".join(groups).encode()).hexdigest() if left else "")
            pairs = [(i, j) for i, (_, s, e) in enumerate(left) for j, (_, t, f) in enumerate(right) if s < f and t < e]
            assert list(zip(aligned[doc]["a_at"], aligned[doc]["b_at"])) == pairs
            assert [aligned[doc]["a_group"][i] for i, _ in pairs] == [aligned[doc]["b_group"][j] for _, j in pairs]


def together(left: list, right: list) -> list[tuple[int, int]]:
    ends = {stop: j for j, _, stop in right}
    return [(i, ends[end]) for i, _, end in left if end in ends]


def test_empty_table(spark):
    docs = documents(spark).limit(0)
    assert token_alignment.alignment_statistics(docs).collect() == token_alignment.aligned_tokens(docs).collect() == []
