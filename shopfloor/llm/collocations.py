"""Phrases whose words stand together more often than apart, mined by set-oriented joins.

The occurrences of all phrases of one length form a relation of piece, position
and phrase, sorted and written as a table. Joining it with itself on the piece
and the next position gives the occurrences of phrases that are one word
longer. These are counted by phrase in a shuffle, and only occurrences of
frequent phrases make up the next relation.

Occurrences never leave the document they stand in: a row holds those of one
document, so the join merges two sorted lists within a task. What tells the
tasks which phrases are frequent is a bit table of limited size. Where it is
too small for all of them, rare phrases pass as well; they are counted and
dropped again, which costs time but changes no result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.hashing import BASE, mixed
from shopfloor.llm.texts import by_size
from shopfloor.llm.work_tables import written

UNKNOWN = "und"
# A piece ends at each of these; a tab separates words like a space.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
LINES = bytes.maketrans(PIECE_ENDS + b"\t", b"\n" * len(PIECE_ENDS) + b" ")
SLICE_BYTES = 2_000_000
# Phrases or words that a task adds up before it passes them on.
MOST_CODES = 4_000_000
MOST_WORDS = 400_000
# Bits for each frequent phrase, and bits (as a power of two) and parts of the whole table.
BITS_EACH = 16
MAX_BITS = 29
PARTS = 16
# Positions fit delta encoding, and frequent phrases a large dictionary.
COMPACT = {"parquet.writer.version": "PARQUET_2_0", "parquet.dictionary.page.size": str(8 << 20)}


def pieces_of(text: bytes | None) -> list[list[bytes]]:
    """The words of each piece of a text, with A to Z in lower case."""
    return [piece.split() for piece in (text or b"").lower().translate(LINES).split(b"\n")]


def word_codes(words: list[bytes], langs: np.ndarray) -> np.ndarray:
    """A 64-bit code of each word in its language."""
    flat = np.empty(len(words), dtype=object)
    flat[:] = words
    return mixed(pd.util.hash_array(flat, categorize=False).astype(np.uint64) ^ langs)


def lang_codes(langs: list[str]) -> np.ndarray:
    return mixed(pd.util.hash_array(np.array(langs, dtype=object), categorize=False).astype(np.uint64)) if langs else np.zeros(0, np.uint64)


def count_words(texts: DataFrame) -> DataFrame:
    """lang, word, its code and n, how often it occurs in the language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}
        for batch in chain.from_iterable(by_size(b, SLICE_BYTES) for b in batches):
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                found.setdefault(lang, Counter()).update(chain.from_iterable(pieces_of(text.as_py())))
            if sum(map(len, found.values())) >= MOST_WORDS:
                yield from flush(found)
                found = {}
        yield from flush(found)

    def flush(found: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counts in found.items():
            words = list(counts)
            codes = word_codes(words, lang_codes([lang])).view(np.int64)
            columns = [pa.array([lang] * len(words), pa.string()), pa.array(words, pa.binary()), pa.array(codes), pa.array(list(counts.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "code", "n"])

    counted = texts.mapInArrow(count, "lang string, word binary, code long, n long")
    return counted.groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))


class FrequentCodes:
    """A bit table that has a bit set for each frequent code and few others."""

    def __init__(self, codes: DataFrame):
        """``codes`` has one column ``code``; its size decides the table's, up to 2**MAX_BITS bits."""
        self.bits = bits = min(MAX_BITS, max(10, math.ceil(math.log2(BITS_EACH * codes.count() + 1))))
        size = (1 << bits) // PARTS

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts: dict[int, np.ndarray] = {}
            for batch in batches:
                at = (batch["code"].to_numpy().view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
                for part in np.unique(at // size).tolist():
                    parts.setdefault(part, np.zeros(size, dtype=bool))[at[at // size == part] % size] = True
            packed = [np.packbits(flags).tobytes() for flags in parts.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array(packed, pa.binary())], names=["part", "flags"])

        dealt = codes.select("code", F.shiftrightunsigned("code", 60).alias("part")).repartition(PARTS, "part")
        self.flags = np.zeros((PARTS, size // 8), dtype=np.uint8)
        for row in dealt.mapInArrow(mark, "part int, flags binary").collect():
            self.flags[row["part"]] = np.frombuffer(row["flags"], dtype=np.uint8)
        self.flags = self.flags.ravel()

    def has(self, codes: np.ndarray) -> np.ndarray:
        at = codes >> np.uint64(64 - self.bits)
        return (self.flags[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


def lists(values: np.ndarray, rows: np.ndarray, count: int, kind: pa.DataType) -> pa.ListArray:
    """One list for each of ``count`` rows; ``rows`` says in ascending order which row a value belongs to."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(count + 1)), pa.int32()), pa.array(values, kind))


def word_occurrences(texts: DataFrame, frequent: FrequentCodes) -> DataFrame:
    """``at`` and ``phrase`` of each document: positions and codes of its frequent words, in order.

    Between two pieces one position is left out, so neighbours are always of one piece.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(by_size(b, SLICE_BYTES) for b in batches):
            words: list[bytes] = []
            sizes, counts = [], []
            for text in batch["text"]:
                pieces = pieces_of(text.as_py())
                sizes.extend(map(len, pieces))
                counts.append(len(pieces))
                words.extend(chain.from_iterable(pieces))
            row_of_piece = np.repeat(np.arange(len(counts)), counts)
            piece = np.repeat(np.arange(len(sizes)), sizes)
            row = row_of_piece[piece]
            at = np.arange(len(words)) + piece
            first = np.append(at, 0)[np.searchsorted(row, np.arange(len(counts)))]
            codes = word_codes(words, lang_codes(batch["lang"].to_pylist())[row])
            kept = np.nonzero(frequent.has(codes))[0]
            place = at[kept] - first[row[kept]]
            yield pa.RecordBatch.from_arrays(
                [lists(place, row[kept], len(counts), pa.int32()), lists(codes[kept].view(np.int64), row[kept], len(counts), pa.int64())], names=["at", "phrase"]
            )

    return texts.mapInArrow(find, "at array<int>, phrase array<long>")


def merged(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """The join of occurrences with those at the next position: row, position, new code, left and right phrase."""
    at = pa.compute.list_flatten(batch["at"]).to_numpy()
    codes = pa.compute.list_flatten(batch["phrase"]).to_numpy().view(np.uint64)
    row = np.repeat(np.arange(batch.num_rows), pa.compute.list_value_length(batch["at"]).to_numpy())
    left = np.nonzero((at[1:] == at[:-1] + 1) & (row[1:] == row[:-1]))[0]
    longer = mixed(mixed(codes[left] * BASE) + codes[left + 1])
    return row[left], at[left], longer, codes[left], codes[left + 1]


def count_longer(occurrences: DataFrame) -> DataFrame:
    """code and n of every phrase one word longer than those of ``occurrences``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(merged(batch)[2])
            if sum(map(len, held)) >= (MOST_CODES if batch is not None else 1):
                codes, n = np.unique(np.concatenate(held), return_counts=True)
                held = []
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], names=["code", "n"])

    return occurrences.select("at", "phrase").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def longer_occurrences(occurrences: DataFrame, frequent: FrequentCodes) -> DataFrame:
    """The occurrences of frequent phrases one word longer.

    ``code``, ``left`` and ``right`` list the phrases that a task meets for the
    first time, each with the two shorter phrases that it was joined from.
    """
    longs = ["code", "left", "right"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, dtype=np.uint64)
        for batch in batches:
            row, at, codes, *parts = merged(batch)
            kept = np.nonzero(frequent.has(codes))[0]
            row, at, codes, parts = row[kept], at[kept], codes[kept], [p[kept] for p in parts]
            new, where = np.unique(codes, return_index=True)
            unseen = ~np.isin(new, known)
            new, where = new[unseen], where[unseen]
            known = np.concatenate([known, new])
            once = np.zeros(len(new), dtype=np.int64)
            columns = [lists(at, row, batch.num_rows, pa.int32()), lists(codes.view(np.int64), row, batch.num_rows, pa.int64())]
            columns += [lists(values.view(np.int64), once, batch.num_rows, pa.int64()) for values in (new, *(p[where] for p in parts))]
            yield pa.RecordBatch.from_arrays(columns, names=["at", "phrase", *longs])

    return occurrences.select("at", "phrase").mapInArrow(join, "at array<int>, phrase array<long>, " + ", ".join(f"{name} array<long>" for name in longs))


def described(counts: DataFrame, occurrences: DataFrame, shorter: DataFrame) -> DataFrame:
    """Frequent phrases with their language, words, and the counts and codes of their parts.

    ``heads`` counts the first one, two and more words, ``tails`` all but the first
    one, two and more; ``inside`` has the codes of all shorter phrases of two or
    more words in it.
    """
    parts = occurrences.select(F.explode(F.arrays_zip("code", "left", "right")).alias("p")).select("p.*").groupBy("code").agg(F.first("left").alias("left"), F.first("right").alias("right"))
    left, right = (
        shorter.select(F.col("code").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("lang", "phrase", "n", "heads", "tails", "inside", "words")]) for side in ("left", "right")
    )
    own = F.when(F.col("left_words") > 1, F.array("left", "right")).otherwise(F.array().cast("array<long>"))
    return counts.join(parts, "code").join(left, "left").join(right, "right").select(
        "code",
        F.col("left_lang").alias("lang"),
        F.concat_ws(" ", "left_phrase", F.substring_index("right_phrase", " ", -1)).alias("phrase"),
        "n",
        F.concat("left_heads", F.array("left_n")).alias("heads"),
        F.concat(F.array("right_n"), "right_tails").alias("tails"),
        F.array_distinct(F.concat(own, "left_inside", "right_inside")).alias("inside"),
        (F.col("left_words") + 1).alias("words"),
    )


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to ``longest`` words that occur ``least`` times or more in a language, and (lang, n) of all words.

    Occurrences may overlap and lie within one piece of a text; see ``described``
    for the columns. Rows without a language count as ``und``, null texts as
    empty. Two different phrases of 2**64 are taken as one with a chance of one
    in 2**64 a pair.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text"))
    words = written(count_words(texts), "word-counts")
    none = F.array().cast("array<long>")
    level = words.where(F.col("n") >= least).select(
        "code", "lang", F.decode("word", "UTF-8").alias("phrase"), "n", none.alias("heads"), none.alias("tails"), none.alias("inside"), F.lit(1).alias("words")
    )
    found = level
    occurrences = written(word_occurrences(texts, FrequentCodes(level.select("code"))), "occurrences", COMPACT)
    for _ in range(2, longest + 1):
        counts = written(count_longer(occurrences).where(F.col("n") >= least), "phrase-counts")
        occurrences = written(longer_occurrences(occurrences, FrequentCodes(counts.select("code"))), "occurrences", COMPACT)
        level = written(described(counts, occurrences, level), "phrases")
        found = found.union(level)
    return found, words.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, most: int = 2000, covered: int = 80) -> DataFrame:
    """The ``most`` phrases of each language whose parts occur most seldom without each other.

    A phrase of two or more words occurs a times. Each place to cut it gives two
    parts, which occur l and r times, and the score 2,000,000 * a / (l + r),
    rounded down; the lowest score counts, of equal ones that of the shortest
    first part. A phrase is left out if a longer frequent one that contains it
    occurs at least ``covered`` percent as often.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score,
    with the best score first, then the larger a, then phrases in the order of their bytes.
    """
    phrases, totals = frequent_phrases(docs, longest, least)
    longer = phrases.where("words > 2").select(F.explode("inside").alias("code"), "n").groupBy("code").agg(F.max("n").alias("longer"))
    exact = "cast({} as decimal(20, 0))"
    candidates = phrases.where("words > 1").join(longer, "code", "left").where(
        F.expr(f"longer is null or 100 * {exact.format('longer')} < {covered} * {exact.format('n')}")
    )
    cut = F.expr(
        f"""array_min(transform(heads, (l, i) -> named_struct(
            'score', 2000000 * {exact.format('n')} div ({exact.format('l')} + {exact.format('tails[i]')}), 'cut', i, 'l', l, 'r', tails[i])))"""
    )
    scored = candidates.select("lang", "phrase", F.col("n").alias("a"), cut.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best_first = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
