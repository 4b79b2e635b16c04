"""Language identification with error-correcting output codes.

Each language gets a codeword of bits. One binary classifier per bit tells from
a text's letter n-grams whether the text's language has that bit set, and the
codeword nearest to all answers, weighted by how sure they are, gives the
language. Codewords are far apart, so a few wrong bits change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.texts import map_texts, texts_of

UNKNOWN = "und"
BUCKETS = 1 << 14
# ASCII letters in lower case, bytes of other letters as they are, all else a space.
LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def gram_counts(text: bytes) -> np.ndarray:
    """How often each bucket's one- to four-byte letter groups occur in a whole text."""
    letters = b" " + b" ".join(text.decode().lower().encode().translate(LETTERS).split()) + b" "
    code = np.frombuffer(letters, dtype=np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    gram = np.zeros(len(code), dtype=np.uint32)
    for size in (1, 2, 3, 4):
        gram = gram[: len(code) - size + 1] * np.uint32(257) + code[size - 1 :]
        mixed = (gram + np.uint32(size)) * np.uint32(2654435761)
        counts += np.bincount(mixed >> np.uint32(18), minlength=BUCKETS)
    return counts


def has_letter(text: bytes | None) -> bool:
    return text is not None and any(map(str.isalpha, text.decode()))


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of -1 and 1 for each language: of many random codes the one whose closest rows are furthest apart.

    Every bit splits the languages; the number of bits grows with their logarithm.
    """
    bits = max(7, 10 * int(np.ceil(np.log2(max(2, languages)))) - 5)
    draw = np.random.default_rng(seed)
    best, distance = None, -1
    for _ in range(200):
        code = np.where(draw.random((languages, bits)) < 0.5, -1, 1)
        for bit in np.nonzero(np.abs(code.sum(axis=0)) == languages)[0] if languages > 1 else []:
            code[draw.integers(languages), bit] *= -1
        apart = (bits - code @ code.T) // 2 + bits * np.eye(languages, dtype=int)
        if apart.min() > distance:
            best, distance = code, apart.min()
    return best


@dataclass
class LanguageCodes:
    """Languages, their codewords and, per bit, the weight of each n-gram bucket."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, text: bytes | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether two codewords are nearly as close."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, True
        counts = gram_counts(text)
        used = np.nonzero(counts)[0]
        margins = (counts[used] @ self.weights[used]) / counts.sum()
        # A wrong bit costs more the surer its classifier is.
        loss = np.exp(-4 * self.code * margins).sum(axis=1)
        order = np.argsort(loss, kind="stable")
        closeness = np.exp(-(loss - loss[order[0]]))
        score = float(1 / closeness.sum())
        near = len(order) > 1 and loss[order[1]] - loss[order[0]] < 0.02 * len(self.code[0])
        return self.languages[order[0]], score, bool(near)


def learn(docs: DataFrame, lang: str = "lang") -> LanguageCodes:
    """Fit the bit classifiers on every row of ``docs`` with a text and a language.

    Tasks add up their n-gram counts by language, so a few thousand numbers per
    language and task are shuffled and one row per language reaches the driver.
    A bit's classifier weighs an n-gram by its log odds between the languages
    with and without the bit, each language counting the same. Without a single
    such row the model has no languages.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, text in zip(batch["lang"].to_pylist(), batch["text"]):
                counts = gram_counts(text.as_py())
                totals[name] = totals[name] + counts if name in totals else counts
        for name, counts in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * BUCKETS), pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(counts)], names=["lang", "bucket", "n"]
            )

    labelled = docs.select(F.col(lang).cast("string").alias("lang"), F.col("text").cast("binary").alias("text")).dropna()
    sums = labelled.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    by_language = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("bucket", "n"))).alias("counts"))
    rows = sorted(by_language.select("lang", "counts.n").collect())
    languages = [row["lang"] for row in rows if sum(row["n"])]
    if not languages:
        return LanguageCodes([], np.zeros((0, 1)), np.zeros((BUCKETS, 1)))
    counts = np.array([row["n"] for row in rows if sum(row["n"])], dtype=np.float64)
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    with_bit, without = (code == 1).T.astype(float), (code == -1).T.astype(float)
    odds = (with_bit @ shares + 1e-9) / with_bit.sum(axis=1, keepdims=True).clip(1)
    against = (without @ shares + 1e-9) / without.sum(axis=1, keepdims=True).clip(1)
    return LanguageCodes(languages, code, np.log(odds / against).T)


def held_out_rows(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by a checksum of their ids, that learning must not see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predict_languages(docs: DataFrame, model: LanguageCodes) -> DataFrame:
    """doc_id, lang_pred, score and ambiguous for every whole text.

    One row for each input row. ``und`` with score 0 stands for a null text or
    one without any letter, and for every text if nothing was learned.
    """
    fields = [("lang_pred", "string"), ("score", "double"), ("ambiguous", "boolean")]
    return map_texts(texts_of(docs), fields, lambda: lambda text: [model.predict(text)])


def recognised(docs: DataFrame, model: LanguageCodes) -> DataFrame:
    """The rows of ``docs`` whose text has one clear language, with all their columns.

    A model that learned nothing, because no row had both a text and a language,
    can't tell languages apart: it keeps all rows.
    """
    if not model.languages:
        return docs
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py() for text in batch.column(place))
            clear = [not model.predict(text.encode() if text is not None else None)[2] for text in texts]
            yield batch.filter(pa.array(clear, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
