"""Text quality from how well a public vocabulary fits a document.

A tokenizer trained on natural text splits it into few, long and varied tokens.
Text that it splits much finer, spells out in bytes, or turns into a few tokens
over and over, is not the language that it seems to be. What is usual differs by
language, so each language has its own bands, taken from the different texts of
the whole corpus.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shopfloor.llm.hashing import mixed, rolling, word_hashes
from shopfloor.llm.texts import batch_of, by_size, ddl
from shopfloor.llm.word_ids import MAX_WORDS, packed, vocabulary_path
from shopfloor.llm.work_tables import written

PIECE_VOCABULARY = "piece_bpe_32k.model"
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
MEASURES = ["chars_per_token", "byte_share", "evenness"]
# Token entropy, as a share of its maximum, falls by about this much each time a text doubles in length.
ENTROPY_FALL = 0.05
FIELDS = [
    ("doc_id", "long"),
    ("lang", "string"),
    ("n_words", "long"),
    ("word_chars", "long"),
    ("n_symbols", "long"),
    ("n_dup_lines", "long"),
    ("n_repeat_words", "long"),
    ("n_tokens", "long"),
    ("chars_per_token", "double"),
    ("byte_share", "double"),
    ("entropy", "double"),
]
MEASURED = [*FIELDS, ("script", "string"), ("version", "long")]


class PieceIds(dict):
    """From a word, as UTF-8 bytes, to its packed token ids; filled on demand."""

    def __init__(self, model: bytes):
        super().__init__()
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.vocab_size())])

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        ids = self[word] = packed(self.pieces.encode(word.decode()))
        return ids


@lru_cache(maxsize=2)
def piece_ids(model: bytes) -> PieceIds:
    return PieceIds(model)


def repeated_words(texts: list[bytes | None], window: int = 5) -> np.ndarray:
    """Words of each text inside ``window``-word windows that occur twice or more in that text."""
    words, counts = word_hashes(texts)
    row = np.repeat(np.arange(len(counts)), counts)
    hashes = rolling(words, window)
    if not len(hashes):
        return np.zeros(len(counts), dtype=np.int64)
    inside = np.nonzero(row[: len(hashes)] == row[window - 1 :])[0]
    keys = mixed(hashes[inside] ^ mixed(row[inside].astype(np.uint64) + np.uint64(1)))
    _, found, times = np.unique(keys, return_inverse=True, return_counts=True)
    starts = inside[times[found] > 1]
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + window, -1)
    return np.bincount(row[np.cumsum(cover)[:-1] > 0], minlength=len(counts))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def script(text: str) -> str | None:
    """The script of most distinct letters of a text, as named by Unicode."""
    names = [unicodedata.name(c, "").split(" ")[0] for c in sorted(set(text)) if c.isalpha()]
    return max(sorted(set(names)), key=names.count) if names else None


def measure_texts(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Counts and vocabulary measures of every whole text; see ``judge_texts``."""
    with open(vocabulary_path(vocabulary_file, PIECE_VOCABULARY), "rb") as file:
        model = file.read()
    language = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = piece_ids(model)
        for batch in chain.from_iterable(map(by_size, batches)):
            texts = [text or b"" for text in batch["text"].to_pylist()]
            rows = []
            columns = (batch[name].to_pylist() for name in ("doc_id", "lang", "version"))
            for doc, lang, version, text, repeats in zip(*columns, texts, repeated_words(texts)):
                words, letters = text.split(), script(text.decode())
                tokens = np.frombuffer(b"".join(map(ids.__getitem__, words)), dtype="<u4")
                chars = len(text.decode()) - sum(text.count(c) for c in SPACES)
                chars_per_token = byte_share = entropy = None
                if len(tokens) > 1:
                    share = np.unique(tokens, return_counts=True)[1] / len(tokens)
                    chars_per_token = chars / len(tokens)
                    byte_share = float(ids.is_byte[tokens].mean())
                    entropy = float(-(share * np.log2(share)).sum() / np.log2(len(tokens)))
                rows.append(
                    (doc, lang or letters, len(words), chars, sum(text.count(c) for c in SYMBOLS), repeated_lines(text),
                     int(repeats), len(tokens), chars_per_token, byte_share, entropy, letters, version)
                )
            yield batch_of(rows, MEASURED)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), language.alias("lang"), F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(measure, ddl(MEASURED))


def judge_texts(
    docs: DataFrame,
    vocabulary_file: str | None = None,
    width: float = 2.0,
    least_words: int = 10,
    most_repeated: int = 20,
    least_texts: int = 20,
) -> DataFrame:
    """One row per input row with its counts, measures, base_failed and kept.

    base_failed: fewer than ``least_words`` words, or more than ``most_repeated``
    percent of them in repeated five-word windows. Among the other texts, those
    of one language and one length class (by powers of two of their tokens)
    are alike, and the middle half of each measure sets its band; copies count
    once. A text is rejected if its characters per token or its token entropy,
    adjusted for length, lies further below the band than ``width`` times the
    band's height, or its share of byte tokens as far above. A margin of 5 %
    always remains.

    A class with fewer than ``least_texts`` different texts, or whose median text
    would be rejected by the band of its whole language, has that band instead.
    A language with as few texts has the band of its script. In a script with as
    few, only the entropy is judged, by the band of all texts: how finely the
    vocabulary splits such a script is not known.

    The language is ``lang`` where given, else the text's script. A null text
    counts as empty and fails; a text of one token has no measures and is judged
    by the base rules alone. Other columns are ignored.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = written(
        measure_texts(docs, vocabulary_file)
        .withColumn("base_failed", failed)
        .withColumn("length_class", F.log2(F.col("n_tokens") + 1).cast("int"))
        .withColumn("evenness", F.col("entropy") + ENTROPY_FALL * F.log2("n_tokens")),
        "fertility",
    )
    groups = ["lang", "script", "length_class"]
    different = measured.where("not base_failed and n_tokens > 1").select(*groups, "version", *MEASURES).distinct()

    def bands(name: str, *keys: str) -> DataFrame:
        quartiles = F.struct(*[F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(m) for m in MEASURES])
        usual = different.groupBy(*[F.col(key).alias(f"{name}_{key}") for key in keys]).agg(F.count("*").alias("texts"), quartiles.alias(name))
        return (usual.where(F.col("texts") >= least_texts) if keys else usual).drop("texts")

    def outside(values: Callable[[str], Column], band: Column) -> Column:
        def margin(m: str, least: Column) -> Column:
            return F.greatest(width * (band[m][2] - band[m][0]), least)

        low = [F.coalesce(values(m) < band[m][0] - margin(m, 0.05 * band[m][0]), F.lit(False)) for m in ("chars_per_token", "evenness")]
        return low[0] | low[1] | F.coalesce(values("byte_share") > band["byte_share"][2] + margin("byte_share", F.lit(0.05)), F.lit(False))

    usual = different.select(*groups).distinct().crossJoin(bands("overall"))
    for name, keys in (("of_class", ["lang", "length_class"]), ("of_lang", ["lang"]), ("of_script", ["script"])):
        usual = usual.join(bands(name, *keys), reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(f"{name}_{key}")) for key in keys]), "left")
    own, wider = F.col("of_class"), F.coalesce("of_lang", "of_script")
    unknown = F.lit(None).cast("array<double>")
    entropy_only = F.struct(unknown.alias("chars_per_token"), unknown.alias("byte_share"), F.col("overall.evenness").alias("evenness"))
    band = F.coalesce(F.when(~outside(lambda m: own[m][1], wider), own), wider, entropy_only)
    usual = usual.select(*[F.col(key).alias(f"of_{key}") for key in groups], band.alias("band"))
    judged = measured.join(usual, reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(f"of_{key}")) for key in groups]), "left")
    rejected = outside(F.col, F.col("band"))
    return judged.withColumn("kept", ~F.col("base_failed") & ~rejected).select(*[name for name, _ in FIELDS], "base_failed", "kept")
