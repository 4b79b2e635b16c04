"""Small made-up documents, odd ones included, that the tests of this folder share."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, row string, version string, length string, n_tokens string, offset string"


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choice(["the", "an", "er", "on", "é", "st", "Ha", "ou"]) for _ in range(rng.randrange(1, 5))) for _ in range(count)]


def sample_texts(seed: int = 3) -> list[str | None]:
    """Made-up texts: near and exact copies, shared passages, empty, null and long ones."""
    rng = random.Random(seed)
    base, passage = words(rng, 160), words(rng, 60)
    texts: list[str | None] = [" ".join(words(rng, rng.randrange(0, 90))) for _ in range(12)]
    for edits in (0, 0, 1, 2, 3, 5, 9, 14):
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    for _ in range(4):
        texts.append("\n".join([" ".join(words(rng, 30)), " ".join(passage), " ".join(words(rng, 20))]))
    return [*texts, None, "", "  \n\t ", "one", "two words", "x" * 3000, " ".join(words(rng, 6000)), "a <|endoftext|> b", texts[1], texts[1]]


def documents(spark: SparkSession, texts: list[str | None] | None = None) -> DataFrame:
    """A table of these texts with further columns whose names the operators use themselves."""
    texts = sample_texts() if texts is None else texts
    rows = [(7 * i % 101, text, "en", "r", "v", "l", "n", "o") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df: DataFrame) -> dict:
    rows = df.collect()
    found = {row["doc_id"]: row for row in rows}
    assert len(found) == len(rows)
    return found
