"""Mixing sources: targets against a plain loop, and what the mix takes against the targets."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from shopfloor.llm import source_mix
from tests.llm.samples import by_id, documents


def expected_targets(sizes: dict[str | None, int], most: int = 3) -> dict[str | None, float]:
    """Give out all words by weight; what exceeds a source's limit is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: 1 + i % 3 for i, name in enumerate(names)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[n] for n in full)
        open_weight = sum(weight[n] for n in names if n not in full)
        share = {n: most * sizes[n] if n in full else left * weight[n] / open_weight for n in names}
        over = {n for n in names if n not in full and share[n] > most * sizes[n]}
        if not over:
            return share
        full |= over


def corpus(spark, sizes: dict[str | None, list[int]]):
    rows = [(source, n) for source, counts in sizes.items() for n in counts]
    table = [(i, "w\t" * n if n else random.Random(i).choice(["", None, " \n"]), source, "xy"[i % 2], 0, "t") for i, (source, n) in enumerate(rows)]
    return spark.createDataFrame(table, "doc_id long, text string, source string, lang string, size int, target string").repartition(3)


def test_sources_come_near_their_targets(spark):
    rng = random.Random(4)
    sizes = {name: [rng.choice([0, 1, 3, 8, 40, 41, 300]) for _ in range(count)] for name, count in {"b": 400, "a": 90, None: 60, "é": 5, "": 150, "z": 0}.items()}
    sizes["long"] = [5000, 3, 2, 1, 9, 30, 7, 200]
    docs = corpus(spark, sizes)
    found = by_id(source_mix.mixed_documents(docs))
    assert len(found) == docs.count()
    present = {name: sum(counts) for name, counts in sizes.items() if counts}
    targets = expected_targets(present)
    taken: Counter = Counter()
    for row in docs.collect():
        got = found[row["doc_id"]]
        assert got["size"] == len(re.findall(source_mix.WORD, row["text"] or ""))
        assert got["source_size"] == present[row["source"]]
        assert got["target"] == pytest.approx(targets[row["source"]])
        assert got["taken"] == got["size"] * got["copies"] and 0 <= got["copies"] <= 3
        taken[row["source"]] += got["taken"]
    for name in present:
        smallest = min((n for n in sizes[name] if n), default=0)
        assert abs(taken[name] - targets[name]) <= max(smallest, 1) or name == "long", name
    assert {row["doc_id"]: row["taken"] for row in source_mix.mixed_documents(docs.repartition(5)).collect()} == {doc: row["taken"] for doc, row in found.items()}


def test_languages_keep_their_share(spark):
    rng = random.Random(5)
    docs = corpus(spark, {name: [rng.randrange(1, 60) for _ in range(count)] for name, count in {"a": 300, "b": 200, "c": 90}.items()})
    docs = docs.withColumn("lang", source_mix.F.expr("if(source = 'a' and doc_id % 5 > 0, 'x', lang)"))
    found = by_id(source_mix.mixed_documents(docs, steady=["lang"]))
    before, after, source = defaultdict(int), defaultdict(int), defaultdict(int)
    for row in docs.collect():
        before[row["lang"]] += found[row["doc_id"]]["size"]
        after[row["lang"]] += found[row["doc_id"]]["taken"]
        source[row["source"]] += found[row["doc_id"]]["taken"]
    assert all(after[lang] == pytest.approx(before[lang], rel=0.02) for lang in before)
    assert all(source[row["source"]] == pytest.approx(row["target"], rel=0.01) for row in found.values())


def test_impossible_targets_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "MAX_ROUNDS", 2)
    cells = spark.createDataFrame([("a", 10.0, 50.0)], "source string, words double, target_source double")
    with pytest.raises(ValueError, match="together"):
        source_mix.balanced_rates(cells, ["source"])


def test_no_documents_and_no_words(spark):
    assert source_mix.mixed_documents(documents(spark).limit(0).withColumn("source", source_mix.F.lit("a"))).collect() == []
    rows = source_mix.mixed_documents(corpus(spark, {"a": [0, 0], None: [0]})).collect()
    assert [(row["size"], row["target"], row["taken"]) for row in rows] == [(0, 0.0, 0)] * 3
