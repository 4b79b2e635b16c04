"""Phrases against a count of all word sequences in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shopfloor.llm import collocations
from tests.llm.samples import documents

# Made-up words, some of them odd.
WORDS = ["the", "The", "of", "in", "é", "É", "new", "york", "\x1cx", "a\x00", "-"]
SAYINGS = ["new york", "in the end of", "The é", "york of new", "of the new york"]


def plain(rows: list[tuple], longest: int, least: int, most: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    result = set()
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in phrases.items():
            inside = any(100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in phrases.items() if len(q) > len(p))
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if not inside:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        result |= {(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)}
    return result


@pytest.mark.parametrize(("longest", "least", "most", "most_codes"), [(4, 5, 2000, 4_000_000), (3, 2, 7, 50), (4, 400, 9, 50)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, longest, least, most, most_codes):
    monkeypatch.setattr(collocations, "MOST_CODES", most_codes)
    rng = random.Random(9)
    rows = [
        ("".join(rng.choice([*WORDS, *SAYINGS]) + rng.choice([" "] * 9 + ["\t", "  ", ". ", "\n", "\r\n", ";", "! "]) for _ in range(rng.randrange(40))), rng.choice(["aa", "aa", "bb", None]))
        for _ in range(150)
    ]
    rows += [(None, "aa"), ("", None), ("new york " * 700, "aa"), (" ;. ", "cc")] + [("one and the same text", "bb")] * 9
    docs = spark.createDataFrame([(text, lang, "c", 1) for text, lang in rows], "text string, lang string, phrase string, n int").repartition(4)
    found = [tuple(row) for row in collocations.collocations(docs, longest, least, most).collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows, longest, least, most)


def test_full_bit_table_changes_nothing(spark, monkeypatch):
    docs = documents(spark)
    before = collocations.collocations(docs, least=3).collect()
    monkeypatch.setattr(collocations, "MAX_BITS", 7)
    assert len(before) > 20 and sorted(collocations.collocations(docs, least=3).collect()) == sorted(before)


def test_empty_table(spark):
    assert collocations.collocations(documents(spark).limit(0)).collect() == []
