"""Language, vocabulary fit and personal data."""

from __future__ import annotations

import random
import re

from shopfloor.llm import fertility, language_codes, sanitise
from tests.llm.samples import by_id, documents

# Made-up words of two invented languages.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ö", "ver"], "cc": ["que", "é", "ai", "les"]}


def invented(rng: random.Random, lang: str, count: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(count))


def test_held_out_languages_are_recognised(spark):
    rng = random.Random(6)
    rows = [(i, invented(rng, lang, 5 + i % 30), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "bb"), (902, invented(rng, "cc", 9), None)], "doc_id long, text string, lang string")
    held_out = language_codes.held_out_rows()
    found = by_id(language_codes.predict_languages(docs, language_codes.learn(docs.where(~held_out))))
    unseen = {row["doc_id"]: row["lang"] for row in docs.where(held_out & (language_codes.F.col("doc_id") < 900)).collect()}
    assert len(unseen) > 20
    assert sum(found[doc]["lang_pred"] == lang for doc, lang in unseen.items()) >= 0.95 * len(unseen)
    assert [found[900][1:3], found[901][1:3], found[902]["lang_pred"]] == [("und", 0.0), ("und", 0.0), "cc"]
    assert all(0 <= row["score"] <= 1 for row in found.values())


def test_codewords_differ_in_many_bits():
    for languages in (2, 4, 9, 60):
        code = language_codes.codewords(languages)
        apart = (code.shape[1] - code @ code.T) // 2
        assert min(apart[i, j] for i in range(languages) for j in range(i)) >= 3


def test_nothing_learned_means_unknown(spark):
    docs = documents(spark)
    model = language_codes.learn(docs.limit(0))
    assert {row["lang_pred"] for row in language_codes.predict_languages(docs, model).collect()} == {"und"}


def test_text_counts_equal_plain_counts(spark):
    docs = documents(spark)
    rows = by_id(fertility.judge_texts(docs))
    for row in docs.collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} if len(words) < 500 else None
        found = rows[row["doc_id"]]
        assert (found["n_words"], found["word_chars"]) == (len(words), sum(map(len, words)))
        assert found["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        if covered is not None:
            assert found["n_repeat_words"] == len(covered)
            assert found["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (found["base_failed"] and found["kept"])


def test_text_unlike_its_language_is_rejected(spark):
    rng = random.Random(8)
    plain = "time people water world house school night story place light river music paper money family market".split()
    rows = [(i, " ".join(rng.choices(plain, k=90 + i % 9) + [str(rng.randrange(999))]), "en") for i in range(80)]
    junk = " ".join("".join(rng.choices("qxzjkvw", k=7)) for _ in range(22))
    found = by_id(fertility.judge_texts(spark.createDataFrame([*rows, (99, junk, "en")], "doc_id long, text string, lang string"), least_words=5, most_repeated=100))
    assert not found[99]["kept"]
    assert all(found[i]["kept"] for i in range(80))


def test_copies_and_rare_classes_do_not_set_their_own_bands(spark):
    rng = random.Random(8)
    easy = "time people water world house school night story place light river music paper money family market".split()
    harder = easy[:8] + "quokka fjordic zephyrs gnocchi sphinxes vortexes".split()
    varied = [" ".join(rng.choices(easy, k=90 - i // 4) + rng.choices(harder, k=i // 4)) for i in range(80)]
    # Made-up junk: alone in its length class, alone in its language, and most of a length class.
    junk = [" ".join("".join(rng.choices("qxzjkvw", k=7)) for _ in range(n)) for n in (400, 22, *[180] * 22)]
    rows = [(i, text, "en") for i, text in enumerate(varied)] + [(100 + i, varied[0], "en") for i in range(300)]
    rows += [(1000 + i, text, "xx" if i == 1 else "en") for i, text in enumerate(junk)]
    found = by_id(fertility.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most_repeated=100))
    assert all(found[i]["kept"] for i in range(80))
    assert not any(found[1000 + i]["kept"] for i in range(len(junk)))


PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def plain_spans(text: str) -> list[str]:
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            good = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match[0].split(".")) if kind == "ip" else True,
                "card": 14 <= len(digits) <= 19 and sanitise.passes_luhn(digits.encode()),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((match.start(), order, f"{kind}:{match.start()}:{match.end()}"))
    return [span for _, _, span in sorted(found)]


def test_personal_data_equals_plain_patterns():
    rng = random.Random(9)
    # Made-up addresses and numbers.
    texts = ["é a.b@c-d.example.com, +1 (202) 555-0143", "4111 1111 1111 1111 and 10.0.0.256 10.0.0.255", "x@y.z@a.b"]
    texts += ["".join(rng.choice("a.@-1+ 2(é%4") for _ in range(rng.randrange(25))) for _ in range(5000)]
    for text in texts:
        assert sanitise.in_characters(text.encode(), sanitise.personal_spans(text.encode())) == plain_spans(text), text


def test_words_that_reveal_an_address_are_masked(spark):
    rng = random.Random(10)

    def word() -> str:
        return "".join(rng.choices("bcdfgaeiou", k=6))

    # A made-up nickname that stands next to one made-up address in different texts.
    rows = [(i, " ".join([word(), word(), "zorblax", "zo@mail.example.com", word(), word()])) for i in range(5)]
    rows += [(10 + i, " ".join([word(), "and", word()])) for i in range(300)]
    rows += [(900, "zorblax and friends"), (901, None), (902, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as version", "2 as spans", "3 as row", "0L as n_chars")
    found = by_id(sanitise.find_personal_data(docs))
    assert found[900]["terms"] == ["term:0:7"] and found[900]["base"] == []
    assert found[0]["n_email"] == 1 and len(found[0]["terms"]) == 1
    assert not any(found[10 + i]["terms"] for i in range(300))
    clean = sanitise.without_personal_data(docs)
    assert clean.columns == docs.columns
    texts = {row["doc_id"]: row["text"] for row in clean.collect()}
    assert texts[900] == "<term> and friends" and "<term> <email>" in texts[0]
    assert (texts[901], texts[902], texts[10]) == (None, "", rows[5][1])


def test_names_in_a_fixed_line_or_far_from_the_address_are_masked(spark):
    rng = random.Random(12)

    def text(count: int) -> str:
        return " ".join("".join(rng.choices("bcdfgaeiou", k=6)) for _ in range(count))

    # Made-up names and addresses: in the same line of each text, at the other end of it, and in copies of one text.
    rows = [(i, f"{text(9)}\nwrite to zorblax at zo@mail.example.com or call\n{text(9)}") for i in range(6)]
    rows += [(10 + i, f"quimbly {text(80)} qu@mail.example.com") for i in range(6)]
    rows += [(20 + i, "vexolin vx@mail.example.com same words") for i in range(4)]
    rows += [(100 + i, f"{text(2)} write to or call at same words {text(2)}") for i in range(300)]
    rows += [(900, "zorblax met quimbly and vexolin")]
    found = by_id(sanitise.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[900]["terms"] == ["term:0:7", "term:12:19"]
    assert not any(found[100 + i]["terms"] for i in range(300))


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    assert fertility.judge_texts(none).count() == 0
    assert sanitise.find_personal_data(none).count() == 0
