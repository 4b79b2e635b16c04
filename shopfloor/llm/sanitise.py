"""Find personal data, and the words that give it away.

Addresses and numbers are found by their form. In the same texts stand words that
can reveal them even when they are masked: a nickname that only ever appears with
one mail address names its owner anywhere. How much a word tells about an entity
is measured over the whole corpus, as the share of the entity's information that
the word carries, and words above a threshold are personal data too.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.texts import batch_of, by_size, ddl, rebuilt
from shopfloor.llm.work_tables import written

KINDS = ["email", "ip", "card", "phone"]
TERM = "term"
LOCAL_PART = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(rb"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# No match can begin inside a run of digits, which keeps long runs cheap.
IP = re.compile(rb"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(rb"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
MARKS = 1 << 20
HELD = 200_000


def digits(text: bytes) -> bytes:
    return bytes(c for c in text if 48 <= c <= 57)


def passes_luhn(number: bytes) -> bool:
    values = [c - 48 for c in number[::-1]]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def personal_spans(text: bytes) -> list[tuple[int, str, int]]:
    """(start, kind, end) in bytes, by start and then by the order of kinds."""
    found = []
    if b"@" in text:
        end = 0
        for match in DOMAIN.finditer(text):
            before = text[end : match.start()]
            start = end + len(before.rstrip(LOCAL_PART))
            if start < match.start():
                found.append((start, 0, match.end()))
                end = match.end()
    for match in IP.finditer(text):
        if all(len(part.lstrip(b"0")) <= 3 and int(part.lstrip(b"0") or b"0") <= 255 for part in match[0].split(b".")):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14 and 14 <= len(number := digits(match[0])) <= 19 and passes_luhn(number):
            found.append((match.start(), 2, match.end()))
    if b"+" in text:
        for match in PHONE.finditer(text):
            if 10 <= len(digits(match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def in_characters(text: bytes, spans: list[tuple[int, str, int]]) -> list[str]:
    """The spans as kind:start:end, counted in characters."""
    places, at, characters = {}, 0, 0
    for place in sorted({p for start, _, end in spans for p in (start, end)}):
        characters += len(text[at:place].decode())
        at, places[place] = place, characters
    return [f"{kind}:{places[start]}:{places[end]}" for start, kind, end in spans]


def entities(text: bytes, spans: list[tuple[int, str, int]]) -> list[str]:
    """The different values of the spans, each after its kind."""
    values = ((kind, text[start:end].lower() if kind == "email" else digits(text[start:end])) for start, kind, end in spans)
    return sorted({f"{kind}:{value.decode()}" for kind, value in values})


def words_outside(text: bytes, spans: list[tuple[int, str, int]]) -> set[bytes]:
    """The different words of a text, those in the spans left out."""
    rest = bytearray(text)
    for start, _, end in spans:
        rest[start:end] = b" " * (end - start)
    return set(WORD.findall(bytes(rest).lower()))


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, version (a hash that tells texts with one doc_id apart) and the text as bytes."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), F.col("text").cast("binary").alias("text"))


def per_text(docs: DataFrame, fields: list[tuple[str, str]], function) -> DataFrame:
    """The rows that ``function`` gives for each text, after its doc_id and version."""
    out = [("doc_id", "long"), ("version", "long"), *fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(by_size(b) for b in batches):
            rows = []
            for doc, version, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                rows += [(doc, version, *row) for row in function(text.as_py() or b"")]
            yield batch_of(rows, out)

    return keyed(docs).mapInArrow(run, ddl(out))


def marks_of(terms: DataFrame, column: str = "term") -> np.ndarray | None:
    """A table of 2**20 flags, set where a term's checksum falls; None if there are no terms.

    It has this size however many terms there are. Tasks use it to pass over
    words that can't be terms; what it lets through is joined exactly.
    """
    places = [row[0] for row in terms.select((F.crc32(F.col(column).cast("binary")) % MARKS).alias("mark")).distinct().collect()]
    if not places:
        return None
    marks = np.zeros(MARKS, dtype=bool)
    marks[places] = True
    return marks


def disclosing_terms(docs: DataFrame, found: DataFrame, threshold: float, support: int) -> DataFrame | None:
    """Words that reveal an entity, or None.

    A word that shares ``support`` or more different texts with an entity
    carries log(P(entity | word) / P(entity)) of the entity's -log P(entity)
    bits. Probabilities are shares of all documents.
    """
    total = found.count()
    near = found.select("version", F.explode("entities").alias("entity"))
    mentioned = near.groupBy("entity").agg(F.count("*").alias("mentions"), F.count_distinct("version").alias("texts"))
    mentioned = written(mentioned.where(F.col("texts") >= support).drop("texts"), "entities")
    known = marks_of(mentioned, "entity")
    if known is None:
        return None
    fields = [("entity", "string"), ("term", "string"), ("n", "long"), ("versions", "array<long>")]

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, bytes], list] = {}

        def summed() -> pa.RecordBatch:
            return batch_of([(entity, word.decode(), n, sorted(versions)) for (entity, word), (n, versions) in counts.items()], fields)

        for batch in batches:
            for version, text in zip(batch.column(1).to_pylist(), batch.column(2)):
                text = text.as_py() or b""
                spans = personal_spans(text)
                own = [entity for entity in entities(text, spans) if known[zlib.crc32(entity.encode()) % MARKS]]
                words = words_outside(text, spans) if own else ()
                for entity in own:
                    for word in words:
                        pair = counts.setdefault((entity, word), [0, set()])
                        pair[0] += 1
                        if len(pair[1]) < support:
                            pair[1].add(version)
                    if len(counts) > HELD:
                        yield summed()
                        counts.clear()
        yield summed()

    pairs = (
        keyed(docs).mapInArrow(together, ddl(fields))
        .groupBy("entity", "term").agg(F.sum("n").alias("together"), F.size(F.array_distinct(F.flatten(F.collect_list("versions")))).alias("texts"))
        .where(F.col("texts") >= support).join(mentioned, "entity")
    )
    pairs = written(pairs, "entity-terms")
    marks = marks_of(pairs)
    if marks is None:
        return None

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}

        def summed() -> pa.RecordBatch:
            return batch_of([(word.decode(), n) for word, n in counts.items()], [("term", "string"), ("n", "long")])

        for batch in batches:
            for text in batch.column(2):
                for word in set(WORD.findall((text.as_py() or b"").lower())):
                    if marks[zlib.crc32(word) % MARKS]:
                        counts[word] = counts.get(word, 0) + 1
                if len(counts) > HELD:
                    yield summed()
                    counts.clear()
        yield summed()

    documents_with = keyed(docs).mapInArrow(candidates, "term string, n long").groupBy("term").agg(F.sum("n").alias("documents"))
    information = -F.log2(F.col("mentions") / total)
    carried = F.log2(F.col("together") / F.col("documents")) + information
    revealing = pairs.join(documents_with, "term").where(carried >= threshold * information).where(information > 0)
    return written(revealing.select("term").distinct(), "terms")


def find_personal_data(docs: DataFrame, threshold: float = 0.95, support: int = 3) -> DataFrame:
    """doc_id, version, n_email, n_ip, n_card, n_phone, base and terms of every whole text.

    ``base`` lists the spans found by form and ``terms`` those of revealing
    words, each as kind:start:end in characters, end exclusive, in order of
    their starts; a revealing word inside a span of ``base`` is not listed again.

    One row for each input row; a null text counts as empty. ``version`` tells
    rows with the same doc_id and different texts apart. Other columns are
    ignored.
    """

    def by_form(text: bytes):
        spans = personal_spans(text)
        kinds = [kind for _, kind, _ in spans]
        yield *map(kinds.count, KINDS), in_characters(text, spans), entities(text, spans)

    counts = [(f"n_{kind}", "long") for kind in KINDS]
    found = written(per_text(docs, [*counts, ("base", "array<string>"), ("entities", "array<string>")], by_form), "personal-data")
    terms = disclosing_terms(docs, found, threshold, support)
    found = found.drop("entities")
    if terms is None or (marks := marks_of(terms)) is None:
        return found.withColumn("terms", F.array().cast("array<string>"))

    def of_terms(text: bytes):
        taken = np.zeros(len(text) + 1, dtype=bool)
        hits = [m for m in WORD.finditer(text.lower()) if marks[zlib.crc32(m[0]) % MARKS]]
        if hits:
            for start, _, end in personal_spans(text):
                taken[start:end] = True
            hits = [m for m in hits if not taken[m.start() : m.end()].any()]
            spans = in_characters(text, [(m.start(), TERM, m.end()) for m in hits])
            yield from ((m[0].decode(), i, span) for i, (m, span) in enumerate(zip(hits, spans)))

    places = per_text(docs, [("term", "string"), ("place", "long"), ("span", "string")], of_terms).distinct()
    spans = places.join(terms, "term").groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("place", "span"))).alias("terms"))
    joined = found.alias("f").join(spans.alias("s"), (F.col("f.doc_id").eqNullSafe(F.col("s.doc_id"))) & (F.col("f.version") == F.col("s.version")), "left")
    return joined.select("f.*", F.coalesce("s.terms.span", F.array().cast("array<string>")).alias("terms"))


def all_spans() -> Column:
    """``base`` and ``terms`` together, by start and then by kind as listed."""
    parts = F.transform(F.concat("base", "terms"), lambda s: F.split(s, ":"))
    order = F.array(*map(F.lit, [*KINDS, TERM]))
    keyed_parts = F.transform(parts, lambda p: F.struct(p[1].cast("long").alias("start"), F.array_position(order, p[0]).alias("kind"), p[2].cast("long").alias("stop")))
    return F.transform(F.array_sort(keyed_parts), lambda p: F.concat_ws(":", F.element_at(order, p["kind"].cast("int")), p["start"], p["stop"]))


def mask(text: str | None, spans: list[str] | None) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    if not text or not spans:
        return text
    parts, at = [], 0
    for kind, start, end in (span.split(":") for span in spans):
        if int(start) >= at:
            parts += [text[at : int(start)], f"<{kind}>"]
        at = max(at, int(end))
    return "".join(parts) + text[at:]


def without_personal_data(docs: DataFrame, threshold: float = 0.95, support: int = 3) -> DataFrame:
    """The same table with personal data and revealing words masked in its texts."""
    spans = find_personal_data(docs, threshold, support).withColumn("spans", all_spans()).where(F.size("spans") > 0)
    spans = spans.select("doc_id", "version", "spans").dropDuplicates(["doc_id", "version"])
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), "text", F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("of"))
    joined = rows.join(spans, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("of") == F.col("version")), "left")
    schema = T.StructType([T.StructField("row", T.StructType([docs.schema[c] for c in others])), T.StructField("masked", T.StringType())])

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(by_size(b) for b in batches):
            texts = [mask(text.as_py(), found.as_py()) for text, found in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=schema.names)

    return rebuilt(joined.select("row", "text", "spans").mapInArrow(masked, schema), docs.columns, F.col("masked"))
