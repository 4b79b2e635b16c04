"""Run a Python function over every whole text of a table, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}
FLUSH_ROWS = 2000
FLUSH_BYTES = 8_000_000


def batch_of(rows: list[tuple], fields: list[tuple[str, str]]) -> pa.RecordBatch:
    """An Arrow batch of row tuples; ``fields`` gives (name, Spark type) of each column."""
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), type=ARROW_TYPES[kind]) for c, (_, kind) in zip(columns, fields)],
        names=[name for name, _ in fields],
    )


def ddl(fields: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in fields)


def texts_of(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The two columns that the operators read: doc_id long, text as UTF-8 bytes.

    Other columns are left out, so none of them can clash with result columns.
    """
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))


def rebuilt(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The table whose columns the struct ``row`` holds, with another text.

    A column n_chars, where there is one, follows the text.
    """
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[(new[c] if c in new else F.col("row").getField(c)).alias(c) for c in columns])


def map_texts(
    texts: DataFrame,
    fields: list[tuple[str, str]],
    make: Callable[[], Callable[[bytes | None], Iterable[tuple]]],
) -> DataFrame:
    """For each row of (doc_id, text) the rows that a function gives for its text.

    ``make`` runs once in each task and returns that function; its tuples hold
    the values of ``fields``, which follow doc_id in the result. Rows leave in
    small batches, so a task never holds the results of a whole partition.
    """
    out = [("doc_id", "long"), *fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            ids = batch.column(0).to_pylist()
            values = batch.column(1)
            for i, doc in enumerate(ids):
                text = values[i].as_py()
                size += len(text or b"")
                for row in function(text):
                    rows.append((doc, *row))
                if len(rows) >= FLUSH_ROWS or size >= FLUSH_BYTES:
                    yield batch_of(rows, out)
                    rows, size = [], 0
        if rows:
            yield batch_of(rows, out)

    return texts.mapInArrow(run, ddl(out))


def by_size(batch: pa.RecordBatch, most: int = 8_000_000, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``most`` bytes each, so that long texts don't add up."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_numpy().astype("int64")
    part = (sizes.cumsum() - sizes) // most
    start = 0
    while start < batch.num_rows:
        stop = int(part.searchsorted(part[start], side="right"))
        yield batch.slice(start, stop - start)
        start = stop
