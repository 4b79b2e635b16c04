"""Best-fit packing of documents into training sequences of a fixed length."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.texts import map_texts, texts_of
from shopfloor.llm.word_ids import packed, read_vocabulary, word_ids
from shopfloor.llm.work_tables import written


def token_pieces(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Token ids of every document with an end id, cut into pieces of at most ``capacity`` tokens.

    Columns: doc_id, piece (from 0), start (ids of the document before it),
    length, ids (little-endian unsigned 32-bit). Only longer documents are cut.
    A null text counts as empty and gives a piece that holds the end id alone.
    """
    vocabulary = read_vocabulary(tokenizer_file)
    end, width = packed([end_id]), 4 * capacity

    def make():
        words = word_ids(vocabulary)

        def pieces(text: bytes | None):
            ids = words.encode(text or b"") + end
            for piece, at in enumerate(range(0, len(ids), width)):
                part = ids[at : at + width]
                yield piece, at // 4, len(part) // 4, part

        return pieces

    fields = [("piece", "int"), ("start", "long"), ("length", "long"), ("ids", "binary")]
    return map_texts(texts_of(docs), fields, make)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item positions: longest item first, each into the fullest bin that still takes it.

    ``open_bins[r]`` holds the bins with r tokens left and bit r of ``free``
    tells whether there are any, so finding the bin takes no search.
    """
    bins: list[list[int]] = []
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = free >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            found = open_bins[left].pop()
            if not open_bins[left]:
                free ^= 1 << left
            bins[found].append(item)
        else:
            left, found = capacity, len(bins)
            bins.append([item])
        left -= length
        if left:
            open_bins[left].append(found)
            free |= 1 << left
    return bins


def pack(
    items: DataFrame, capacity: int = 4096, nearly_full: float = 0.995, items_per_task: int = 50_000
) -> DataFrame:
    """Place items with a ``length`` into as few sequences of ``capacity`` as best fit finds.

    Every partition packs its own items and lets nearly full bins go. The
    underfull rest enters the next round as items of its own, dealt over fewer
    partitions, until one partition holds the rest or merging no longer helps.
    A bin holds at most ``capacity`` items, so its row stays small, and no task
    gets more than about ``items_per_task`` of them.

    Returns the items with sequence_id (any number) and offset (gapless from 0);
    columns of these names in ``items`` are replaced. Items with a null length,
    or one outside 1 to ``capacity``, are an error.
    """
    items = items.drop("sequence_id", "offset")
    valid = F.col("length").between(1, capacity)
    item = F.struct(
        *[F.when(valid, F.col(c)).otherwise(F.raise_error(F.lit("length outside 1 to capacity"))).alias(c)
          if c == "length" else F.col(c) for c in items.columns]
    )
    bins = items.select(F.col("length").cast("long").alias("fill"), F.array(item).alias("members"))
    schema = T.StructType([T.StructField("fill", T.LongType()), T.StructField("members", bins.schema["members"].dataType)])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        fill = table["fill"].to_numpy()
        found = best_fit(fill, capacity)
        order = np.array([i for b in found for i in b])
        members = table["members"].combine_chunks().take(pa.array(order))
        starts = np.concatenate([[0], np.cumsum([len(b) for b in found])])
        totals = np.add.reduceat(fill[order], starts[:-1])
        offsets = members.offsets.to_numpy()[starts].astype(np.int32)
        whole = pa.ListArray.from_arrays(pa.array(offsets), members.values)
        for at in range(0, len(found), 5000):
            yield pa.RecordBatch.from_arrays([pa.array(totals[at : at + 5000]), whole[at : at + 5000]], names=["fill", "members"])

    full = F.col("fill") >= math.ceil(nearly_full * capacity)
    closed, rest = bins.where(full), bins.where(~full)
    before, count = None, rest.count()
    while count and (before is None or count < 0.9 * before):
        tasks = math.ceil(count / items_per_task)
        dealt = rest.repartition(tasks, F.xxhash64(F.col("members")[0], F.lit(tasks)))
        packed_bins = written(dealt.mapInArrow(merge, schema), "packed-bins")
        closed = closed.unionByName(packed_bins.where(full))
        rest = packed_bins.where(~full)
        before, count = count, rest.count() if tasks > 1 else 0
    return laid_out(closed.unionByName(rest), items)


def laid_out(bins: DataFrame, items: DataFrame) -> DataFrame:
    """One row per item from the bins' member lists, with its sequence and its place there."""
    schema = T.StructType([*items.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(1)
            items = members.flatten()
            sizes = np.diff(members.offsets.to_numpy())
            lengths = items.field("length").to_numpy()
            ends = np.cumsum(lengths)
            first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            offsets = ends - lengths - np.repeat((ends - lengths)[first], sizes) if len(lengths) else ends
            sequence = np.repeat(batch.column(0).to_numpy(), sizes)
            columns = [items.field(i) for i in range(items.type.num_fields)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offsets)], names=schema.names)

    return bins.select(F.monotonically_increasing_id().alias("sequence_id"), "members").mapInArrow(lay, schema)


def packed_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096) -> DataFrame:
    """Where each piece of each document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Only these numbers travel between the rounds; the checksum of a piece's ids
    lets a later job that writes the sequences prove that it has the same ids.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(written(pieces, "token-pieces"), capacity)
