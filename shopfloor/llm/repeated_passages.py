"""Removal of passages that an earlier document already has, word for word.

Every window of a fixed number of words gets a Rabin-Karp hash. Windows meet
their equals in a Spark shuffle and each one that also starts in a document of
smaller id is marked; marked windows next to each other merge into maximal
intervals of words, which are then cut.

The windows travel in runs. Each window's anchor is the smallest hash among its
short word groups, so neighbouring windows mostly share it and equal windows
always do. A run is one row, dealt by its anchor, that holds six bytes a window.
Before the shuffle a task settles what it can see itself: of equal windows in
its batch only those of the smallest document go on, so a passage that a third
of the corpus repeats costs one row a batch, not one a document.

A line that many documents share can be the anchor of very many windows. Anchors
with more windows than a task should hold are found by counting, and their
windows travel one by one, each dealt by its own hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.hashing import later_owners, mixed, rolling, rolling_min, word_hashes
from shopfloor.llm.texts import by_size

GROUP_WORDS = 8
RUN_BYTES = 6
# Bytes of text whose windows a task holds at once; each needs about 25 times as much.
SLICE_BYTES = 2_000_000
# Windows that a task compares at once.
HELD_WINDOWS = 500_000
# Partitions of the shuffle; more would burden Spark's driver. Their size doesn't matter, as tasks work through them in order.
MOST_PARTITIONS = 20_000
INTERVALS = "doc_id long, version int, start long, stop long"


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, version (a hash of the text) and the text as bytes.

    The version tells rows with the same doc_id but different texts apart.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version"), F.col("text").cast("binary").alias("text"))


def window_runs(texts: DataFrame, window: int, crowded: np.ndarray) -> DataFrame:
    """Runs of windows that may repeat, and (without hashes) intervals known to repeat.

    Windows of the anchors in ``crowded`` are runs of their own, with their hash
    as anchor and no bytes in ``hashes``.
    """
    groups = max(1, min(GROUP_WORDS, window))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(by_size(b, SLICE_BYTES) for b in batches):
            batch = batch.filter(batch.column(0).is_valid())
            batch = batch.take(np.argsort(batch.column(0).to_numpy(), kind="stable"))
            words, counts = word_hashes(batch.column(2).to_pylist())
            hashes = rolling(words, window)
            if not len(hashes):
                continue
            anchors = rolling_min(rolling(words, groups), window - groups + 1)
            ends = np.cumsum(counts)
            row = np.repeat(np.arange(len(counts)), counts)[: len(hashes)]
            inside = np.nonzero(np.arange(len(hashes)) + window <= ends[row])[0]
            hashes, anchors, row = hashes[inside], anchors[inside], row[inside]
            place = inside - (ends - counts)[row]
            repeated, _ = later_owners(hashes, batch.column(0).to_numpy()[row])
            if not len(hashes):
                continue
            new = np.ones(len(hashes), dtype=bool)
            new[1:] = (np.diff(place) != 1) | (np.diff(row) != 0) | np.diff(repeated)
            new[1:] |= ~repeated[1:] & (np.diff(anchors) != 0)
            alone = ~repeated & np.isin(anchors, crowded)
            new |= alone
            anchors = np.where(alone, hashes, anchors)
            first = np.nonzero(new)[0]
            size = np.diff(np.append(first, len(hashes)))
            known = repeated[first]
            data = hashes[~alone].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :RUN_BYTES].tobytes()
            bounds = np.append(0, np.cumsum(np.where(alone[first], 0, size))).astype(np.int32) * RUN_BYTES
            packed = pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
            at = pa.array(row[first])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(at),
                    batch.column(1).take(at),
                    pa.array(place[first]),
                    pa.array(place[first] + size),
                    pa.array(np.where(known, hashes[first], anchors[first]).view(np.int64)),
                    pa.compute.if_else(pa.array(known), pa.scalar(None, pa.binary()), packed),
                ],
                names=["doc_id", "version", "start", "stop", "anchor", "hashes"],
            )

    return texts.mapInArrow(runs, f"{INTERVALS}, anchor long, hashes binary")


def crowded_anchors(runs: DataFrame, most: int) -> np.ndarray:
    """Anchors of more than ``most`` windows. All windows are counted, so there is at most one for each ``most`` of them."""
    windows = runs.where(F.col("hashes").isNotNull()).groupBy("anchor").agg(F.sum(F.col("stop") - F.col("start")).alias("windows"))
    return windows.where(F.col("windows") > most).select("anchor").toArrow()["anchor"].to_numpy().view(np.uint64)


def later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Intervals of window starts whose windows also start in a smaller document.

    Runs come in order of anchor and doc_id. They are compared as soon as enough
    anchors are complete, so a task never holds its whole partition.
    """
    held, windows = [], 0
    owner = (None, None)
    for batch in batches:
        yield batch.filter(pa.compute.is_null(batch["hashes"])).select(range(4))
        length = pa.compute.binary_length(batch["hashes"])
        alone = batch.filter(pa.compute.equal(length, 0))
        if alone.num_rows:
            anchors, docs = alone["anchor"].to_numpy(), alone["doc_id"].to_numpy()
            new = np.append(anchors[0] != owner[0], np.diff(anchors) != 0)
            first = np.maximum.accumulate(np.where(new, np.arange(len(docs)), -1))
            owners = np.where(first < 0, docs[0] if new[0] else owner[1], docs[first])
            yield alone.filter(pa.array(docs > owners)).select(range(4))
            owner = anchors[-1], owners[-1]
        runs = batch.filter(pa.compute.greater(length, 0))
        if not runs.num_rows:
            continue
        held.append(runs)
        windows += pa.compute.sum(length).as_py() // RUN_BYTES
        if windows > HELD_WINDOWS:
            table = pa.Table.from_batches(held).combine_chunks()
            anchors = table["anchor"].to_numpy()
            complete = int(np.searchsorted(anchors, anchors[-1]))
            yield from later_in_runs(table.slice(0, complete))
            held = table.slice(complete).to_batches()
            windows = pa.compute.sum(pa.compute.binary_length(table["hashes"].slice(complete))).as_py() // RUN_BYTES
    if held:
        yield from later_in_runs(pa.Table.from_batches(held))


def later_in_runs(runs: pa.Table) -> Iterator[pa.RecordBatch]:
    """The same for all runs of some anchors."""
    if not runs.num_rows:
        return
    runs = runs.take(np.argsort(runs["doc_id"].to_numpy(), kind="stable")).combine_chunks()
    size = runs["stop"].to_numpy() - runs["start"].to_numpy()
    row = np.repeat(np.arange(len(size)), size)
    data = np.zeros((len(row), 8), dtype=np.uint8)
    data[:, :RUN_BYTES] = np.frombuffer(b"".join(runs["hashes"].to_pylist()), dtype=np.uint8).reshape(-1, RUN_BYTES)
    keys = mixed(data.view("<u8").ravel() ^ mixed(runs["anchor"].to_numpy().view(np.uint64))[row])
    repeated, _ = later_owners(keys, runs["doc_id"].to_numpy()[row])
    place = np.arange(len(row)) - (np.cumsum(size) - size)[row] + runs["start"].to_numpy()[row]
    marked = np.nonzero(repeated)[0]
    if not len(marked):
        return
    new = np.ones(len(marked), dtype=bool)
    new[1:] = (np.diff(marked) != 1) | (np.diff(row[marked]) != 0)
    first = np.nonzero(new)[0]
    last = np.append(first[1:], len(marked)) - 1
    found = runs.take(pa.array(row[marked[first]]))
    yield from pa.table(
        {
            "doc_id": found["doc_id"],
            "version": found["version"],
            "start": pa.array(place[marked[first]]),
            "stop": pa.array(place[marked[last]] + 1),
        }
    ).to_batches()


def repeated_intervals(docs: DataFrame, window: int = 50, task_bytes: int = 8_000_000, most_windows: int = 1_000_000) -> DataFrame:
    """doc_id, version and ``intervals`` of word positions that an earlier document already has.

    The intervals of a document are in order of their starts and may overlap.
    Windows of an anchor that has more than ``most_windows`` are dealt one by one.
    Two different windows of 2**64 are taken as equal with a chance of one in
    2**64 a pair that meets in a task.
    """
    texts = keyed(docs)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    crowded = crowded_anchors(window_runs(texts, window, np.zeros(0, dtype=np.uint64)), most_windows)
    partitions = min(max(1, math.ceil(total / task_bytes)), MOST_PARTITIONS)
    runs = window_runs(texts, window, crowded).repartition(partitions, "anchor").sortWithinPartitions("anchor", "doc_id")
    found = runs.mapInArrow(later_windows, INTERVALS)
    interval = F.struct("start", (F.col("stop") + window - 1).alias("stop"))
    return found.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(interval)).alias("intervals"))


def without_repeats(docs: DataFrame, window: int = 50, keep_layout: bool = False) -> DataFrame:
    """Every document without the words of windows that also start in a document of smaller id.

    Returns ``row`` (a struct of all other columns of ``docs``, whatever their
    names), n_words, n_removed and kept: the remaining words joined by one
    space, or null for a null text. With ``keep_layout`` a text that loses nothing
    stays as it is. Windows are judged on the input, not on what
    is left. Rows without doc_id, and texts shorter than a window, stay whole;
    rows with the same doc_id don't remove each other's words.
    """
    others = [docs[c] for c in docs.columns if c != "text"]
    schema = T.StructType(
        [
            T.StructField("row", T.StructType([docs.schema[c] for c in docs.columns if c != "text"])),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("kept", T.StringType()),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(by_size(b, SLICE_BYTES) for b in batches):
            words_all, removed_all, kept_all = [], [], []
            for text, intervals in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or b"").split()
                keep = words
                if intervals.is_valid:
                    mask = np.ones(len(words), dtype=bool)
                    for interval in intervals.as_py():
                        mask[interval["start"] : interval["stop"]] = False
                    keep = [words[i] for i in np.nonzero(mask)[0]]
                words_all.append(len(words))
                removed_all.append(len(words) - len(keep))
                whole = keep_layout and len(keep) == len(words)
                kept_all.append((text.as_py() if whole else b" ".join(keep)).decode() if text.is_valid else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words_all, pa.int64()), pa.array(removed_all, pa.int64()), pa.array(kept_all, pa.string())],
                names=schema.names,
            )

    rows = docs.select(
        F.struct(*others).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version"), F.col("text").cast("binary").alias("text")
    )
    joined = rows.join(repeated_intervals(docs, window), ["doc_id", "version"], "left")
    return joined.select("row", "text", "intervals").mapInArrow(cut, schema)
