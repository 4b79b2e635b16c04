"""Jaccard join of documents on word n-grams, as a blocked sparse matrix product.

Documents are rows and n-grams are columns of a sparse 0/1 matrix; the product
of two rows is the overlap of two documents. Multiplying all rows is out of the
question, so a bound from the rows' sizes says which products can matter. Two
sets of at most s n-grams that reach the threshold t differ in at most
2s(1 - t)/(1 + t) columns. With the columns cut into more blocks than that, at
least one block is the same in both rows. Rows that share no block are never
multiplied. A block holds several n-grams, one of them rare, so hardly any rows
share one by chance, however common a passage is.

Rows connected by shared blocks form groups. Within a group the product runs
over blocks of rows, adds up the overlap column by column and drops pairs below
the size-derived bound. Only a spanning set of links leaves a task, so groups of
thousands of near copies never turn into all their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.components import connected_components
from shopfloor.llm.hashing import later_owners, mixed, rolling, word_hashes
from shopfloor.llm.texts import by_size, texts_of
from shopfloor.llm.work_tables import written

# Counters of the table that tells common n-grams from rare ones, and the parts it is added up in.
COUNTER_BITS = 21
COUNTERS = 1 << COUNTER_BITS
PARTS = 16
# Bytes of a block's key. Keys that fall together by chance only lead to a product too many.
KEY_BYTES = 5
LONGS = pa.list_(pa.int64())
INTS = pa.list_(pa.int32())
# Stands for the keys that a document needs where only its shared ones are counted.
UNKNOWN = (1 << 31) - 1
# Bytes of text whose n-grams a task holds at once; each needs about 25 times as much.
SLICE_BYTES = 2_000_000


def shingle_sets(texts: list[bytes | None], size: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct ``size``-word shingles of each text.

    A to Z count as lower case. A text of fewer words has its whole sequence as
    its only shingle, one without words has none.
    """
    words, counts = word_hashes([text.lower() if text else None for text in texts])
    hashes = rolling(words, size)
    sets, start = [], 0
    for count in counts.tolist():
        if count >= size:
            sets.append(np.unique(hashes[start : start + count - size + 1]))
        else:
            sets.append(rolling(words[start : start + count], count) if count else hashes[:0])
        start += count
    return sets


def signed_sets(texts: DataFrame, size: int) -> DataFrame:
    """One pass over the texts for two things.

    Rows with a doc_id or n_shingles: each document's set size and a 128-bit
    signature of its set. Rows with a ``part``: counts of all n-grams in a table
    of fixed size, up to 255 in each task, cut into parts.
    """
    names = ["doc_id", "n_shingles", "low", "high", "part", "counts"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.uint8)
        for batch in chain.from_iterable(by_size(b, SLICE_BYTES) for b in batches):
            sets = shingle_sets(batch.column(1).to_pylist(), size)
            if not sets:
                continue
            found, times = np.unique(counter_of(np.concatenate(sets)), return_counts=True)
            counts[found] = np.minimum(counts[found] + times, 255)
            columns = [
                np.array([len(s) for s in sets], dtype=np.int64),
                np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64),
                np.array([mixed(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64),
            ]
            none = [pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns), *none], names=names)
        parts = [part.tobytes() for part in counts.reshape(PARTS, -1)]
        none = [pa.nulls(PARTS, pa.int64())] * 4
        yield pa.RecordBatch.from_arrays([*none, pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], names=names)

    return texts.mapInArrow(sign, "doc_id long, n_shingles long, low long, high long, part int, counts binary")


def counter_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def common_counters(parts: DataFrame) -> np.ndarray:
    """Which counters hold a common n-gram: far more than their share of all counts.

    The table has the same size for any corpus. A rare n-gram that shares the
    counter of a common one counts as common, which costs time but no links.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                values = np.frombuffer(counts.as_py(), dtype=np.uint8).astype(np.uint64)
                sums[part] = sums[part] + values if part in sums else values
        common = [np.packbits(v > 16 + 2 * v.mean()).tobytes() for v in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(common, pa.binary())], names=["part", "common"])

    rows = parts.repartition(PARTS, "part").mapInArrow(add, "part int, common binary").collect()
    return np.unpackbits(np.frombuffer(b"".join(row["common"] for row in sorted(rows)), dtype=np.uint8)).astype(bool)


class Blocks:
    """Column blocks for sets in size classes, each class reaching 1/threshold times as far as the last."""

    def __init__(self, percent: int, common: np.ndarray):
        self.percent, self.common = percent, common
        self.starts = [1]
        while self.starts[-1] < 1 << 40:
            self.starts.append(self.starts[-1] * 100 // percent + 1)

    def keys(self, shingles: np.ndarray) -> tuple[np.ndarray, int]:
        """A key for each block of columns of a set, once for each class its partners can fall in.

        Also returns how many of these keys the set shares with any partner at least.

        A pair belongs to the class of its larger set, so a set keeps keys for
        its own class and the next. There are ``spare`` blocks more than the
        bound asks for, so a pair shares more than ``spare`` blocks. A set with
        at most that many blocks without a rare n-gram leaves these out, as the
        pair shares more than these; any other set keeps all its blocks.
        """
        own = int(np.searchsorted(self.starts, len(shingles), side="right")) - 1
        zero = np.zeros(1, np.uint64)
        sums = np.concatenate([zero, np.cumsum(mixed(shingles))])
        rare = np.concatenate([zero, np.cumsum(~self.common[counter_of(shingles)], dtype=np.uint64)])
        keys, needed = [], []
        for size_class in (own, own + 1):
            largest = self.starts[size_class + 1] - 1
            differing = 2 * largest * (100 - self.percent) // (100 + self.percent)
            spare = min(differing, 1 + differing // 4)
            blocks = differing + 1 + spare
            edges = np.array([i * (1 << 64) // blocks for i in range(1, blocks)], dtype=np.uint64)
            bounds = np.concatenate([[0], np.searchsorted(shingles, edges), [len(shingles)]])
            used = np.nonzero(rare[bounds[1:]] > rare[bounds[:-1]])[0]
            if blocks - len(used) > spare:
                used = np.arange(blocks)
            needed.append(spare + 1 - (blocks - len(used)))
            label = np.uint64(size_class << 40) + used.astype(np.uint64)
            keys.append(mixed(sums[bounds[used + 1]] - sums[bounds[used]] + mixed(label + np.uint64(1))))
        return np.concatenate(keys) >> np.uint64(64 - 8 * KEY_BYTES), min(needed)


def candidate_edges(texts: DataFrame, size: int, percent: int, common: np.ndarray, tasks: int) -> DataFrame:
    """Rows with ``b``: documents ``a`` tied to the smallest document that shares a block with them.

    Rows without ``b``, one for each document ``a``, tell how many keys it shares with
    others (never too few) and how many a partner needs. A document that shares
    fewer has no partner; it only ties others together.

    Equal blocks meet in a shuffle that deals their keys; a row holds all keys
    that a batch of documents sends to one task. A task first ties what it can
    see itself and passes on only the smallest document of each key, so a key
    that many documents share costs one entry a batch.

    Near copies share many keys and would be tied in every task. A document's
    smallest key goes with all its rows: two documents with the same one meet
    where it is dealt, so they need no tie for any other key.

    What the tasks find out about a document goes to one task, its home, in lists
    of all documents with that home, and is added up there.
    """
    blocks = Blocks(percent, common)
    fields = {"task": pa.int32(), "a": LONGS, "b": LONGS, "smallest": LONGS, "counts": LONGS, "keys": pa.binary(), "needed": LONGS}
    found = {"home": pa.int32(), "a": LONGS, "b": LONGS, "shared": INTS, "needed": INTS}

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(by_size(b, SLICE_BYTES) for b in batches):
            batch = batch.filter(batch.column(0).is_valid())
            batch = batch.take(np.argsort(batch.column(0).to_numpy(), kind="stable"))
            ids = batch.column(0).to_numpy()
            sets = [(i, blocks.keys(s)) for i, s in enumerate(shingle_sets(batch.column(1).to_pylist(), size)) if len(s)]
            if not sets:
                continue
            filled = [i for i, _ in sets]
            needed = np.array([n for _, (_, n) in sets])
            keys = np.concatenate([k for _, (k, _) in sets])
            row = np.repeat(filled, [len(k) for _, (k, _) in sets])
            smallest = np.zeros(len(ids), dtype=np.uint64)
            smallest[filled] = [k.min() for _, (k, _) in sets]
            later, first = later_owners(keys, ids[row])
            within = np.bincount(row[later | np.isin(keys, keys[later])], minlength=len(ids))[filled]
            needs = {"task": [ids[0] % tasks], "a": [ids[filled]], "counts": [within], "needed": [needed]}
            tied = np.unique(np.stack([ids[row[later]], first[later]], axis=1), axis=0)
            ties = {"task": [ids[0] % tasks], "a": [tied[:, 0]], "b": [tied[:, 1]]}

            keys, row = keys[~later], row[~later]
            order = np.argsort(keys % np.uint64(tasks), kind="stable")
            keys, row = keys[order], row[order]
            task = (keys % np.uint64(tasks)).astype(np.int32)
            # A piece is what one document sends to one task.
            piece = starts((task.astype(np.int64) * len(ids)) + row)
            counts = np.diff(np.append(piece, len(keys)))
            dealt = starts(task[piece])
            data = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()
            edges = np.append(piece[dealt], len(keys)) * KEY_BYTES
            sent = {
                "task": task[piece[dealt]],
                "a": lists(ids[row[piece]], dealt),
                "smallest": lists(smallest[row[piece]].view(np.int64), dealt),
                "counts": lists(counts, dealt),
                "keys": [data[i:j] for i, j in zip(edges[:-1], edges[1:])],
            }
            for columns in (ties, needs, sent):
                rows = len(columns["task"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[name], kind) if name in columns else pa.nulls(rows, kind) for name, kind in fields.items()], names=list(fields)
                )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        ties = table.filter(pa.compute.is_valid(table["b"]))
        yield sent_home(*(pa.compute.list_flatten(ties[name]).to_numpy() for name in ("a", "b")))
        needs = table.filter(pa.compute.is_valid(table["needed"]))
        own, within, needed = (pa.compute.list_flatten(needs[name]).to_numpy() for name in ("a", "counts", "needed"))
        yield sent_home(own, None, within, needed)
        table = table.filter(pa.compute.is_valid(table["keys"]))
        ids, smallest, counts = (pa.compute.list_flatten(table[name]).to_numpy() for name in ("a", "smallest", "counts"))
        whole = np.zeros((int(counts.sum()), 8), dtype=np.uint8)
        whole[:, :KEY_BYTES] = np.frombuffer(b"".join(table["keys"].to_pylist()), dtype=np.uint8).reshape(-1, KEY_BYTES)
        owner = np.repeat(ids, counts)
        order = np.argsort(owner, kind="stable")
        keys, owner, own = whole.view("<u8").ravel()[order], owner[order], np.repeat(smallest.view(np.uint64), counts)[order]
        later, first = later_owners(keys, owner)
        sharing, shared = np.unique(owner[later | np.isin(keys, keys[later])], return_counts=True)
        yield sent_home(sharing, None, shared, np.full(len(sharing), UNKNOWN))
        others = own[np.searchsorted(owner, first[later])]
        keys, owner, first, own = keys[later], owner[later], first[later], own[later]
        needed = (own != others) | (keys == own)
        tied = np.unique(np.stack([owner[needed], first[needed]], axis=1), axis=0)
        yield sent_home(tied[:, 0], tied[:, 1])

    def sent_home(a: np.ndarray, b: np.ndarray | None = None, shared: np.ndarray | None = None, needed: np.ndarray | None = None) -> pa.RecordBatch:
        home = (mixed(a.view(np.uint64)) % np.uint64(tasks)).astype(np.int32)
        order = np.argsort(home, kind="stable")
        at = starts(home[order])
        columns = [pa.nulls(len(at), kind) if c is None else lists(c[order], at).cast(kind) for c, kind in zip((a, b, shared, needed), list(found.values())[1:])]
        return pa.RecordBatch.from_arrays([pa.array(home[order][at]), *columns], names=list(found))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        tie = pa.compute.is_valid(table["b"])
        ties, sums = table.filter(tie), table.filter(pa.compute.invert(tie))
        tied = np.unique(np.stack([pa.compute.list_flatten(ties[name]).to_numpy() for name in ("a", "b")], axis=1), axis=0)
        none = pa.nulls(len(tied), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(tied[:, 0]), pa.array(tied[:, 1]), none, none], names=["a", "b", "shared", "needed"])
        a, shared, needed = (pa.compute.list_flatten(sums[name]).to_numpy() for name in ("a", "shared", "needed"))
        documents, place = np.unique(a, return_inverse=True)
        total, least = np.zeros(len(documents), dtype=np.int64), np.full(len(documents), UNKNOWN, dtype=np.int64)
        np.add.at(total, place, shared)
        np.minimum.at(least, place, needed)
        none = pa.nulls(len(documents), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(documents), none, pa.array(total), pa.array(least)], names=["a", "b", "shared", "needed"])

    shared = texts.mapInArrow(share, "task int, a array<long>, b array<long>, smallest array<long>, counts array<long>, keys binary, needed array<long>")
    met = shared.repartitionById(tasks, "task").mapInArrow(meet, "home int, a array<long>, b array<long>, shared array<int>, needed array<int>")
    return met.repartitionById(tasks, "home").mapInArrow(add_up, "a long, b long, shared long, needed long")


def starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.nonzero(np.append(True, values[1:] != values[:-1]))[0] if len(values) else np.zeros(0, dtype=np.int64)


def lists(values: np.ndarray, at: np.ndarray) -> pa.ListArray:
    """The values cut into lists that start at the given places."""
    return pa.ListArray.from_arrays(pa.array(np.append(at, len(values)), pa.int32()), pa.array(values))


def linked_rows(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Components of rows, as the position of each one's first row, when left rows meet right rows.

    Rows are numbered left first; without right rows the left ones meet each other. For each right row the product with all left
    rows adds up one column after another; pairs whose overlap is below the
    bound from their sizes are dropped.
    """
    labels = np.arange(len(left) + len(right))
    sizes = np.array([len(s) for s in left])
    entries = np.concatenate(left)
    order = np.argsort(entries, kind="stable")
    rows = np.repeat(np.arange(len(left)), sizes)[order]
    columns, start, count = np.unique(entries[order], return_index=True, return_counts=True)
    for number, shingles in enumerate(right, len(left)) if right else enumerate(left):
        at = np.searchsorted(columns, shingles)
        at[at == len(columns)] = 0
        at = at[columns[at] == shingles]
        lengths = count[at]
        steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        overlap = np.bincount(rows[np.repeat(start[at], lengths) + steps], minlength=len(left))
        near = np.nonzero((100 + percent) * overlap >= percent * (sizes + len(shingles)))[0]
        joined = np.unique(np.append(labels[near], labels[number]))
        if len(joined) > 1:
            labels[np.isin(labels, joined)] = joined[0]
    return labels


def product_links(cells: DataFrame, percent: int, tasks: int) -> DataFrame:
    """(a, b) links that span the linked documents of each cell.

    ``cells`` has cell, left, doc_id and shingles: left rows meet the other rows
    of their cell, or each other if there are no others.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        order = np.lexsort((~table["left"].to_numpy(zero_copy_only=False), table["cell"].to_numpy()))
        cell = table["cell"].to_numpy()[order]
        bounds = np.append(np.nonzero(np.append(True, cell[1:] != cell[:-1]))[0], len(cell))
        for start, stop in zip(bounds[:-1], bounds[1:]):
            rows = table.take(pa.array(order[start:stop]))
            sets = [np.frombuffer(s.as_py(), dtype="<u8") for s in rows["shingles"]]
            n_left = int(pa.compute.sum(rows["left"]).as_py() or 0)
            if not n_left:
                continue
            ids = rows["doc_id"].to_numpy()
            labels = linked_rows(sets[:n_left], sets[n_left:], percent)
            linked = np.nonzero(ids != ids[labels])[0]
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[labels[linked]])], names=["a", "b"])

    return cells.repartition(tasks, "cell").mapInArrow(multiply, "a long, b long")


def rarest_shared(rows: DataFrame, percent: int) -> DataFrame:
    """(a, b): documents tied to the smallest one with which they share one of their rarest n-grams.

    ``rows`` has doc_id and shingles of documents in groups that are too large for
    one product. Shared blocks connect documents through chains of others that hold the
    same passages. Here the n-grams are counted exactly and put in one order for all, the
    rarest first. Two sets that reach the threshold overlap in ``percent``
    hundredths of the larger one at least, so they have an n-gram in common
    among those that are left when all but one of so many are taken off the end.
    Whatever is a passage of many documents comes late in that order.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, shingles in zip(batch["doc_id"], batch["shingles"]):
                values = np.frombuffer(shingles.as_py(), dtype="<i8")
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), doc.as_py())), pa.array(values)], names=["doc_id", "shingle"])

    holders = Window.partitionBy("shingle")
    entries = rows.select("doc_id", "shingles").mapInArrow(spread, "doc_id long, shingle long")
    shared = entries.select("*", F.count("*").over(holders).alias("n"), F.min("doc_id").over(holders).alias("smallest")).where("n > 1")
    # N-grams of one document alone come first in its order, so of the ``last`` places from the end only those of shared ones are looked at.
    commonest = Window.partitionBy("doc_id").orderBy(F.desc("n"), F.desc("shingle"))
    total = F.octet_length("shingles") / 8
    sizes = rows.groupBy("doc_id").agg(F.min(F.ceil(total * percent / 100) - 1).alias("last"))
    kept = shared.withColumn("place", F.row_number().over(commonest)).join(sizes, "doc_id").where("place > last")
    # Every holder is tied to the smallest one of all, also where that one has the n-gram further back.
    return kept.select(F.col("doc_id").alias("a"), F.col("smallest").alias("b")).distinct()


def jaccard_components(docs: DataFrame, size: int = 4, percent: int = 85, block_shingles: int = 1 << 17, task_bytes: int = 16_000_000) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id that links reach from the document.

    Two documents link when 100 * overlap >= ``percent`` * union of their sets of
    ``size``-word shingles. One row for each input row. A document without words
    or text links with nothing; a row without doc_id gets no component. Rows
    that share a doc_id are taken as one document of several texts.

    Equal sets are multiplied once. A group of more than ``block_shingles`` matrix
    entries is first cut into those that share one of their rarest n-grams. One that is
    still as large is dealt over blocks of about that many entries: first one block meets all others, then
    what did not join the group's largest component meets every block.
    """
    texts = texts_of(docs)
    tasks = max(1, math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / task_bytes))
    passed = written(signed_sets(texts, size), "signatures")
    signed = passed.where("part is null").drop("part", "counts")
    common = common_counters(passed.where("part is not null").select("part", "counts"))
    same_set = ["n_shingles", "low", "high"]
    firsts = signed.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("first_id"))
    candidates = written(candidate_edges(texts, size, percent, common, tasks), "candidates")
    groups = connected_components(candidates.where("b is not null").select("a", "b"))
    sharing = candidates.where("b is null and shared >= needed").select(F.col("a").alias("node"))

    grouped = firsts.select(F.col("first_id").alias("node"), "n_shingles").join(groups, "node").join(sharing, "node", "left_semi")
    weights = grouped.groupBy("component").agg(F.sum("n_shingles").alias("weight"), F.count("*").alias("members"))
    blocks = F.ceil(F.col("weight") / block_shingles)
    members = grouped.join(weights.where("members > 1"), "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("group"), blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).alias("block")
    )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(by_size(b, SLICE_BYTES) for b in batches):
            shingles = [s.astype("<u8").tobytes() for s in shingle_sets(batch["text"].to_pylist(), size)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(shingles, pa.binary())], names=["doc_id", "group", "blocks", "block", "shingles"])

    rows = written(
        texts.join(members, "doc_id").select("doc_id", "group", "blocks", "block", "text")
        .mapInArrow(sets, "doc_id long, group long, blocks long, block long, shingles binary"),
        "shingle-sets",
    )
    large = rows.where("blocks > 1")
    if not large.isEmpty():
        finer = connected_components(rarest_shared(large, percent))
        named = large.select("doc_id", "shingles").join(finer.withColumnRenamed("node", "doc_id"), "doc_id")
        sizes = named.groupBy("component").agg(F.ceil(F.sum(F.octet_length("shingles")) / (8 * block_shingles)).alias("blocks"))
        block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("block")
        again = named.join(sizes, "component").select("doc_id", F.col("component").alias("group"), "blocks", block, "shingles")
        rows = rows.where("blocks = 1").union(written(again, "shingle-sets"))

    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cell = F.xxhash64("group", "block").alias("cell")
    right = rows.where("block > 0").select(cell, F.lit(False).alias("left"), "doc_id", "shingles")
    hubs = rows.where("block = 0").withColumn("block", every_block).select(cell, F.lit(True).alias("left"), "doc_id", "shingles")
    links = written(product_links(hubs.union(right), percent, tasks), "links")
    components = connected_components(links)

    large = rows.where("blocks > 1")
    if not large.isEmpty():
        named = large.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        counts = named.groupBy("group", "component").count()
        largest = counts.groupBy("group").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
        outside = written(named.join(largest, "group").where("component <> largest").select(rows.columns), "outside")
        parts = outside.groupBy("group").agg(F.ceil(F.sum(F.octet_length("shingles")) / (8 * block_shingles)).alias("parts"))
        cell = F.xxhash64("group", "block", "part").alias("cell")
        left = (
            outside.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
            .withColumn("block", every_block).select(cell, F.lit(True).alias("left"), "doc_id", "shingles")
        )
        every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
        right = large.join(parts, "group").withColumn("part", every_part).select(cell, F.lit(False).alias("left"), "doc_id", "shingles")
        more = product_links(left.union(right), percent, tasks)
        components = connected_components(links.union(more))

    ids = components.select(F.col("node").alias("first_id"), "component")
    return (
        signed.join(firsts, same_set, "left").join(ids, "first_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id")).alias("component_id"))
    )


def one_of_each_component(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the smallest doc_id stays.

    Rows without doc_id stay; of rows that repeat a doc_id and its text one stays.
    """
    components = written(jaccard_components(docs, size, percent), "components")
    staying = components.where("component_id = doc_id").select(F.col("doc_id").alias("staying")).distinct()
    marked = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id")).join(staying, F.col("id") == F.col("staying"), "left")
    kept = marked.where("staying is not null or id is null").select("row.*")
    repeated = components.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).union(kept.where("doc_id is null"))
