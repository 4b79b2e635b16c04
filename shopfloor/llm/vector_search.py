"""Approximate nearest neighbours by balanced posting lists.

Centroids of a balanced clustering stand for lists of vectors. Vectors between
clusters go to several lists. Vectors and queries find their lists by walking a
small graph over the centroids that every task holds in memory. A query leaves
out lists whose centroid is much further away than its nearest. How much further
differs by table, so it is measured: some queries are compared with all vectors,
and the lists that hold what they should find tell how far to read. Each list
then meets its queries in one place.

The search is for the largest inner product. One more dimension makes all
vectors equally long, so that the largest product is the smallest distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.work_tables import written

VECTORS = "key long, vector binary, ids array<long>"
# Distances below this one count as it when they are compared by ratio.
CLOSEST = 1e-6


def balanced_clusters(points: np.ndarray, size: int) -> np.ndarray:
    """Centroids of clusters of at most ``size`` points each.

    A cluster is halved along the line between the centres of its two sides
    until it is small enough, so all clusters come out nearly equal.
    """
    centroids, stack = [], [np.arange(len(points))]
    while stack:
        rows = stack.pop()
        part = points[rows]
        spread = part - part.mean(axis=0)
        if len(rows) <= size or not spread.any():
            centroids.append(part.mean(axis=0))
            continue
        direction = spread[np.argmax((spread**2).sum(axis=1))]
        for _ in range(8):
            side = spread @ direction
            high = side > np.median(side)
            if high.all() or not high.any():
                break
            direction = spread[high].mean(axis=0) - spread[~high].mean(axis=0)
        order = np.argsort(spread @ direction, kind="stable")
        stack += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return np.array(centroids, dtype=np.float32)


@dataclass
class CentroidGraph:
    """Centroids, each with its nearest others, and the length that all vectors are brought to."""

    centroids: np.ndarray
    neighbours: np.ndarray
    length: float

    @classmethod
    def build(cls, centroids: np.ndarray, length: float, degree: int = 24) -> CentroidGraph:
        degree = min(degree, len(centroids))
        near = [
            # A copy, as a slice would keep the whole order of all centroids in memory.
            np.argsort(distances(centroids[i : i + 512], centroids), axis=1, kind="stable")[:, :degree].copy()
            for i in range(0, len(centroids), 512)
        ]
        # A few fixed random links keep far parts of the graph within reach.
        far = np.random.default_rng(5).integers(len(centroids), size=(len(centroids), 8))
        links = np.sort(np.concatenate([np.concatenate(near), far], axis=1), axis=1)
        # A repeated link points back to its own centroid, which the walk has always seen.
        own = np.broadcast_to(np.arange(len(centroids))[:, None], links[:, 1:].shape)
        links[:, 1:] = np.where(links[:, 1:] == links[:, :-1], own, links[:, 1:])
        return cls(centroids, links, length)

    def lifted(self, vectors: np.ndarray, stored: bool) -> np.ndarray:
        """Vectors with the further dimension: what is missing to full length if stored, 0 for a query."""
        rest = np.sqrt(np.maximum(self.length**2 - (vectors.astype(np.float64) ** 2).sum(axis=1), 0)) if stored else np.zeros(len(vectors))
        if not stored:
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            vectors = vectors * (self.length / norms)
        return np.concatenate([vectors, rest[:, None]], axis=1).astype(np.float32)

    def nearest(self, points: np.ndarray, lists: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids of each point and their distances, found by walking the graph.

        Each step opens a point's nearest centroid not opened yet and meets that
        one's neighbours; the walk ends when all it keeps are open.
        """
        width = min(len(self.centroids), max(2 * lists, 32))
        rows = np.arange(len(points))
        found = np.tile(np.linspace(0, len(self.centroids) - 1, width).astype(np.int64), (len(points), 1))
        far = np.maximum(distances(points, self.centroids[found[0]]), 0)
        opened = np.zeros(found.shape, dtype=bool)
        met = np.zeros((len(points), len(self.centroids)), dtype=bool)
        met[:, found[0]] = True
        while True:
            waiting = np.where(opened, np.inf, far)
            step = waiting.argmin(axis=1)
            active = np.isfinite(waiting[rows, step])
            if not active.any():
                break
            opened[rows, step] = True
            new = self.neighbours[found[rows, step]]
            row, link = np.nonzero(~met[rows[:, None], new] & active[:, None])
            if not len(row):
                continue
            met[row, new[row, link]] = True
            gap = np.full(new.shape, np.inf, dtype=far.dtype)
            gap[row, link] = ((points[row] - self.centroids[new[row, link]]) ** 2).sum(axis=1)
            far = np.concatenate([far, gap], axis=1)
            kept = np.argpartition(far, width - 1, axis=1)[:, :width]
            found = np.take_along_axis(np.concatenate([found, new], axis=1), kept, axis=1)
            opened = np.take_along_axis(np.concatenate([opened, np.zeros_like(new, dtype=bool)], axis=1), kept, axis=1)
            far = np.take_along_axis(far, kept, axis=1)
        order = np.argsort(far, axis=1, kind="stable")[:, :lists]
        return np.take_along_axis(found, order, axis=1), np.sqrt(np.take_along_axis(far, order, axis=1))

    def ranked(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All centroids by their distance from each point, and these distances."""
        far = np.sqrt(np.maximum(distances(points, self.centroids), 0))
        order = np.argsort(far, axis=1, kind="stable")
        return order, np.take_along_axis(far, order, axis=1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1)


def distinct_vectors(vectors: DataFrame, keep: int, tasks: int) -> DataFrame:
    """One row per different vector, with the ``keep`` smallest ids that have it.

    No result can hold more ids of one vector, so a vector that a third of all
    rows share costs no more than any other.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[bytes, list[int]] = {}
        for batch in batches:
            for key, vector, ids in zip(*(column.to_pylist() for column in batch.columns)):
                known = groups.setdefault((key, vector), [])
                known += ids
                if len(known) > 4 * keep:
                    known[:] = sorted(set(known))[:keep]
            if len(groups) > 50_000:
                yield as_batch(groups)
                groups = {}
        yield as_batch(groups)

    def as_batch(groups: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [
                pa.array([key for key, _ in groups], pa.int64()),
                pa.array([vector for _, vector in groups], pa.binary()),
                pa.array([sorted(set(ids))[:keep] for ids in groups.values()], pa.list_(pa.int64())),
            ],
            names=["key", "vector", "ids"],
        )

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            yield from collapse([pa.Table.from_batches(batches).combine_chunks().to_batches()[0]] if sum(b.num_rows for b in batches) else [])

    return vectors.mapInArrow(collapse, VECTORS).repartition(tasks, "key").mapInArrow(whole, VECTORS)


def as_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<f4").reshape(len(column), -1)


@dataclass
class Reach:
    """Which lists a query reads: its ``most`` nearest, without those over ``ratio`` times as far as the first."""

    most: int
    ratio: float

    @classmethod
    def cheapest(cls, places: np.ndarray, questions: np.ndarray, ratios: np.ndarray, recall: float) -> Reach:
        """The reach that reads the fewest lists and still finds a share ``recall`` of what is to be found.

        Item i is in the list at ``places[i]`` of question ``questions[i]``;
        ``ratios`` holds for each question how far all lists are, in order,
        against the first.
        """
        needed = math.ceil(recall * len(places)) - 1
        item = ratios[questions, places]
        found = []
        for most in range(int(np.sort(places)[needed]) + 1, int(places.max()) + 2):
            ratio = np.sort(np.where(places < most, item, np.inf))[needed]
            found.append((int((ratios[:, :most] <= ratio).sum()), most, float(ratio)))
        _, most, ratio = min(found)
        return cls(most, ratio)


def measured_reach(queries: DataFrame, postings: DataFrame, graph: CentroidGraph, k: int, replicas: int, recall: float, sample: int) -> Reach:
    """How far queries must read to find a share ``recall`` of their ``k`` nearest vectors.

    Measured on ``sample`` queries, each compared with every listed vector.
    """
    drawn = queries.select("key", "vector").orderBy("key").limit(sample).toArrow()
    if not drawn.num_rows:
        return Reach(1, 1.0)
    own, points = drawn["key"].to_numpy(), as_matrix(drawn["vector"])
    order, far = graph.ranked(graph.lifted(points, stored=False))
    place_of = np.argsort(order, axis=1)
    questions = np.arange(len(points))[:, None]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = np.empty((len(points), 0))
        key = place = np.empty((len(points), 0), dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.tile(batch["key"].to_numpy(), (len(points), 1))
            products = points.astype(np.float64) @ as_matrix(batch["vector"]).astype(np.float64).T
            products[keys == own[:, None]] = -np.inf
            score = np.concatenate([score, products], axis=1)
            key = np.concatenate([key, keys], axis=1)
            place = np.concatenate([place, place_of[:, batch["list"].to_numpy()]], axis=1)
            # A vector is in up to ``replicas`` lists, so this many rows hold k different ones.
            best = np.argsort(-score, axis=1, kind="stable")[:, : k * replicas]
            score, key, place = score[questions, best], key[questions, best], place[questions, best]
        row, column = np.nonzero(np.isfinite(score))
        yield pa.RecordBatch.from_arrays(
            [pa.array(row), pa.array(key[row, column]), pa.array(score[row, column]), pa.array(place[row, column])], names=["question", "key", "score", "place"]
        )

    # Products of one pair can differ in their last bits between tasks.
    found = postings.mapInArrow(nearest, "question long, key long, score double, place long")
    vectors = found.groupBy("question", "key").agg(F.max("score").alias("score"), F.min("place").alias("place"))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("away"), "key", "place"))), 1, k)
    near = vectors.groupBy("question").agg(best.alias("near")).select("question", F.explode("near.place").alias("place")).toArrow()
    if not near.num_rows:
        return Reach(1, 1.0)
    return Reach.cheapest(near["place"].to_numpy(), near["question"].to_numpy(), far / np.maximum(far[:, :1], CLOSEST), recall)


def nearest_vectors(
    embeddings: DataFrame,
    every: int = 20,
    k: int = 20,
    list_size: int = 256,
    sample: int = 50_000,
    replicas: int = 4,
    closure: float = 0.1,
    recall: float = 0.98,
    trials: int = 256,
    block: int = 4096,
    rows_per_task: int = 20_000,
) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` largest inner products of each query.

    Queries are the rows whose vec_id ``every`` divides; candidates are all rows
    but the query's own. Scores are exact, in double precision; equal ones go by
    the smaller vec_id. Vectors that are null or zero or have null or non-finite
    components take no part, nor do rows without vec_id. All vectors must have
    the same number of components. Fewer candidates than ``k`` give fewer rows.

    Clusters are fitted on at most ``sample`` vectors, whose number bounds what
    each task holds in memory, and every vector is then listed. A vector is
    listed up to ``replicas`` times, where a centroid is at most ``closure``
    further away than its nearest. A query reads the lists of its nearest
    centroids, up to a number and a ratio to the distance of the first that let
    ``trials`` queries find a share ``recall`` of their nearest vectors with the
    fewest lists.
    """
    empty = "query_id long, rank int, vec_id long, score double"
    spark = embeddings.sparkSession
    vector = F.transform("embedding", lambda x: x.cast("float") + F.lit(0).cast("float"))
    proper = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    valid = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(F.col("vec_id").isNotNull() & proper)

    def as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(v, dtype="<f4").tobytes() for v in batch["vector"].to_pylist()]
            ids = [[i] for i in batch["vec_id"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(vectors, pa.binary()), pa.array(ids, pa.list_(pa.int64()))], names=["key", "vector", "ids"]
            )

    keyed = valid.withColumn("key", F.xxhash64("vector"))
    norms = valid.agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("longest")).first()
    if not norms["n"]:
        return spark.createDataFrame([], empty)
    tasks = math.ceil(norms["n"] / rows_per_task)
    indexed = written(distinct_vectors(keyed.mapInArrow(as_bytes, VECTORS), k + 1, tasks), "vectors")
    count = indexed.count()

    drawn = indexed.select("vector").where(F.rand(3) < 1.2 * sample / count).limit(sample).toArrow()
    points = as_matrix(drawn["vector"])
    length = math.sqrt(norms["longest"])
    blank = CentroidGraph(points[:0], points[:0], length)
    size = max(8, math.ceil(list_size * len(points) / count))
    graph = CentroidGraph.build(balanced_clusters(blank.lifted(points, stored=True), size), length)

    def listed(stored: bool, most: int, ratio: float):
        step = max(1, min(1000, 64_000 // most))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, step):
                    batch = whole.slice(at, step)
                    points = graph.lifted(as_matrix(batch["vector"]), stored)
                    found, far = graph.nearest(points, most)
                    row, place = np.nonzero(far <= ratio * np.maximum(far[:, :1], CLOSEST) + CLOSEST)
                    taken = batch.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([pa.array(found[row, place].astype(np.int64)), *taken.columns], names=["list", "key", "vector", "ids"])

        return run

    asked = valid.where(F.col("vec_id") % every == 0).select("vec_id", F.xxhash64("vector").alias("key"))
    queries = written(indexed.join(asked.select("key").distinct(), "key", "left_semi").select("key", "vector", "ids"), "queries")
    postings = written(indexed.mapInArrow(listed(True, replicas, 1 + closure), f"list long, {VECTORS}"), "postings")
    reach = measured_reach(queries, postings, graph, k, replicas, recall, trials)
    blocks = postings.groupBy("list").agg(F.ceil(F.count("*") / block).alias("blocks"))
    cell = F.xxhash64("list", "block").alias("cell")
    stored = postings.join(blocks, "list").withColumn("block", F.pmod("key", "blocks")).select(cell, F.lit(False).alias("asks"), "key", "vector", "ids")
    asking = (
        queries.mapInArrow(listed(False, reach.most, reach.ratio), f"list long, {VECTORS}").join(blocks, "list")
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(cell, F.lit(True).alias("asks"), "key", "vector", F.array().cast("array<long>").alias("ids"))
    )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        cells, asks = table["cell"].to_numpy(), table["asks"].to_numpy()
        order = np.lexsort((asks, cells))
        bounds = np.append(np.nonzero(np.append(True, np.diff(cells[order]) != 0))[0], len(order))
        for start, stop in zip(bounds[:-1], bounds[1:]):
            part = order[start:stop]
            rows, questions = table.take(pa.array(part[~asks[part]])), table.take(pa.array(part[asks[part]]))
            if rows.num_rows and questions.num_rows:
                ids = rows["ids"].to_pylist()
                candidates = as_matrix(rows["vector"].combine_chunks()).astype(np.float64)
                for at in range(0, questions.num_rows, 512):
                    some = questions.slice(at, 512)
                    yield best(some["key"].to_numpy(), as_matrix(some["vector"].combine_chunks()).astype(np.float64), candidates, ids, k + 1)

    asks = queries.count() * reach.most
    found = asking.union(stored).repartition(tasks + asks // rows_per_task, "cell").mapInArrow(meet, "key long, vec_id long, score double")
    ranked = F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("away"), "vec_id"))), 1, k + 1)
    answers = found.groupBy("key").agg(ranked.alias("near"))
    own = asked.withColumnRenamed("vec_id", "query_id").join(answers, "key")
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return own.select("query_id", F.posexplode(others).alias("rank", "n")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("n.vec_id").alias("vec_id"), (-F.col("n.away")).alias("score")
    )


def best(keys: np.ndarray, queries: np.ndarray, candidates: np.ndarray, ids: list[list[int]], k: int) -> pa.RecordBatch:
    """The ids of the k largest inner products of each query among the candidates.

    A matrix product finds who can be among them. Their scores are then summed
    one by one, so that a pair has the same score wherever it is computed.
    """
    rough = queries @ candidates.T
    kth = np.partition(rough, -min(k, len(candidates)), axis=1)[:, -min(k, len(candidates))]
    slack = 1e-9 * np.abs(rough).max(axis=1)
    out = []
    for key, query, row, least in zip(keys.tolist(), queries, rough, kth - slack):
        near = np.nonzero(row >= least)[0]
        scores = (candidates[near] * query).sum(axis=1)
        ranked = sorted((-score, i) for place, score in zip(near.tolist(), scores.tolist()) for i in ids[place])[:k]
        out += [(key, i, -away) for away, i in ranked]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[c] for r in out], kind) for c, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))], names=["key", "vec_id", "score"]
    )
