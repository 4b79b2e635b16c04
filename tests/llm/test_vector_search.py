"""Nearest vectors against brute force."""

from __future__ import annotations

import tracemalloc
from collections import defaultdict

import numpy as np

from shopfloor.llm.vector_search import CentroidGraph, Reach, nearest_vectors


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(11)
    points = rng.normal(size=(3000, 16)).astype(np.float32)
    points[500:1500] = points[500]
    rows = [(i, p.tolist(), "a") for i, p in enumerate(points)]
    nan, inf = float("nan"), float("inf")
    odd = [(3000, None, "b"), (3020, [0.0] * 16, "b"), (3040, [nan] * 16, "b"), (3060, [inf] + [1.0] * 15, "b"), (3080, [None] + [1.0] * 15, "b")]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, key string")
    found = defaultdict(list)
    for row in nearest_vectors(table, list_size=50).collect():
        found[row["query_id"]].append((row["rank"], row["vec_id"], row["score"]))
    assert sorted(found) == list(range(0, 3000, 20))
    exact = points.astype(np.float64)
    hits = 0
    for query, near in found.items():
        near.sort()
        scores = (exact * exact[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(3000), -scores)).tolist() if i != query][:20]
        assert [rank for rank, _, _ in near] == list(range(1, 21))
        assert all(abs(scores[i] - score) < 1e-9 for _, i, score in near)
        hits += len({i for _, i, _ in near} & set(best))
        if query in range(500, 1500):
            assert [i for _, i, _ in near] == best
    assert hits >= 0.9 * 20 * len(found)


def test_recall_with_many_small_lists(spark):
    points = np.random.default_rng(12).normal(size=(6000, 32)).astype(np.float32)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = defaultdict(set)
    for row in nearest_vectors(table, list_size=12).collect():
        found[row["query_id"]].add(row["vec_id"])
    assert len(found) == 300
    hits = 0
    for query, near in found.items():
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(near & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.95 * 20 * len(found)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_vectors(table).orderBy("rank").collect()] == [(0, 1, 1, 0.5), (0, 2, 2, 0.0)]
    assert nearest_vectors(table.limit(0)).count() == 0


def test_graph_walk_finds_the_nearest_centroids():
    rng = np.random.default_rng(13)
    graph = CentroidGraph.build(rng.normal(size=(700, 12)).astype(np.float32), 5.0)
    points = rng.normal(size=(200, 12)).astype(np.float32)
    found, far = graph.nearest(points, 20)
    order, exact = graph.ranked(points)
    assert np.mean([len(set(a) & set(b)) for a, b in zip(found.tolist(), order[:, :20].tolist())]) >= 19.8
    assert (np.diff(far, axis=1) >= 0).all()
    assert np.allclose(far[:, 0], exact[:, 0], atol=1e-3)


def test_distance_ratio_leaves_out_lists_that_hold_nothing_near():
    # The first question finds all in one list and the second in four lists that are about equally far.
    ratios = np.array([[1.0, 3.0, 3.1, 3.2, 3.3], [1.0, 1.05, 1.1, 1.15, 4.0]])
    places, questions = np.array([0, 0, 0, 0, 1, 2, 3]), np.array([0, 0, 0, 1, 1, 1, 1])
    assert Reach.cheapest(places, questions, ratios, recall=1.0) == Reach(4, 1.15)
    # With three quarters to find, two lists are enough for the second.
    assert Reach.cheapest(places, questions, ratios, recall=0.7) == Reach(2, 1.05)


def test_graph_keeps_only_the_nearest_of_all_distances():
    centroids = np.random.default_rng(15).normal(size=(3000, 9)).astype(np.float32)
    tracemalloc.start()
    CentroidGraph.build(centroids, 1.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3000 * 3000 * 8 * 0.7
