"""Near copies and repeated passages against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shopfloor.llm import repeated_passages, shingle_join
from shopfloor.llm.components import connected_components
from tests.llm.samples import by_id, documents


def brute_components(texts: dict, size: int, percent: int) -> dict:
    sets = {}
    for doc, text in texts.items():
        words = (text or "").encode().lower().split()
        whole = {tuple(words)} if words else set()
        sets[doc] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or whole
    label = {doc: doc for doc in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((label[a], label[b]))
                label = {doc: low if own == high else own for doc, own in label.items()}
    return {doc: (len(sets[doc]), label[doc]) for doc in texts}


def test_components_equal_brute_force(spark):
    docs = documents(spark)
    texts = {row["doc_id"]: row["text"] for row in docs.collect()}
    for size, percent, block, task_bytes in ((4, 85, 1 << 17, 16_000_000), (5, 80, 200, 20_000)):
        rows = by_id(shingle_join.jaccard_components(docs, size, percent, block_shingles=block, task_bytes=task_bytes))
        assert {doc: tuple(row[1:]) for doc, row in rows.items()} == brute_components(texts, size, percent)


def test_one_of_each_component_stays_with_all_columns(spark):
    docs = documents(spark)
    docs = docs.union(docs.limit(3)).union(docs.limit(1).selectExpr("cast(null as long) as doc_id", *[f"`{c}`" for c in docs.columns[1:]]))
    kept = shingle_join.one_of_each_component(docs)
    assert kept.columns == docs.columns
    texts = {row["doc_id"]: row["text"] for row in docs.where("doc_id is not null").collect()}
    expected = {doc for doc, (_, label) in brute_components(texts, 5, 80).items() if doc == label}
    assert sorted(row["doc_id"] for row in kept.where("doc_id is not null").collect()) == sorted(expected)
    assert kept.where("doc_id is null").count() == 1


def test_rows_without_id_stay_beside_a_repeated_id(spark):
    rows = [(1, "one text"), (1, "one text"), (None, "same"), (None, "same"), (None, None), (None, None)]
    kept = shingle_join.one_of_each_component(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, rows[1:]))


def test_repeated_passages_equal_brute_force(spark):
    docs = documents(spark)
    words = {row["doc_id"]: (row["text"] or "").encode().split() for row in docs.collect()}
    first: dict = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - 49):
            first.setdefault(tuple(words[doc][i : i + 50]), doc)
    rows = {row["row"]["doc_id"]: row for row in repeated_passages.without_repeats(docs).collect()}
    assert rows.keys() == words.keys()
    removed = 0
    for doc, own in words.items():
        keep = [True] * len(own)
        for i in range(len(own) - 49):
            if first[tuple(own[i : i + 50])] < doc:
                keep[i : i + 50] = [False] * 50
        removed += keep.count(False)
        assert (rows[doc]["n_words"], rows[doc]["n_removed"]) == (len(own), keep.count(False))
        assert (rows[doc]["kept"] or "").encode() == b" ".join(w for w, k in zip(own, keep) if k)
    assert removed > 500


def shared_line(spark):
    """Documents that all hold one line of eight words; some also share a passage around it."""
    line = "all rights reserved by the owners of this"
    texts = []
    for doc in range(300):
        own = [f"w{doc // 3 if doc % 5 == 0 else doc}x{i}" for i in range(100)]
        texts.append((doc, " ".join(own[:50]) + f"\n{line}\n" + " ".join(own[50:])))
    return spark.createDataFrame(texts, "doc_id long, text string")


def covered(intervals) -> dict:
    words: dict = {}
    for row in intervals:
        words.setdefault(row["doc_id"], set()).update(i for start, stop in row["intervals"] for i in range(start, stop))
    return words


def test_crowded_anchors_change_no_result(spark):
    for docs in (documents(spark), shared_line(spark)):
        together = covered(repeated_passages.repeated_intervals(docs).collect())
        assert together
        for most in (0, 20, 500):
            assert covered(repeated_passages.repeated_intervals(docs, most_windows=most).collect()) == together


def test_a_line_in_every_document_fills_no_task(spark):
    texts = repeated_passages.keyed(shared_line(spark))

    def windows_by_anchor(crowded):
        runs = repeated_passages.window_runs(texts, 50, crowded).where("hashes is not null").selectExpr("anchor", "stop - start as n")
        return sorted(row["n"] for row in runs.groupBy("anchor").sum("n").withColumnRenamed("sum(n)", "n").collect())

    none = np.zeros(0, dtype=np.uint64)
    assert windows_by_anchor(none)[-1] > 300
    crowded = repeated_passages.crowded_anchors(repeated_passages.window_runs(texts, 50, none), 100)
    after = windows_by_anchor(crowded)
    assert after[-1] <= 100 and sum(after) == sum(windows_by_anchor(none))


def test_runs_are_compared_alike_in_small_and_large_parts(spark, monkeypatch):
    texts = repeated_passages.keyed(shared_line(spark)).repartition(20)
    none = np.zeros(0, dtype=np.uint64)
    crowded = repeated_passages.crowded_anchors(repeated_passages.window_runs(texts, 50, none), 200)
    runs = repeated_passages.window_runs(texts, 50, crowded).toArrow().sort_by([("anchor", "ascending"), ("doc_id", "ascending")])

    def starts(rows):
        found = pa.Table.from_batches(repeated_passages.later_windows(runs.combine_chunks().to_batches(max_chunksize=rows))).to_pylist()
        return {(row["doc_id"], place) for row in found for place in range(row["start"], row["stop"])}

    whole = starts(1_000_000)
    monkeypatch.setattr(repeated_passages, "HELD_WINDOWS", 40)
    assert whole and starts(7) == whole


def test_long_chains_become_one_component(spark):
    edges = spark.range(40).selectExpr("id * 7 % 41 as a", "(id + 1) * 7 % 41 as b")
    assert {(row["node"], row["component"]) for row in connected_components(edges).collect()} == {(i, 0) for i in range(41)}


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    assert shingle_join.jaccard_components(none).count() == 0
    assert repeated_passages.without_repeats(none).count() == 0


def test_only_documents_that_share_enough_blocks_are_compared(spark):
    """Copies share most blocks; a common line connects documents but gives none of them a partner."""
    line = "all rights reserved by the owners of this"
    texts = [(doc, " ".join(f"w{doc // 2 if doc < 4 else doc}x{i}" for i in range(200)) + f" {line}") for doc in range(60)]
    table = spark.createDataFrame(texts, "doc_id long, text string").select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = shingle_join.candidate_edges(table, 4, 85, np.zeros(shingle_join.COUNTERS, dtype=bool), 3).where("b is null")
    sharing = rows.groupBy("a").agg(F.sum("shared").alias("shared"), F.min("needed").alias("needed"))
    assert {row["a"] for row in sharing.where("shared >= needed").collect()} == {0, 1, 2, 3}


def test_shared_keys_are_told_once_for_each_document(spark):
    texts = [(doc, " ".join(f"w{doc // 4}x{i}" for i in range(300)) + f" own{doc}") for doc in range(40)]
    table = spark.createDataFrame(texts, "doc_id long, text string").select("doc_id", F.col("text").cast("binary").alias("text"))
    none = np.zeros(shingle_join.COUNTERS, dtype=bool)
    told = [sorted(map(tuple, shingle_join.candidate_edges(table, 4, 85, none, tasks).where("b is null").collect())) for tasks in (2, 30)]
    for rows in told:
        assert [row[0] for row in rows] == list(range(40))
        assert all(shared >= needed for _, _, shared, needed in rows)


def test_n_grams_of_large_groups_are_spread_once(spark):
    sets = [(doc, np.array([1, 2, 3, 10 * doc + 4], dtype="<u8").tobytes()) for doc in range(3)]
    tied = shingle_join.rarest_shared(spark.createDataFrame(sets, "doc_id long, shingles binary"), 75)
    assert {(row["a"], row["b"]) for row in tied.collect()} == {(0, 0), (1, 0), (2, 0)}
    assert tied._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
