"""Comparison stores for trials: the store whose monthly sales move most like another's."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.calendar import month_index
from shopfloor.session import new_work_dir
from shopfloor.sources.sinks import write_snapshot
from shopfloor.sources.tables import RetailTables

# Correlations this close count as equal.
TIE = 1e-9


def standardised(units: list[np.ndarray], months: list[np.ndarray], length: int) -> np.ndarray:
    """One row per store, with mean 0 and length 1, so that a product of two rows is their correlation."""
    series = np.zeros((len(units), length))
    for row, (values, places) in enumerate(zip(units, months)):
        series[row, places] = values
    series -= series.mean(axis=1, keepdims=True)
    return series / np.linalg.norm(series, axis=1, keepdims=True)


def leading_matches(stores: np.ndarray, others: np.ndarray, correlation: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Of each store's matches those that can still be its best: no other one is both better and of smaller number.

    ``others`` must be in ascending order.
    """
    correlation = np.where(stores[:, None] == others, -np.inf, correlation)
    best_from_here = np.maximum.accumulate(correlation, axis=1)
    top = best_from_here[:, -1:]
    better = np.concatenate([np.ones((len(stores), 1), dtype=bool), np.diff(best_from_here, axis=1) > 0], axis=1)
    for row, column in zip(*np.nonzero(better & (correlation >= top - TIE) & np.isfinite(correlation))):
        yield int(stores[row]), int(others[column]), float(correlation[row, column])


def control_store_matching(t: RetailTables, block: int = 2048) -> DataFrame:
    """For each store the other store whose units per month correlate most with its own.

    All series run over the months of the whole sale table, with 0 where a store
    sold nothing. Stores that sell the same every month have no correlation and
    take no part. Correlations within 1e-9 are ties, which go to the smallest
    store_number.

    Stores are dealt into blocks of about ``block``, one row each. Every pair of blocks is one
    matrix product in one task, which keeps the few matches that can still win.
    """
    by_month = t.sale.groupBy("store_number", month_index(F.col("time_stamp")).alias("month")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    monthly = t.spark.read.parquet(write_snapshot(by_month, new_work_dir(t.spark, "store-months")))
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    empty = "store_number long, match_store long, correlation double, months long"
    if first is None:
        return t.spark.createDataFrame([], empty)
    length = last - first + 1
    series = monthly.join(t.store.select("store_number"), "store_number", "left_semi").groupBy("store_number").agg(
        F.sort_array(F.collect_list(F.struct((F.col("month") - first).alias("month"), F.col("units").cast("double").alias("units")))).alias("s"),
        F.min("units").alias("least"),
        F.max("units").alias("most"),
    )
    steady = (F.col("least") == F.col("most")) & ((F.size("s") == length) | (F.col("least") == 0))
    moving = t.spark.read.parquet(write_snapshot(series.where(~steady), new_work_dir(t.spark, "store-series")))
    blocks = -(-moving.count() // block)
    if not blocks:
        return t.spark.createDataFrame([], empty)
    one = F.struct("store_number", F.col("s.month").alias("months"), F.col("s.units").alias("units"))
    dealt = moving.groupBy(F.pmod(F.xxhash64("store_number"), F.lit(blocks)).alias("block")).agg(F.sort_array(F.collect_list(one)).alias("stores"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("other")
    pairs = dealt.select("stores", other).join(dealt.select(F.col("block").alias("other"), F.col("stores").alias("others")), "other")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for stores, others in zip(batch["stores"], batch["others"]):
                (ids, left), (other_ids, right) = (
                    (np.array([s["store_number"] for s in side]), standardised([s["units"] for s in side], [s["months"] for s in side], length))
                    for side in (stores, others)
                )
                yield pd.DataFrame(leading_matches(ids, other_ids, left @ right.T), columns=["store_number", "match_store", "correlation"])

    found = pairs.select("stores", "others").repartition(blocks * blocks).mapInPandas(compare, "store_number long, match_store long, correlation double")
    matches = found.groupBy("store_number").agg(F.max("correlation").alias("top"), F.collect_list(F.struct("match_store", "correlation")).alias("m"))
    tied = F.filter("m", lambda m: m["correlation"] >= F.col("top") - TIE)
    best = matches.select("store_number", F.array_min(tied).alias("best"))
    return best.select("store_number", "best.match_store", F.least(F.greatest("best.correlation", F.lit(-1.0)), F.lit(1.0)).alias("correlation"), F.lit(length).cast("long").alias("months"))
