"""Aggregation shapes that recur across reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pivot_complete(
    df: DataFrame,
    row: str | Column,
    column: str,
    values: Sequence,
    measure: str,
    prefix: str = "revenue_",
) -> DataFrame:
    """Cross-tab of ``sum(measure)`` by ``row`` and the given ``column`` values,
    keeping only rows where every value has at least one input row.

    One pass, one shuffle: each cell is a conditional sum, and a conditional
    count decides completeness, so a cell whose inputs are all null still
    counts as present (a null sum is not a missing cell).
    """
    cells = []
    present = []
    for i, value in enumerate(values, start=1):
        hit = F.col(column) == F.lit(value)
        cells.append(F.sum(F.when(hit, F.col(measure))).alias(f"{prefix}{i}"))
        present.append(F.count_if(hit).alias(f"_n{i}"))
    grouped = df.groupBy(row).agg(*cells, *present)
    complete = F.lit(True)
    for i in range(1, len(values) + 1):
        complete = complete & (F.col(f"_n{i}") > 0)
    return grouped.where(complete).drop(*[f"_n{i}" for i in range(1, len(values) + 1)])


def rank_leaders(df: DataFrame, partition: str | list[str], measure: str) -> DataFrame:
    """Rows whose measure is the largest of their partition, ties kept.

    Nulls rank last, so a group whose values are all null keeps every row.
    Spark plans ``rank() ... = 1`` with a group limit before the window, so
    each task keeps only its candidate leaders.
    """
    window = Window.partitionBy(partition).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn("_rank", F.rank().over(window)).where(F.col("_rank") == 1).drop("_rank")


def top_and_bottom(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """Distinct union of the k largest and the k smallest rows by ``measure``.

    Ties at each cut are broken by ``key`` ascending; a null is smaller than
    any number. Each end is a bounded top-k (k rows per task),
    so nothing unbounded reaches one task or the driver.
    """
    top = df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc()).limit(k)
    bottom = df.orderBy(F.col(measure).asc_nulls_first(), F.col(key).asc()).limit(k)
    return top.unionByName(bottom).distinct()


def top_k_per_group(df: DataFrame, group: str, measure: str, key: str, k: int, position: str = "position") -> DataFrame:
    """The k rows with the largest measure in each group (nulls last, ties by key)."""
    window = Window.partitionBy(group).orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc())
    return df.withColumn(position, F.row_number().over(window)).where(F.col(position) <= k)


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where null equals null, keeping one copy of each key column."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    condition = F.lit(True)
    for key in keys:
        condition = condition & left[key].eqNullSafe(renamed[f"_r_{key}"])
    return left.join(renamed, condition).drop(*[f"_r_{key}" for key in keys])


def rank_within_groups(
    df: DataFrame,
    groups: list[str],
    measure: str,
    rank_name: str = "rank",
    size_name: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """``rank()`` by ``measure`` descending (nulls last) within each group, without gathering a group.

    A window partitioned by the group would sort a whole group in one task,
    however large it grows. Here each group's values are cut into
    ``buckets`` ranges at approximate quantiles (equal values always share a
    range); the rank of a row is the number of rows in better ranges, found
    from per-range counts, plus its rank inside its own range, which a
    window computes over only about 1/``buckets`` of the group. The result
    is exact: the quantiles only decide how work is split. Nulls form a last
    range of their own and tie with each other.
    """
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = df.groupBy(*groups).agg(F.percentile_approx(F.col(measure), fractions, 1000).alias("_cuts"))
    value = F.col(measure)
    above = F.size(F.filter(F.col("_cuts"), lambda c: c < value))
    # Range 0 holds the largest values; nulls go to range ``buckets``.
    ranged = _join_on_keys(df, cuts, groups).withColumn(
        "_range", F.when(value.isNull(), F.lit(buckets)).otherwise(F.lit(buckets - 1) - above)
    ).drop("_cuts")
    counts = ranged.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *groups,
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_better"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias("_size"),
    )
    local = Window.partitionBy(*groups, "_range").orderBy(F.col(measure).desc_nulls_last())
    ranked = _join_on_keys(ranged, offsets, [*groups, "_range"]).withColumn(
        rank_name, (F.col("_better") + F.rank().over(local)).cast("int")
    )
    if size_name:
        ranked = ranked.withColumn(size_name, F.col("_size"))
    return ranked.drop("_range", "_better", "_size")
