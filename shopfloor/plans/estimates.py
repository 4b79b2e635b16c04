"""Approximate answers: sketches and samples for quick, bounded-cost reporting.

These trade exactness for cost that does not grow with the number of
distinct values: a distinct count keeps a fixed-size HLL sketch per group,
quantiles keep a fixed-size summary per group, and the sampled report prices
only the rows it draws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.joins import membership
from shopfloor.operators.pricing import price_sales_positive
from shopfloor.plans.revenue import daily_store_revenue
from shopfloor.schemas import REVENUE
from shopfloor.session import new_work_dir
from shopfloor.sources.sinks import write_snapshot
from shopfloor.sources.tables import RetailTables

# HLL sketch size (log2 of buckets): about 0.8% relative standard error, exact in list mode for few values.
DISTINCT_SKETCH_LG_K = 14
# Rank error of the quantile summaries is about 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.75, 0.95)


def approx_distinct_products_per_store(t: RetailTables) -> DataFrame:
    """Estimated distinct products sold per store and year (mergeable HLL sketches)."""
    return t.sale.groupBy("store_number", F.year("time_stamp").cast("int").alias("year")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("pid", DISTINCT_SKETCH_LG_K)).cast("bigint").alias("distinct_products")
    )


def approx_daily_revenue_quantiles(t: RetailTables) -> DataFrame:
    """Approximate quartiles and 95th percentile of store daily revenue per state and year."""
    daily = daily_store_revenue(t).where(F.col("revenue").isNotNull())
    located = daily.join(t.store.select("store_number", "state"), "store_number")
    quantiles = F.percentile_approx("revenue", list(QUANTILES), QUANTILE_ACCURACY)
    grouped = located.groupBy("state", F.year("time_stamp").cast("int").alias("year")).agg(quantiles.alias("_q"))
    names = ("p25", "p50", "p75", "p95")
    return grouped.select(
        "state", "year", *[F.col("_q")[i].cast(REVENUE).alias(name) for i, name in enumerate(names)]
    )


def approx_top_products(t: RetailTables, k: int = 20) -> DataFrame:
    """Products selling the most units chain-wide.

    Tasks add up units by product before the shuffle, which moves one row per
    product and task; with that the exact sums cost less than a sketch.
    """
    units = t.sale.groupBy("pid").agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    return units.orderBy(F.col("units").desc(), "pid").limit(k)


def _uniform(*columns) -> F.Column:
    """A uniform draw in (0, 1) from a hash of the given columns."""
    return (F.pmod(F.xxhash64(*columns), F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)


def first_of_each(rows: DataFrame, keys: list[str], order: list[str], highest: F.Column, wanted: str, part: int = 10_000) -> DataFrame:
    """The first rows of each group of ``keys`` by the columns ``order``, as many as its column ``wanted`` says.

    The first column of ``order`` must lie between 0 and ``highest``. Rows are
    counted by ranges of it, of which there is one for every ``part`` wanted rows.
    Ranges before the last wanted row are taken whole and only the one that holds
    it is sorted, so no task sorts a whole group.
    """
    ranges = F.ceil(F.col(wanted) / part)
    placed = rows.withColumn("_range", F.least(F.floor(F.col(order[0]) / highest * ranges), ranges))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(*keys, "_range", wanted).agg(F.count("*").alias("_rows"))
    left = counts.withColumn("_left", F.col(wanted) - F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).where("_left > 0")
    names = [*keys, "_range"]
    found = left.select(*[F.col(name).alias(f"_of_{name}") for name in names], "_left", (F.col("_left") >= F.col("_rows")).alias("_all_of_it"))
    matched = placed.join(found, [F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in names])
    whole = matched.where("_all_of_it")
    in_order = Window.partitionBy(*names).orderBy(*order)
    cut = matched.where("NOT _all_of_it").withColumn("_rank", F.row_number().over(in_order)).where("_rank <= _left")
    return whole.select(*rows.columns).unionByName(cut.select(*rows.columns))


def sampled_category_revenue(t: RetailTables, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Revenue per category and year estimated from a stratified sample of sales.

    A stratum is a category and year. Of its n sale rows at least one and at
    most ``fraction`` * n (rounded up) are drawn, a row's chance growing with
    its value at retail price, so bulk orders are not left to luck. The sampled
    revenue per retail value, times the stratum's whole retail value, is the
    estimate. Only drawn rows meet the discounts.

    A row's draw is a hash of the seed, its file and its place there, so the
    same seed on the same files gives the same sample. With a fraction of 1 the
    result is exact.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    stratum = ["category_name", "year"]
    prices = t.broadcast_if_small(t.product.select("pid", F.col("retail_price").cast("double").alias("_price")), "product")
    value = F.coalesce(F.abs("quantity") * F.col("_price"), F.lit(0.0)) + 0.01
    rows = (
        t.sale.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
        .join(prices, "pid", "left")
        .join(membership(t), "pid")
        .withColumn("year", F.year("time_stamp").cast("int"))
        .withColumn("_value", value)
    )
    # One row for each year of a category.
    strata = rows.groupBy(stratum).agg(F.count("*").alias("_n"), F.sum("_value").alias("_all")).withColumn("_draws", F.ceil(fraction * F.col("_n")))
    chance = F.when(F.col("_draws") >= F.col("_n"), 1.0).otherwise(F.col("_draws") * F.col("_value") / F.col("_all"))
    # Rows are drawn by smallest order; those far beyond the last one drawn need no comparing.
    highest = 2 + 40 / F.col("_draws")
    candidates = (
        rows.join(t.broadcast_if_small(strata.withColumnRenamed("year", "_year"), "category"), (rows["year"].eqNullSafe(F.col("_year"))) & (rows["category_name"] == strata["category_name"]))
        .drop(strata["category_name"], "_year")
        .withColumn("_chance", chance)
        .withColumn("_order", _uniform(F.lit(seed), "_file", "_row", "category_name") / F.col("_chance"))
        .where(F.col("_order") < highest)
        .withColumn("_weight", 1 / F.least(F.col("_chance"), F.lit(1.0)))
    )
    kept = t.spark.read.parquet(write_snapshot(candidates, new_work_dir(t.spark, "sample-candidates")))
    first = first_of_each(kept, stratum, ["_order", "_file", "_row"], highest, "_draws")
    drawn = t.spark.read.parquet(write_snapshot(first, new_work_dir(t.spark, "sampled-sales")))
    sampled = drawn.groupBy(stratum).agg(
        F.count("*").alias("sampled_rows"), (F.first("_all") / F.sum(F.col("_value") * F.col("_weight"))).alias("_scale"), F.max(F.col("_draws") >= F.col("_n")).alias("_whole")
    )
    priced = price_sales_positive(drawn, t.product, t.have_discount, t.sale_date)
    revenue = priced.groupBy(stratum).agg(F.sum(F.col("revenue_cents") * F.col("_weight")).alias("_cents"))
    scale = F.when(F.col("_whole"), 1.0).otherwise(F.col("_scale"))
    joined = sampled.join(revenue.withColumnRenamed("year", "_y").withColumnRenamed("category_name", "_c"), F.col("category_name").eqNullSafe(F.col("_c")) & F.col("year").eqNullSafe(F.col("_y")), "left")
    return joined.select(*stratum, "sampled_rows", (F.col("_cents") * scale / 100).cast(REVENUE).alias("est_revenue"))
