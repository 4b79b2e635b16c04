"""Data quality checks: the rows that the reports silently drop or double.

Each check states one way in which the tables break the assumptions of the
reports (keys that repeat, references that dangle, days missing from the
calendar) and lists the offending rows with what is wrong with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.sources.tables import RetailTables


def _key_flag(df: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """The table's key with a true flag, for left joins; the keys used here are unique in their tables."""
    return df.select(*keys).withColumn(flag, F.lit(True))


def orphan_sales(t: RetailTables) -> DataFrame:
    """Sale rows naming a store or a product that the dimension tables lack."""
    stores = _key_flag(t.store, ["store_number"], "_store")
    products = _key_flag(t.product, ["pid"], "_product")
    flagged = t.sale.join(stores, "store_number", "left").join(products, "pid", "left")
    return flagged.where(F.col("_store").isNull() | F.col("_product").isNull()).select(
        "store_number",
        "pid",
        "time_stamp",
        "quantity",
        F.col("_store").isNull().alias("missing_store"),
        F.col("_product").isNull().alias("missing_product"),
    )


def duplicate_discount_keys(t: RetailTables) -> DataFrame:
    """Product-days with two or more discount rows, with their price spread."""
    grouped = t.have_discount.groupBy("pid", "time_stamp").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("dis_price").alias("distinct_prices"),
        F.min("dis_price").alias("min_price"),
        F.max("dis_price").alias("max_price"),
    )
    return grouped.where(F.col("rows") >= 2)


def _normalised(column: str) -> F.Column:
    return F.lower(F.trim(F.col(column)))


def store_city_mismatch(t: RetailTables) -> DataFrame:
    """Stores whose (city_name, state) matches no city row exactly, and whether a near match exists."""
    exact = t.city.select("city_name", "state")
    unmatched = t.store.join(exact, ["city_name", "state"], "left_anti")
    near = (
        t.city.select(_normalised("city_name").alias("_city"), _normalised("state").alias("_state"))
        .distinct()
        .withColumn("near_match", F.lit(True))
    )
    probed = unmatched.select(
        "store_number", "city_name", "state", _normalised("city_name").alias("_city"), _normalised("state").alias("_state")
    )
    return probed.join(near, ["_city", "_state"], "left").select(
        "store_number", "city_name", "state", F.coalesce(F.col("near_match"), F.lit(False)).alias("near_match")
    )


def uncategorised_products(t: RetailTables) -> DataFrame:
    """Products with no assignment to a known category, with their count of assignments of any name."""
    categorised = t.assign_to.join(t.category.select("category_name"), "category_name", "left_semi").select("pid")
    assignments = t.assign_to.groupBy("pid").agg(F.count(F.lit(1)).alias("assignments"))
    return (
        t.product.join(categorised, "pid", "left_anti")
        .join(assignments, "pid", "left")
        .select("pid", "product_name", F.coalesce(F.col("assignments"), F.lit(0)).cast("bigint").alias("assignments"))
    )


def discount_price_anomalies(t: RetailTables) -> DataFrame:
    """Discount rows of known products whose price is null, not positive, or above retail."""
    joined = t.have_discount.join(t.product.select("pid", "retail_price"), "pid")
    issue = (
        F.when(F.col("dis_price").isNull(), F.lit("null_price"))
        .when(F.col("dis_price") <= 0, F.lit("not_positive"))
        .when(F.col("dis_price") > F.col("retail_price"), F.lit("above_retail"))
    )
    return joined.select("pid", "time_stamp", "dis_price", "retail_price", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def sale_days_missing_from_calendar(t: RetailTables) -> DataFrame:
    """Days with sales or discounts that the sale calendar lacks, with row counts of each."""
    sales = t.sale.groupBy("time_stamp").agg(F.count(F.lit(1)).alias("sale_rows"))
    discounts = t.have_discount.groupBy("time_stamp").agg(F.count(F.lit(1)).alias("discount_rows"))
    days = sales.join(discounts, "time_stamp", "full_outer").join(t.sale_date.select("time_stamp"), "time_stamp", "left_anti")
    return days.select(
        "time_stamp",
        F.coalesce(F.col("sale_rows"), F.lit(0)).alias("sale_rows"),
        F.coalesce(F.col("discount_rows"), F.lit(0)).alias("discount_rows"),
    )


def assignment_reference_check(t: RetailTables) -> DataFrame:
    """Distinct assignments with an unknown category, an unknown product, or more than one copy."""
    pairs = t.assign_to.groupBy("pid", "category_name").agg(F.count(F.lit(1)).alias("copies"))
    categories = _key_flag(t.category, ["category_name"], "_category")
    products = _key_flag(t.product, ["pid"], "_product")
    flagged = pairs.join(categories, "category_name", "left").join(products, "pid", "left").select(
        "pid",
        "category_name",
        F.col("_category").isNull().alias("unknown_category"),
        F.col("_product").isNull().alias("unknown_product"),
        (F.col("copies") > 1).alias("repeated"),
        "copies",
    )
    return flagged.where(F.col("unknown_category") | F.col("unknown_product") | F.col("repeated"))


def campaign_calendar(t: RetailTables) -> DataFrame:
    """Per campaign: run days, those in the sale calendar, first and last day, and whether it is known."""
    calendar = _key_flag(t.sale_date, ["time_stamp"], "_in_calendar")
    runs = (
        t.have_camp.select("description", "time_stamp")
        .distinct()
        .join(calendar, "time_stamp", "left")
        .groupBy("description")
        .agg(
            F.count(F.lit(1)).alias("run_days"),
            F.count("_in_calendar").alias("days_in_calendar"),
            F.min("time_stamp").alias("first_day"),
            F.max("time_stamp").alias("last_day"),
        )
    )
    known = _key_flag(t.ad_camp, ["description"], "known")
    return known.join(runs, "description", "full_outer").select(
        "description",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        F.coalesce(F.col("run_days"), F.lit(0)).alias("run_days"),
        F.coalesce(F.col("days_in_calendar"), F.lit(0)).alias("days_in_calendar"),
        "first_day",
        "last_day",
    )


def discount_calendar_coverage(t: RetailTables) -> DataFrame:
    """Per known product and month: how often a sale day meets a discount row.

    Columns: ``pid``, ``month`` (its first day), ``discount_days`` (days with
    any discount row), ``chargeable_discount_days`` (days on which the store
    price rule would charge a discount: a price above 0 on a day of the sale
    calendar, in at least one of the day's discount rows), ``sale_days``
    (days with a sale row), ``sale_days_with_discount``
    (sale days the discount join matches at all) and
    ``sale_days_charged_discount`` (sale days the store rule charges at a
    discount). One row per product and month with a sale or discount day;
    rows without a day or naming an unknown product are left out.

    Sales and discounts are stacked into one set of (pid, day) flags. On large
    tables they are dealt by product and month, which spreads a hot product
    over its months and serves both aggregations with one shuffle.
    """
    known = t.product.select("pid")
    sold = (
        t.sale.where(F.col("time_stamp").isNotNull())
        .join(known, "pid", "left_semi")
        .select("pid", "time_stamp", F.lit(True).alias("_sold"), F.lit(False).alias("_disc"), F.lit(False).alias("_pos"))
    )
    offered = (
        t.have_discount.where(F.col("time_stamp").isNotNull())
        .join(known, "pid", "left_semi")
        .select(
            "pid",
            "time_stamp",
            F.lit(False).alias("_sold"),
            F.lit(True).alias("_disc"),
            F.coalesce(F.col("dis_price") > 0, F.lit(False)).alias("_pos"),
        )
    )
    stacked = sold.unionByName(offered).withColumn("month", F.trunc("time_stamp", "month"))
    days = (
        t.dealt(stacked, ["pid", "month"], "sale", "have_discount")
        .groupBy("pid", "month", "time_stamp")
        .agg(F.bool_or("_sold").alias("_sold"), F.bool_or("_disc").alias("_disc"), F.bool_or("_pos").alias("_pos"))
    )
    calendar = t.broadcast_if_small(
        t.sale_date.select("time_stamp").distinct().withColumn("_in_calendar", F.lit(True)), "sale_date"
    )
    flagged = days.join(calendar, "time_stamp", "left").withColumn(
        "_charge", F.col("_pos") & F.col("_in_calendar").isNotNull()
    )
    return flagged.groupBy("pid", "month").agg(
        F.count_if("_disc").alias("discount_days"),
        F.count_if("_charge").alias("chargeable_discount_days"),
        F.count_if("_sold").alias("sale_days"),
        F.count_if(F.col("_sold") & F.col("_disc")).alias("sale_days_with_discount"),
        F.count_if(F.col("_sold") & F.col("_charge")).alias("sale_days_charged_discount"),
    )


def sale_volume_gaps(t: RetailTables, threshold: float = 0.5) -> DataFrame:
    """Full weeks whose sale rows fall below ``threshold`` times the typical count for that week of the year.

    A week that lost part of its load (files missing or late) lowers every
    revenue report without any error. Each full week (Monday to Sunday,
    inside the span of sale days) is compared with the median row count of
    the same ISO week number over all years; the median keeps one bad year
    from hiding itself. Columns: ``week_start``, ``week_of_year``,
    ``sale_rows``, ``units``, ``typical_rows`` and ``row_ratio``.

    The sales are reduced to one row per week in a single aggregation; the
    rest works on those few hundred rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    week = F.date_trunc("week", F.col("time_stamp")).cast("date")
    weekly = (
        t.sale.where(F.col("time_stamp").isNotNull())
        .groupBy(week.alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("sale_rows"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.min("time_stamp").alias("_first"),
            F.max("time_stamp").alias("_last"),
        )
    )
    first_day = weekly.agg(F.min("_first")).scalar()
    last_day = weekly.agg(F.max("_last")).scalar()
    full = weekly.where(
        (F.col("week_start") >= first_day) & (F.date_add(F.col("week_start"), 6) <= last_day)
    ).withColumn("week_of_year", F.weekofyear("week_start"))
    same_week = Window.partitionBy("week_of_year")
    compared = full.withColumn("typical_rows", F.median("sale_rows").over(same_week)).withColumn(
        "row_ratio", F.col("sale_rows") / F.col("typical_rows")
    )
    return compared.where(F.col("row_ratio") < F.lit(threshold)).select(
        "week_start", "week_of_year", "sale_rows", "units", "typical_rows", "row_ratio"
    )
