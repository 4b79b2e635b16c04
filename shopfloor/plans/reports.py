"""The ten reports of the retail reporting site, as Spark plans.

Each report takes the table bundle and its parameters and returns an
unevaluated DataFrame; the caller's action runs it. Parameters are bound as
literals, never pasted into SQL text.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.calendar import month_bounds, month_index, month_label_of_index
from shopfloor.functions.pricing import cents_to_revenue, population_band, sum_revenue
from shopfloor.operators.aggregates import pivot_complete, rank_leaders, top_and_bottom
from shopfloor.operators.joins import campaign_days, membership, pids_in_category
from shopfloor.operators.pricing import (
    discounted_sales,
    price_sales_coalesce,
    price_sales_positive,
)
from shopfloor.sources.tables import RetailTables

# Childcare tiers (minutes) shown as the four columns of the childcare report.
CHILDCARE_TIERS = (0, 30, 45, 60)
ACTUAL_VS_PREDICTED = (
    "pid",
    "product_name",
    "retail_price",
    "total_sale_number",
    "discount_sale_number",
    "retail_sale_number",
    "actual_revenue",
    "predicted_revenue",
    "difference",
)


def summary_counts(t: RetailTables) -> DataFrame:
    """Five labelled counts for the home page, in a fixed order.

    A store with a null flag does not count as having food; a null time
    limit is not childcare. Campaigns are counted as rows, repeats included.
    """
    products = t.product.agg(F.count("pid").alias("n")).select(
        F.lit(1).alias("_order"), F.lit("Product").alias("name"), F.col("n").alias("count")
    )
    stores = t.store.agg(
        F.count("store_number").alias("stores"),
        F.count_if(F.col("restaurant") | F.col("snack_bar")).alias("food"),
        F.count_if(F.col("time_limit") != 0).alias("childcare"),
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit(2).alias("_order"), F.lit("Store").alias("name"), F.col("stores").alias("count")),
                F.struct(F.lit(3).alias("_order"), F.lit("Store with food").alias("name"), F.col("food").alias("count")),
                F.struct(
                    F.lit(4).alias("_order"), F.lit("Store with childcare").alias("name"), F.col("childcare").alias("count")
                ),
            )
        )
    )
    campaigns = t.ad_camp.agg(F.count("description").alias("n")).select(
        F.lit(5).alias("_order"), F.lit("Campaign").alias("name"), F.col("n").alias("count")
    )
    return (
        products.unionByName(stores)
        .unionByName(campaigns)
        .coalesce(1)
        .orderBy("_order")
        .select("name", F.col("count").cast("bigint"))
    )


def category_price_summary(t: RetailTables) -> DataFrame:
    """Per category: assigned products (pairs, repeats counted) and retail price statistics."""
    pairs = t.assign_to.join(t.category.select("category_name"), "category_name", "left_semi")
    joined = pairs.join(t.product.select("pid", "retail_price"), "pid", "inner")
    return (
        joined.groupBy("category_name")
        .agg(
            F.count(F.lit(1)).alias("total_quantity"),
            F.max("retail_price").alias("max_retail_price"),
            F.min("retail_price").alias("min_retail_price"),
            F.try_divide(F.sum("retail_price").cast("double"), F.count("retail_price")).alias("average_retail_price"),
        )
        .orderBy("category_name")
    )


def actual_vs_predicted_revenue(
    t: RetailTables,
    category: str = "Couches and Sofas",
    demand_factor: Decimal | str = Decimal("0.75"),
    threshold: int = 5000,
) -> DataFrame:
    """Each sold product of a category: actual revenue against a no-discount prediction.

    The prediction prices discounted units at retail, scaled by the demand
    factor. ``difference`` is shown only when its magnitude exceeds the
    threshold; the row stays either way and rows sort by the unmasked gap.
    """
    known = t.category.select("category_name")
    members = pids_in_category(t.assign_to.join(known, "category_name", "left_semi"), category)
    report = _actual_and_predicted(t, members, demand_factor)
    return _show_large_gaps(report, threshold).orderBy(F.col("_gap").desc_nulls_last(), F.col("pid")).drop("_gap")


def actual_vs_predicted_of_all_categories(
    t: RetailTables, demand_factor: Decimal | str = Decimal("0.75"), threshold: int = 5000
) -> DataFrame:
    """The rows of ``actual_vs_predicted_revenue`` for every category, with its name.

    A product is priced once, whatever the number of its categories.
    """
    members = membership(t)
    report = _actual_and_predicted(t, members.select("pid"), demand_factor)
    return _show_large_gaps(report, threshold).drop("_gap").join(members, "pid").select("category_name", *ACTUAL_VS_PREDICTED)


def _show_large_gaps(report: DataFrame, threshold: int) -> DataFrame:
    gap = (F.col("actual_revenue") - F.col("predicted_revenue")).cast("decimal(38,4)")
    return report.withColumn("_gap", gap).withColumn("difference", F.when(F.abs(F.col("_gap")) > F.lit(threshold), F.col("_gap")))


def _actual_and_predicted(t: RetailTables, pids: DataFrame, demand_factor: Decimal | str) -> DataFrame:
    """Units, actual and predicted revenue of the sold products among ``pids``."""
    factor = Decimal(str(demand_factor))
    sales = t.sale.join(pids, "pid", "left_semi")
    priced = price_sales_positive(sales, t.product, t.have_discount, t.sale_date)
    per_product = priced.groupBy("pid").agg(
        F.sum("quantity").alias("total_sale_number"),
        F.sum(F.when(F.col("discounted"), F.col("quantity")).otherwise(0)).alias("discount_sale_number"),
        F.sum(F.when(F.col("discounted"), F.col("revenue_cents")).otherwise(0)).alias("_discount_cents"),
    )
    retail_units = F.col("total_sale_number") - F.col("discount_sale_number")
    actual = (retail_units * F.col("retail_price") + cents_to_revenue(F.col("_discount_cents"))).cast("decimal(38,2)")
    predicted = (
        (F.lit(factor) * F.col("discount_sale_number") + retail_units) * F.col("retail_price")
    ).cast("decimal(38,4)")
    return per_product.join(t.product.select("pid", "product_name", "retail_price"), "pid").select(
        "pid",
        "product_name",
        "retail_price",
        F.col("total_sale_number").cast("bigint").alias("total_sale_number"),
        F.col("discount_sale_number").cast("bigint").alias("discount_sale_number"),
        retail_units.cast("bigint").alias("retail_sale_number"),
        actual.alias("actual_revenue"),
        predicted.alias("predicted_revenue"),
    )


def yearly_store_revenue(t: RetailTables, stores: DataFrame | None = None) -> DataFrame:
    """Revenue per store_number and calendar year under the store price rule.

    ``stores`` restricts the sales to those stores before they are priced,
    so a one-state report never prices the other states' sales.
    """
    sales = t.sale if stores is None else t.sale.join(stores.select("store_number"), "store_number", "left_semi")
    priced = price_sales_positive(sales, t.product, t.have_discount, t.sale_date)
    return priced.groupBy("store_number", F.year("time_stamp").alias("sales_year")).agg(
        sum_revenue().alias("revenue")
    )


def store_revenue_by_year(t: RetailTables, state: str) -> DataFrame:
    """Yearly revenue of each store of one state (exact match), by year then revenue."""
    stores = t.store.where(F.col("state") == F.lit(state)).select("store_number", "street_address", "city_name")
    yearly = yearly_store_revenue(t, stores)
    return (
        yearly.join(stores, "store_number")
        .select("store_number", "street_address", "city_name", F.col("sales_year").cast("int"), "revenue")
        .orderBy(F.col("sales_year").asc(), F.col("revenue").desc_nulls_last(), F.col("store_number"))
    )


def special_day_sales(t: RetailTables, category: str = "Outdoor Furniture", month: int = 2, day: int = 2) -> DataFrame:
    """Per year: units of a category in total, per average day (/365) and on one calendar day.

    One aggregation pass over the category's sales; years without a sale on
    the special day drop out.
    """
    sales = t.sale.join(pids_in_category(t.assign_to, category), "pid", "left_semi")
    on_day = (F.month("time_stamp") == F.lit(month)) & (F.dayofmonth("time_stamp") == F.lit(day))
    yearly = sales.groupBy(F.year("time_stamp").alias("year")).agg(
        F.sum("quantity").alias("total_sale"),
        F.sum(F.when(on_day, F.col("quantity"))).alias("groundhog_sale"),
        F.count_if(on_day).alias("_day_rows"),
    )
    daily = F.round(F.col("total_sale").cast("decimal(20,0)") / F.lit(365), 4).cast("decimal(24,4)")
    return (
        yearly.where(F.col("_day_rows") > 0)
        .select(
            F.col("year").cast("int"),
            F.col("total_sale").cast("bigint"),
            daily.alias("daily_sale"),
            F.col("groundhog_sale").cast("bigint"),
        )
        .orderBy("year")
    )


def top_state_per_category(t: RetailTables, year: int, month: int) -> DataFrame:
    """For one month, the state or states whose stores sold most units of each category."""
    schema = "category_name string, state string, number_of_unit bigint"
    if not 1 <= month <= 12:
        return t.spark.createDataFrame([], schema)
    units = _units_by_state(t, t.sales_between(*month_bounds(year, month)))
    return rank_leaders(units, "category_name", "number_of_unit").orderBy("category_name", "state")


def top_states_of_all_months(t: RetailTables) -> DataFrame:
    """The rows of ``top_state_per_category`` for every month with sales, with the month's label."""
    units = _units_by_state(t, t.sale.withColumn("_month", month_index(F.col("time_stamp"))), "_month")
    leaders = rank_leaders(units, ["_month", "category_name"], "number_of_unit")
    return leaders.select(month_label_of_index(F.col("_month")).alias("month"), "category_name", "state", "number_of_unit")


def _units_by_state(t: RetailTables, sales: DataFrame, *periods: str) -> DataFrame:
    """Units of each category sold by the stores of each state."""
    located = sales.join(t.store.select("store_number", "state"), "store_number")
    # Summed per product first, so a product with many sales meets its categories as a few rows.
    per_product = located.groupBy(*periods, "pid", "state").agg(F.sum("quantity").alias("quantity"))
    categorised = per_product.join(t.assign_to.select("pid", "category_name"), "pid")
    return categorised.groupBy(*periods, "category_name", "state").agg(F.sum("quantity").alias("number_of_unit"))


def city_size_sales(t: RetailTables, sales: DataFrame | None = None) -> DataFrame:
    """Sales priced by the cross-tab rule, with the population band of the store's city.

    Stores are matched to cities on the exact (city_name, state) pair; the
    store-city table is small and joins the sales before pricing, so sales
    of stores without a city drop out before the discount join.
    """
    located = t.store.select("store_number", "city_name", "state").join(
        t.city.select("city_name", "state", "population"), ["city_name", "state"]
    )
    located = t.broadcast_if_small(located.select("store_number", "population"), "store")
    sales = (t.sale if sales is None else sales).join(located, "store_number")
    priced = price_sales_coalesce(sales, t.product, t.have_discount)
    return priced.withColumn("band", population_band(F.col("population")))


def revenue_by_city_size(t: RetailTables, start_year: int | None = None, end_year: int | None = None) -> DataFrame:
    """Yearly revenue across four city population bands, for years where every band sold.

    Without years, all sales count.
    """
    sales = t.sale
    if start_year is not None and end_year is not None:
        if start_year > end_year:
            raise ValueError("start_year must not be after end_year")
        sales = t.sales_between(dt.date(start_year, 1, 1), dt.date(end_year + 1, 1, 1))
    banded = city_size_sales(t, sales)
    return _revenue_crosstab(banded, F.year("time_stamp").alias("year"), "band", (1, 2, 3, 4)).orderBy("year")


def _revenue_crosstab(df: DataFrame, row, column: str, values) -> DataFrame:
    table = pivot_complete(df, row, column, values, "revenue_cents")
    return table.select(
        *[c if not c.startswith("revenue_") else cents_to_revenue(F.col(c)).alias(c) for c in table.columns]
    )


def latest_calendar_month(t: RetailTables) -> dt.date | None:
    """First day of the month of the latest sale_date (a one-row aggregate)."""
    latest = t.sale_date.agg(F.max("time_stamp").alias("d")).first()["d"]
    return None if latest is None else latest.replace(day=1)


def revenue_by_childcare(t: RetailTables, months: int = 12, tiers=CHILDCARE_TIERS) -> DataFrame:
    """Monthly revenue by childcare tier over the months ending at the latest calendar month.

    The window is the anchor month and the ``months - 1`` before it, with no
    upper bound; it is applied as a date literal so the scan prunes by it.
    """
    anchor = latest_calendar_month(t)
    schema = "month string, " + ", ".join(f"revenue_{i} decimal(38,2)" for i in range(1, len(tiers) + 1))
    if anchor is None:
        return t.spark.createDataFrame([], schema)
    first_index = anchor.year * 12 + anchor.month - 1 - (months - 1)
    window_start = dt.date(first_index // 12, first_index % 12 + 1, 1)
    stores = t.store.where(F.col("time_limit").isin(*tiers)).select("store_number", "time_limit")
    sales = t.sales_between(window_start).join(stores, "store_number")
    priced = price_sales_coalesce(sales, t.product, t.have_discount)
    table = _revenue_crosstab(priced, month_index(F.col("time_stamp")).alias("_month"), "time_limit", tiers)
    labelled = table.select(month_label_of_index(F.col("_month")).alias("month"), *table.columns[1:])
    return labelled.orderBy("month")


def restaurant_impact(t: RetailTables) -> DataFrame:
    """Units per category at stores with and without a restaurant.

    The flag's three values stay apart: a null flag is labelled 'Restaurant'
    but forms its own row, after the true row.
    """
    known = t.category.select("category_name")
    categories = t.assign_to.join(known, "category_name", "left_semi").select("pid", "category_name")
    categories = t.broadcast_if_small(categories, "assign_to")
    located = t.sale.join(t.store.select("store_number", "restaurant"), "store_number")
    per_product = located.groupBy("pid", "restaurant").agg(F.sum("quantity").alias("quantity"))
    grouped = per_product.join(categories, "pid").groupBy("category_name", "restaurant").agg(F.sum("quantity").alias("quantity_sold"))
    return grouped.orderBy(F.col("category_name"), F.col("restaurant").asc_nulls_last()).select(
        F.col("category_name").alias("category"),
        F.when(F.col("restaurant") == F.lit(False), F.lit("Non-restaurant")).otherwise(F.lit("Restaurant")).alias("store_type"),
        F.col("quantity_sold").cast("bigint"),
    )


def campaign_units_per_product(t: RetailTables) -> DataFrame:
    """Discounted units per product on and off campaign days (no cut)."""
    sales = discounted_sales(t.sale, t.product, t.have_discount)
    days = campaign_days(t.have_camp, t.sale_date).select("time_stamp", F.lit(True).alias("_campaign"))
    flagged = sales.join(t.broadcast_if_small(days, "have_camp"), "time_stamp", "left")
    per_product = flagged.groupBy("pid").agg(
        F.sum("quantity").alias("_total"),
        F.coalesce(F.sum(F.when(F.col("_campaign"), F.col("quantity"))), F.lit(0)).alias("sold_during_campaign"),
    )
    outside = F.col("_total") - F.col("sold_during_campaign")
    return per_product.select(
        F.col("pid").alias("product_id"),
        F.col("sold_during_campaign").cast("bigint"),
        outside.cast("bigint").alias("sold_outside_campaign"),
        (F.col("sold_during_campaign") - outside).cast("bigint").alias("difference"),
    )


def campaign_impact(t: RetailTables, k: int = 10) -> DataFrame:
    """Products with the largest and smallest campaign-day lead in discounted units.

    A product whose discounted sales all lack a quantity has no difference, which
    counts as smaller than any number.
    """
    per_product = campaign_units_per_product(t)
    chosen = top_and_bottom(per_product, "difference", "product_id", k)
    names = t.product.select(F.col("pid").alias("product_id"), "product_name")
    return chosen.join(names, "product_id").select(
        "product_id", "product_name", "sold_during_campaign", "sold_outside_campaign", "difference"
    ).orderBy(F.col("difference").desc_nulls_last(), F.col("product_id"))
