"""Revenue and unit analyses over priced sales.

All of them start from the store price rule (``priced_sales``). Reports
by category first aggregate per product (or per product and period) and
only then join the product-to-category pairs: the join then moves one row
per product and period instead of every sale, and a product that holds a
large share of all sales is reduced to a handful of rows by map-side
partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.calendar import month_index, month_label_of_index
from shopfloor.functions.pricing import cents_to_revenue, revenue_cents, sum_revenue
from shopfloor.operators.aggregates import rank_within_groups, top_k_per_group
from shopfloor.operators.joins import campaign_days, membership
from shopfloor.operators.pricing import discounted_sales, price_sales_positive, priced_sales
from shopfloor.plans.reports import city_size_sales, yearly_store_revenue
from shopfloor.schemas import REVENUE
from shopfloor.sources.tables import RetailTables


def store_priced_sales(t: RetailTables) -> DataFrame:
    return priced_sales(t.sale, t.product, t.have_discount, t.sale_date)


def daily_store_revenue(t: RetailTables) -> DataFrame:
    """Units and revenue of each store on each day it sold something."""
    return store_priced_sales(t).groupBy("store_number", "time_stamp").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        sum_revenue().alias("revenue"),
    )


def monthly_category_revenue(t: RetailTables) -> DataFrame:
    """Units and revenue per category and 'YYYY-MM' month; a product counts in each of its categories."""
    per_product = store_priced_sales(t).groupBy("pid", month_index(F.col("time_stamp")).alias("_month")).agg(
        F.sum("quantity").alias("units"), F.sum("revenue_cents").alias("revenue_cents")
    )
    members = membership(t)
    per_category = (
        per_product.join(members, "pid")
        .groupBy("category_name", "_month")
        .agg(F.sum("units").cast("bigint").alias("units"), sum_revenue().alias("revenue"))
    )
    return per_category.select("category_name", month_label_of_index(F.col("_month")).alias("month"), "units", "revenue")


def state_year_revenue(t: RetailTables) -> DataFrame:
    """Revenue of all stores of each state per calendar year (sales of unknown stores drop out)."""
    yearly = yearly_store_revenue(t)
    return (
        yearly.join(t.store.select("store_number", "state"), "store_number")
        .groupBy("state", F.col("sales_year").cast("int").alias("year"))
        .agg(F.sum("revenue").cast(REVENUE).alias("revenue"))
    )


def store_yearly_revenue(t: RetailTables) -> DataFrame:
    """Yearly revenue of every store in the store table (all states), with its state."""
    yearly = yearly_store_revenue(t)
    return yearly.join(t.store.select("store_number", "state"), "store_number").select(
        "state", "store_number", F.col("sales_year").cast("int").alias("sales_year"), "revenue"
    )


def store_revenue_rank_in_state(t: RetailTables) -> DataFrame:
    """Rank of each store's yearly revenue within its state (ties share a rank, nulls last).

    The rank is computed in value ranges (``rank_within_groups``), so a state
    holding a large share of all stores is never sorted in a single task.
    """
    yearly = store_yearly_revenue(t)
    ranked = rank_within_groups(yearly, ["state", "sales_year"], "revenue", "rank_in_state", "stores_in_state")
    return ranked.select("state", "sales_year", "store_number", "revenue", "rank_in_state", "stores_in_state")


def store_year_over_year_growth(t: RetailTables) -> DataFrame:
    """Each store's yearly revenue against the calendar year before (not the latest earlier year).

    The previous year is read with ``lag`` over the store's own years, one
    row per year, so the sales are aggregated once; the value counts only
    when the earlier row is exactly the year before.
    """
    yearly = store_yearly_revenue(t).select("store_number", "sales_year", "revenue")
    by_year = Window.partitionBy("store_number").orderBy("sales_year")
    previous_revenue = F.when(
        F.lag("sales_year").over(by_year) == F.col("sales_year") - 1, F.lag("revenue").over(by_year)
    )
    growth = F.when(
        F.col("previous_revenue").isNotNull() & (F.col("previous_revenue") != 0) & F.col("revenue").isNotNull(),
        (F.col("revenue") - F.col("previous_revenue")).cast("double") / F.col("previous_revenue").cast("double"),
    )
    return yearly.withColumn("previous_revenue", previous_revenue).select(
        "store_number", "sales_year", "revenue", "previous_revenue", growth.alias("growth")
    )


def monthly_revenue_running_total(t: RetailTables) -> DataFrame:
    """Chain revenue per month and its running total within the calendar year."""
    monthly = (
        store_priced_sales(t)
        .groupBy(month_index(F.col("time_stamp")).alias("_month"))
        .agg(sum_revenue().alias("revenue"))
        .select(month_label_of_index(F.col("_month")).alias("month"), "revenue")
    )
    year_so_far = (
        Window.partitionBy(F.substring("month", 1, 4))
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.select("month", "revenue", F.sum("revenue").over(year_so_far).cast(REVENUE).alias("year_to_date"))


def store_units_moving_average(t: RetailTables, days: int = 7) -> DataFrame:
    """Each store's daily units and their trailing average over ``days`` calendar days.

    Days without sales count as 0: the window is a range over the day
    number, so gaps shorten the sum rather than stretching the window.
    """
    daily = t.sale.groupBy("store_number", "time_stamp").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units")
    )
    day_number = F.unix_date(F.col("time_stamp"))
    trailing = Window.partitionBy("store_number").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return daily.select(
        "store_number", "time_stamp", "units", (F.sum("units").over(trailing) / F.lit(days)).alias("avg_7d")
    )


def holiday_sales_lift(t: RetailTables, half_width: int = 7) -> DataFrame:
    """Chain units on each holiday against the daily average of the surrounding days.

    The baseline covers ``half_width`` days on each side, the holiday
    itself excluded. Each holiday is expanded into its window of day
    offsets and equi-joined to the chain's daily units, so no range join
    or pairwise comparison is needed.
    """
    daily = t.sale.groupBy("time_stamp").agg(F.sum("quantity").alias("units"))
    offsets = t.holiday.select(
        "time_stamp", "holiday_name", F.explode(F.sequence(F.lit(-half_width), F.lit(half_width))).alias("offset")
    ).withColumn("day", F.date_add(F.col("time_stamp"), F.col("offset")))
    joined = offsets.join(daily.withColumnRenamed("time_stamp", "day"), "day", "left")
    per_holiday = joined.groupBy("time_stamp", "holiday_name").agg(
        F.coalesce(F.sum(F.when(F.col("offset") == 0, F.col("units"))), F.lit(0)).cast("bigint").alias("units"),
        (F.coalesce(F.sum(F.when(F.col("offset") != 0, F.col("units"))), F.lit(0)) / F.lit(2 * half_width)).alias(
            "baseline"
        ),
    )
    return per_holiday.select(
        "time_stamp",
        "holiday_name",
        "units",
        "baseline",
        F.when(F.col("baseline") != 0, F.col("units") / F.col("baseline")).alias("lift"),
    )


def discount_share_by_category(t: RetailTables) -> DataFrame:
    """Per category: units sold, units sold at a discount price, and the discounted share."""
    per_product = store_priced_sales(t).groupBy("pid").agg(
        F.sum("quantity").alias("total_units"),
        F.sum(F.when(F.col("discounted"), F.col("quantity")).otherwise(0)).alias("discounted_units"),
    )
    members = membership(t)
    per_category = per_product.join(members, "pid").groupBy("category_name").agg(
        F.sum("total_units").cast("bigint").alias("total_units"),
        F.sum("discounted_units").cast("bigint").alias("discounted_units"),
    )
    return per_category.select(
        "*",
        F.when(F.col("total_units") != 0, F.col("discounted_units") / F.col("total_units")).alias("share"),
    )


def campaign_flagged_sales(t: RetailTables) -> DataFrame:
    """Discounted sales of known products with ``on_campaign`` telling whether a campaign ran that day."""
    days = campaign_days(t.have_camp, t.sale_date).select("time_stamp", F.lit(True).alias("on_campaign"))
    sales = discounted_sales(t.sale, t.product, t.have_discount)
    flagged = sales.join(t.broadcast_if_small(days, "have_camp"), "time_stamp", "left")
    return flagged.withColumn("on_campaign", F.coalesce(F.col("on_campaign"), F.lit(False)))


def campaign_impact_by_category(t: RetailTables) -> DataFrame:
    """Per category: discounted units on campaign days against other days."""
    per_product = campaign_flagged_sales(t).groupBy("pid").agg(
        F.sum(F.when(F.col("on_campaign"), F.col("quantity")).otherwise(0)).alias("during"),
        F.sum(F.when(~F.col("on_campaign"), F.col("quantity")).otherwise(0)).alias("outside"),
    )
    members = membership(t)
    per_category = per_product.join(members, "pid").groupBy("category_name").agg(
        F.sum("during").cast("bigint").alias("sold_during_campaign"),
        F.sum("outside").cast("bigint").alias("sold_outside_campaign"),
    )
    return per_category.withColumn(
        "difference", (F.col("sold_during_campaign") - F.col("sold_outside_campaign")).cast("bigint")
    )


def product_revenue(t: RetailTables) -> DataFrame:
    """Revenue per product over priced sales."""
    return store_priced_sales(t).groupBy("pid").agg(sum_revenue().alias("revenue"))


def top_products_per_category(t: RetailTables, k: int = 10) -> DataFrame:
    """The k products with the highest revenue in each category (ties by pid, nulls last)."""
    members = membership(t)
    ranked = product_revenue(t).join(members, "pid")
    top = top_k_per_group(ranked, "category_name", "revenue", "pid", k)
    return top.join(t.product.select("pid", "product_name"), "pid").select(
        "category_name", F.col("position").cast("int"), "pid", "product_name", "revenue"
    )


def product_sales_concentration(t: RetailTables) -> DataFrame:
    """Each product's share of all sale rows and of all units.

    The per-product counts are partially aggregated, so a product with a
    large share of the rows costs no more than any other. The chain totals
    are one scalar subquery over those per-product counts, which reads the
    same shuffle output instead of scanning the sales again.
    """
    per_product = t.sale.groupBy("pid").agg(
        F.count(F.lit(1)).alias("sale_rows"), F.sum("quantity").alias("units")
    )
    all_rows = per_product.agg(F.sum("sale_rows")).scalar()
    all_units = per_product.agg(F.sum("units")).scalar()
    return per_product.select(
        "pid",
        "sale_rows",
        (F.col("sale_rows") / all_rows).alias("row_share"),
        F.col("units").cast("bigint").alias("units"),
        F.when(all_units != 0, F.col("units") / all_units).alias("unit_share"),
    )


def food_amenity_revenue(t: RetailTables) -> DataFrame:
    """Yearly revenue of stores with a food offer against stores without, per store and in total."""
    yearly = yearly_store_revenue(t)
    stores = t.store.select(
        "store_number",
        (F.coalesce(F.col("restaurant"), F.lit(False)) | F.coalesce(F.col("snack_bar"), F.lit(False))).alias("has_food"),
    )
    per_group = yearly.join(stores, "store_number").groupBy(F.col("sales_year").cast("int").alias("year"), "has_food").agg(
        F.count(F.lit(1)).alias("stores"), F.sum("revenue").cast(REVENUE).alias("revenue")
    )
    return per_group.withColumn("revenue_per_store", F.col("revenue").cast("double") / F.col("stores"))


def city_band_store_average(t: RetailTables) -> DataFrame:
    """Per year and city population band: selling stores, revenue and revenue per store."""
    banded = city_size_sales(t).where(F.col("band").isNotNull())
    per_store = banded.groupBy("store_number", "band", F.year("time_stamp").alias("year")).agg(
        F.sum("revenue_cents").alias("revenue_cents")
    )
    per_band = per_store.groupBy(F.col("year").cast("int").alias("year"), F.col("band").cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("stores"), sum_revenue().alias("revenue")
    )
    return per_band.withColumn("revenue_per_store", F.col("revenue").cast("double") / F.col("stores"))


def weekday_sales_profile(t: RetailTables) -> DataFrame:
    """Units per ISO weekday (1 = Monday) and category, averaged over the calendar's days of that weekday."""
    weekday = (F.weekday(F.col("time_stamp")) + 1).alias("weekday")
    per_product = t.sale.groupBy("pid", weekday).agg(F.sum("quantity").alias("units"))
    members = membership(t)
    per_category = per_product.join(members, "pid").groupBy("category_name", "weekday").agg(
        F.sum("units").cast("bigint").alias("units")
    )
    calendar = t.sale_date.groupBy(weekday).agg(F.count(F.lit(1)).alias("calendar_days"))
    return per_category.join(calendar, "weekday", "left").select(
        "category_name",
        F.col("weekday").cast("int"),
        "units",
        F.coalesce(F.col("calendar_days"), F.lit(0)).cast("bigint").alias("calendar_days"),
        F.try_divide(F.col("units").cast("double"), F.col("calendar_days")).alias("avg_units"),
    )


def product_sales_span(t: RetailTables) -> DataFrame:
    """First and last sale day, selling days and units of every product that ever sold."""
    per_product = t.sale.groupBy("pid").agg(
        F.min("time_stamp").alias("first_day"),
        F.max("time_stamp").alias("last_day"),
        F.countDistinct("time_stamp").alias("selling_days"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    known = t.product.select("pid", F.lit(True).alias("known"))
    return per_product.join(known, "pid", "left").select(
        "pid",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        "first_day",
        "last_day",
        "selling_days",
        "units",
    )


# grouping_id bits follow (state, category_name, year); a set bit means rolled up.
ROLLUP_LEVELS = {0: "state_category_year", 1: "state_category", 3: "state", 7: "total"}


def revenue_rollup(t: RetailTables) -> DataFrame:
    """Revenue by state, category and year with every subtotal level and a grand total."""
    names = membership(t).groupBy("pid").agg(F.collect_list("category_name").alias("_categories"))
    listed = t.product.join(t.broadcast_if_small(names, "assign_to"), "pid")
    products = t.hinted(listed, "product", "assign_to")
    priced = price_sales_positive(t.sale, products, t.have_discount, t.sale_date, keep=["_categories"])
    facts = priced.join(t.store.select("store_number", "state"), "store_number").select(
        "state", F.year("time_stamp").alias("year"), "revenue_cents", F.explode("_categories").alias("category_name")
    )
    # Tasks add up their own sales first, so one row per state, category and year is shuffled and not one per product.
    rolled = (
        facts.groupBy("state", "category_name", "year")
        .agg(F.sum("revenue_cents").alias("revenue_cents"))
        .rollup("state", "category_name", "year")
        .agg(sum_revenue().alias("revenue"), F.grouping_id().alias("_gid"))
    )
    level = F.lit(None).cast("string")
    for gid, name in ROLLUP_LEVELS.items():
        level = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(level)
    return rolled.select(level.alias("level"), "state", "category_name", F.col("year").cast("int"), "revenue")


def store_assortment(t: RetailTables) -> DataFrame:
    """Per store and year: distinct products sold and distinct known categories they span.

    The sales are scanned once: their distinct (store, year, pid) triples
    meet each product's sorted list of known categories (a few names per
    product, broadcast when assign_to is small) and are spread over it, each
    product marked once, at its first category or as uncategorised. Two
    small aggregations then count products and categories. A null pid is no
    product.
    """
    sales = t.sale.select("store_number", F.year("time_stamp").alias("year"), "pid")
    sold = t.dealt(sales, ["store_number", "pid"], "sale").distinct()
    categories_of = t.broadcast_if_small(
        membership(t).groupBy("pid").agg(F.sort_array(F.collect_list("category_name")).alias("_categories")),
        "assign_to",
    )
    spread = sold.join(categories_of, "pid", "left").select(
        "store_number", "year", "pid", F.posexplode_outer("_categories").alias("_pos", "category_name")
    )
    counted_here = F.col("pid").isNotNull() & F.coalesce(F.col("_pos") == 0, F.lit(True))
    per_category = spread.groupBy("store_number", "year", "category_name").agg(
        F.count_if(counted_here).alias("_products")
    )
    return per_category.groupBy("store_number", "year").agg(
        F.sum("_products").cast("bigint").alias("products"),
        F.count("category_name").cast("bigint").alias("categories"),
    ).select("store_number", F.col("year").cast("int"), "products", "categories")


def discount_cost_by_category(t: RetailTables) -> DataFrame:
    """Per category and year: sales valued at retail, actual revenue, and what the discounts cost.

    Priced by the store rule; ``discount_cost`` is the retail value minus the
    revenue, so a discount price above retail shows as a negative cost.
    """
    priced = price_sales_positive(t.sale, t.product, t.have_discount, t.sale_date)
    retail_cents = revenue_cents(F.col("retail_price"), F.col("quantity"))
    per_product = priced.groupBy("pid", F.year("time_stamp").alias("year")).agg(
        F.sum(retail_cents).alias("retail_cents"), F.sum("revenue_cents").alias("revenue_cents")
    )
    per_category = per_product.join(membership(t), "pid").groupBy("category_name", F.col("year").cast("int").alias("year")).agg(
        sum_revenue("retail_cents").alias("retail_value"),
        sum_revenue("revenue_cents").alias("revenue"),
    )
    return per_category.withColumn("discount_cost", (F.col("retail_value") - F.col("revenue")).cast(REVENUE))


def returns_by_store_month(t: RetailTables) -> DataFrame:
    """Returns per store and 'YYYY-MM' month: sale rows with a negative quantity.

    Priced by the store rule, like the revenue reports. Columns:
    ``store_number``, ``month``, ``return_rows``, ``returned_units`` and
    ``returned_value`` (both as positive amounts), ``sold_units`` (units of
    rows with a positive quantity) and ``return_share`` (returned_units /
    sold_units, null without sold units). Only store-months with a return;
    rows without a day or a quantity are left out.
    """
    priced = store_priced_sales(t).where(F.col("time_stamp").isNotNull() & F.col("quantity").isNotNull())
    is_return = F.col("quantity") < 0
    monthly = (
        priced.groupBy("store_number", month_index(F.col("time_stamp")).alias("_month"))
        .agg(
            F.count_if(is_return).alias("return_rows"),
            (-F.sum(F.when(is_return, F.col("quantity")))).cast("bigint").alias("returned_units"),
            (-F.sum(F.when(is_return, F.col("revenue_cents")))).alias("_returned_cents"),
            F.sum(F.when(F.col("quantity") > 0, F.col("quantity")).otherwise(0)).cast("bigint").alias("sold_units"),
        )
        .where(F.col("return_rows") > 0)
    )
    return monthly.select(
        "store_number",
        month_label_of_index(F.col("_month")).alias("month"),
        "return_rows",
        "returned_units",
        cents_to_revenue(F.col("_returned_cents")).alias("returned_value"),
        "sold_units",
        F.try_divide(F.col("returned_units").cast("double"), F.col("sold_units").cast("double")).alias("return_share"),
    )


def bulk_order_share_by_category(t: RetailTables, threshold: int = 10) -> DataFrame:
    """Per category and year, how much of the trade comes in bulk orders (``threshold`` units or more in one row).

    Bulk rows make weekly demand heavy-tailed, which is why the forecast
    uses a median level. Priced by the store rule; a product counts in each
    of its known categories. Columns: ``category_name``, ``year``, ``rows``,
    ``bulk_rows``, ``units``, ``bulk_units``, ``revenue``, ``bulk_revenue``,
    ``bulk_unit_share`` and ``bulk_revenue_share``. Rows without a day or a
    quantity are left out.
    """
    if threshold < 1:
        raise ValueError("threshold must be at least 1 unit")
    priced = store_priced_sales(t).where(F.col("time_stamp").isNotNull() & F.col("quantity").isNotNull())
    bulk = F.col("quantity") >= F.lit(threshold)
    per_product = priced.groupBy("pid", F.year("time_stamp").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bulk).alias("bulk_rows"),
        F.sum("quantity").alias("units"),
        F.sum(F.when(bulk, F.col("quantity")).otherwise(0)).alias("bulk_units"),
        F.sum("revenue_cents").alias("revenue_cents"),
        F.sum(F.when(bulk, F.col("revenue_cents")).otherwise(0)).alias("bulk_cents"),
    )
    per_category = per_product.join(membership(t), "pid").groupBy("category_name", "year").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("bulk_rows").cast("bigint").alias("bulk_rows"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("bulk_units").cast("bigint").alias("bulk_units"),
        sum_revenue("revenue_cents").alias("revenue"),
        sum_revenue("bulk_cents").alias("bulk_revenue"),
    )
    return per_category.select(
        "category_name",
        F.col("year").cast("int"),
        "rows",
        "bulk_rows",
        "units",
        "bulk_units",
        "revenue",
        "bulk_revenue",
        F.try_divide(F.col("bulk_units").cast("double"), F.col("units").cast("double")).alias("bulk_unit_share"),
        F.try_divide(F.col("bulk_revenue").cast("double"), F.col("revenue").cast("double")).alias("bulk_revenue_share"),
    )
