"""Why the store revenue report and the city size report show different totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.pricing import POPULATION_BAND_EDGES, cents_to_revenue, population_band
from shopfloor.sources.tables import RetailTables


def revenue_report_reconciliation(t: RetailTables) -> DataFrame:
    """The steps from the store report's revenue to that of the city size report, per year.

    ``store_report`` is where the steps start and ``city_report`` is where they
    end: the first six amounts of a year add up to the seventh.

    * ``nonpositive_discount``: the city report also charges discount prices of 0 or less;
    * ``day_not_in_calendar``: and those of days outside the sale calendar, once per discount row;
    * ``no_city``, ``no_population``: it leaves out stores whose city is unknown or has no population;
    * ``incomplete_year``: and years in which some population band has no sale.

    Discounts are added up by product and day first, so a sale meets them as one
    row, and both rules are priced in one pass over the sales.
    """
    cents = (F.col("dis_price") * 100).cast("long")
    charged = F.col("dis_price") > 0
    discounts = t.have_discount.groupBy("pid", "time_stamp").agg(
        F.count("*").alias("_rows"),
        F.coalesce(F.sum(cents), F.lit(0)).alias("_any"),
        F.count("dis_price").alias("_any_rows"),
        F.coalesce(F.sum(F.when(charged, cents)), F.lit(0)).alias("_positive"),
        F.count_if(charged).alias("_positive_rows"),
    )
    retail = F.coalesce((F.col("retail_price") * 100).cast("long"), F.lit(0))
    in_calendar, matched = F.col("_in_calendar").isNotNull(), F.col("_rows").isNotNull()
    by_city_rule = F.when(matched, F.col("_any") + retail * (F.col("_rows") - F.col("_any_rows"))).otherwise(retail)
    by_store_rule = F.when(matched & in_calendar, F.col("_positive") + retail * (F.col("_rows") - F.col("_positive_rows"))).otherwise(retail)
    quantity = F.coalesce("quantity", F.lit(0)).cast("long")
    days = t.broadcast_if_small(t.sale_date.select("time_stamp", F.lit(True).alias("_in_calendar")), "sale_date")
    per_store = (
        t.sale.join(t.product.select("pid", "retail_price"), "pid")
        .join(days, "time_stamp", "left")
        .join(discounts, ["pid", "time_stamp"], "left")
        .groupBy("store_number", F.year("time_stamp").cast("int").alias("year"), in_calendar.alias("in_calendar"))
        .agg(F.sum(quantity * by_store_rule).alias("store_cents"), F.sum(quantity * by_city_rule).alias("city_cents"))
    )
    cities = t.city.select("city_name", "state", "population", F.lit(True).alias("_known"))
    places = t.store.select("store_number", "city_name", "state").join(cities, ["city_name", "state"], "left")
    band = population_band(F.col("population"))
    more = F.col("city_cents") - F.col("store_cents")
    yearly = (
        per_store.join(places, "store_number").groupBy("year")
        .agg(
            F.sum("store_cents").alias("store_report"),
            F.sum(F.when(F.col("in_calendar"), more)).alias("nonpositive_discount"),
            F.sum(F.when(~F.col("in_calendar"), more)).alias("day_not_in_calendar"),
            F.sum(F.when(F.col("_known").isNull(), -F.col("city_cents"))).alias("no_city"),
            F.sum(F.when(F.col("_known") & band.isNull(), -F.col("city_cents"))).alias("no_population"),
            F.sum(F.when(band.isNotNull(), F.col("city_cents"))).alias("_banded"),
            (F.count_distinct(band) == len(POPULATION_BAND_EDGES) + 1).alias("_complete"),
        )
        .withColumn("incomplete_year", F.when(~F.col("_complete"), -F.col("_banded")))
        .withColumn("city_report", F.when(F.col("_complete"), F.col("_banded")))
    )
    names = ("store_report", "nonpositive_discount", "day_not_in_calendar", "no_city", "no_population", "incomplete_year", "city_report")
    steps = F.array(*[F.struct(F.lit(name).alias("step"), F.coalesce(name, F.lit(0)).alias("cents")) for name in names])
    return yearly.select("year", F.inline(steps)).select("year", "step", cents_to_revenue(F.col("cents")).alias("amount"))
