"""What campaigns did to sales, run by run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.sources.tables import RetailTables

BASELINE_DAYS = 28


def campaign_runs(have_camp: DataFrame) -> DataFrame:
    """description, first_day and last_day of each unbroken row of days of a campaign; repeated rows count once."""
    days = have_camp.select("description", "time_stamp").where(F.col("time_stamp").isNotNull()).distinct()
    # Days in a row stay equally far from their numbers.
    number = F.row_number().over(Window.partitionBy("description").orderBy("time_stamp"))
    start = F.date_sub("time_stamp", number).alias("_start")
    return days.select("description", "time_stamp", start).groupBy("description", "_start").agg(
        F.min("time_stamp").alias("first_day"), F.max("time_stamp").alias("last_day")
    ).drop("_start")


def campaign_run_lift(t: RetailTables) -> DataFrame:
    """Units sold on the days of each campaign run against the same weekdays of the four weeks before.

    Only days of the sale calendar count, and only days without any campaign are
    compared with. ``expected`` adds up the average units of the weekday of each
    day of the run; it is null if a weekday has no day to compare with.
    Campaigns that run at the same time each get all units of a day.

    The sales are added up by day once; all else works on the calendar.
    """
    per_day = t.sale.groupBy("time_stamp").agg(F.sum("quantity").alias("units"))
    calendar = t.sale_date.select("time_stamp").join(per_day, "time_stamp", "left").select(
        "time_stamp", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"), F.weekday("time_stamp").alias("weekday")
    )
    runs = campaign_runs(t.have_camp)

    def of_runs(start, end) -> DataFrame:
        days = runs.select("description", "first_day", F.explode(F.sequence(start, end)).alias("time_stamp"))
        return days.join(calendar, "time_stamp")

    before = of_runs(F.date_sub("first_day", BASELINE_DAYS), F.date_sub("first_day", 1))
    quiet = before.join(t.have_camp.select("time_stamp"), "time_stamp", "left_anti")
    usual = quiet.groupBy("description", "first_day", "weekday").agg(F.avg("units").alias("usual"))
    counted = of_runs(F.col("first_day"), F.col("last_day")).join(usual, ["description", "first_day", "weekday"], "left")
    sums = counted.groupBy("description", "first_day").agg(
        F.count("*").alias("days"), F.sum("units").alias("units"), F.sum("usual").alias("usual"), F.count("usual").alias("known")
    )
    complete = F.when(F.col("days").isNull(), F.lit(0.0)).when(F.col("known") == F.col("days"), F.col("usual"))
    return runs.join(sums, ["description", "first_day"], "left").withColumn("expected", complete).select(
        "description",
        "first_day",
        "last_day",
        F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        "expected",
        F.when(F.col("expected") != 0, F.coalesce("units", F.lit(0)) / F.col("expected")).alias("lift"),
    )
