"""Holiday and population form submissions applied as they arrive.

Each micro-batch is validated with the batch rules, logged, and merged into
the current winners: per new date the valid request of smallest seq, per
city the valid change of largest seq. Merging keeps one row per date and per
city, so a batch costs its own size plus the number of keys, and the result
does not depend on the order in which batches arrive: a late batch of lower
seq cannot override a change of higher seq. The current holiday and city
tables are the base tables with the winners applied, which is exactly what
the batch jobs produce over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.plans.maintenance import validate_holidays, validate_population_changes
from shopfloor.schemas import CHANGE_REQUESTS
from shopfloor.sources.ingest import ANY_AGE
from shopfloor.streaming.batches import committed_batches, read_batches, write_batch

HOLIDAY_WINNERS = T.StructType(
    [
        T.StructField("time_stamp", T.DateType()),
        T.StructField("seq", T.LongType()),
        T.StructField("holiday_name", T.StringType()),
    ]
)
CITY_WINNERS = T.StructType(
    [
        T.StructField("city_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("population", T.IntegerType()),
    ]
)
REQUEST_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("form", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def change_request_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CHANGE_REQUESTS).format("parquet").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def _latest_winners(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    chosen = committed_batches(spark, folder)
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(chosen[-1][1])


def merge_holiday_winners(previous: DataFrame, base_holiday: DataFrame, checked: DataFrame) -> DataFrame:
    """Per date not in the base table, the valid request of smallest seq among old and new."""
    fresh = checked.where(F.col("reason").isNull()).select(
        F.col("parsed_date").alias("time_stamp"), "seq", F.col("name").alias("holiday_name")
    ).join(base_holiday.select("time_stamp"), "time_stamp", "left_anti")
    merged = previous.unionByName(fresh).groupBy("time_stamp").agg(
        F.min_by(F.struct("seq", "holiday_name"), F.col("seq")).alias("_w")
    )
    return merged.select("time_stamp", F.col("_w.seq").alias("seq"), F.col("_w.holiday_name").alias("holiday_name"))


def merge_city_winners(previous: DataFrame, checked: DataFrame) -> DataFrame:
    """Per city, the valid change of largest seq among old and new."""
    fresh = checked.where(F.col("reason").isNull()).select(
        F.col("city").alias("city_name"), "state", "seq", F.col("new_population").alias("population")
    )
    merged = previous.unionByName(fresh).groupBy("city_name", "state").agg(
        F.max_by(F.struct("seq", "population"), F.col("seq")).alias("_w")
    )
    return merged.select("city_name", "state", F.col("_w.seq").alias("seq"), F.col("_w.population").alias("population"))


def run_change_request_stream(
    spark: SparkSession,
    requests: DataFrame,
    base_holiday: DataFrame,
    base_city: DataFrame,
    out_dir: str,
    checkpoint: str,
) -> None:
    """Apply arriving form submissions; see ``current_holiday`` and ``current_city`` for the tables."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        holidays = validate_holidays(batch)
        populations = validate_population_changes(batch, base_city)
        log = holidays.select("seq", F.lit("holiday").alias("form"), "reason").unionByName(
            populations.select("seq", F.lit("population").alias("form"), "reason")
        )
        write_batch(log, f"{out_dir}/requests", batch_id)
        previous = _latest_winners(spark, f"{out_dir}/holiday_winners", HOLIDAY_WINNERS)
        write_batch(merge_holiday_winners(previous, base_holiday, holidays), f"{out_dir}/holiday_winners", batch_id)
        previous = _latest_winners(spark, f"{out_dir}/city_winners", CITY_WINNERS)
        write_batch(merge_city_winners(previous, populations), f"{out_dir}/city_winners", batch_id)
        batch.unpersist()

    query = (
        requests.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(commit)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_holiday(spark: SparkSession, base_holiday: DataFrame, out_dir: str) -> DataFrame:
    winners = _latest_winners(spark, f"{out_dir}/holiday_winners", HOLIDAY_WINNERS)
    return base_holiday.select("time_stamp", "holiday_name").unionByName(winners.select("time_stamp", "holiday_name"))


def current_city(spark: SparkSession, base_city: DataFrame, out_dir: str) -> DataFrame:
    winners = _latest_winners(spark, f"{out_dir}/city_winners", CITY_WINNERS).select(
        "city_name", "state", F.col("population").alias("_new"), F.lit(True).alias("_changed")
    )
    return base_city.join(winners, ["city_name", "state"], "left").select(
        "city_name", "state", F.when(F.col("_changed"), F.col("_new")).otherwise(F.col("population")).alias("population")
    )


def rejected_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every rejected submission with its reason; valid holiday requests that lost their date are duplicate_date."""
    log = read_batches(spark, f"{out_dir}/requests", REQUEST_LOG).drop("batch_id").distinct()
    winners = _latest_winners(spark, f"{out_dir}/holiday_winners", HOLIDAY_WINNERS).select("seq")
    invalid = log.where(F.col("reason").isNotNull()).select("seq", "reason")
    duplicates = (
        log.where(F.col("reason").isNull() & (F.col("form") == "holiday"))
        .join(winners, "seq", "left_anti")
        .select("seq", F.lit("duplicate_date").alias("reason"))
    )
    return invalid.unionByName(duplicates)
