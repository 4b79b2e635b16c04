"""Reports kept current from the sale stream.

Sale rows arrive as files. Each job is a Structured Streaming query that
joins the stream to the fixed dimension tables (stream-static joins, so the
dimensions are never held in state) and either keeps a keyed aggregate up to
date or routes rows to their destination.

No watermark is set: a late row for any earlier day must still count, and
the aggregation state is bounded by the keys (stores x years, categories x
days, products), not by the number of rows. Progress is in the checkpoint,
and results are committed per batch (``streaming.batches``), so a restart
neither loses nor repeats rows. Each ``run_*`` call processes every file
that is available and then stops (``availableNow``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.pricing import sum_revenue
from shopfloor.operators.joins import campaign_days, membership
from shopfloor.operators.pricing import price_sales_positive
from shopfloor.schemas import REVENUE, SALE
from shopfloor.session import session_settings
from shopfloor.sources.ingest import ANY_AGE, null_reason
from shopfloor.sources.tables import RetailTables
from shopfloor.streaming.batches import read_batches, read_latest_per_key, write_batch

STORE_REVENUE = T.StructType(
    [
        T.StructField("store_number", T.LongType()),
        T.StructField("sales_year", T.IntegerType()),
        T.StructField("revenue", REVENUE),
    ]
)
CATEGORY_DAY_UNITS = T.StructType(
    [
        T.StructField("category_name", T.StringType()),
        T.StructField("time_stamp", T.DateType()),
        T.StructField("units", T.LongType()),
    ]
)
CAMPAIGN_UNITS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("sold_during_campaign", T.LongType()),
        T.StructField("sold_outside_campaign", T.LongType()),
        T.StructField("difference", T.LongType()),
    ]
)
QUARANTINED_SALE = T.StructType([*SALE.fields, T.StructField("reason", T.StringType())])
ROUTED_SALE = T.StructType([*QUARANTINED_SALE.fields, T.StructField("outcome", T.StringType())])


def sale_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sale files arriving in ``landing``, read as a stream under the declared schema."""
    reader = spark.readStream.schema(SALE).format("parquet").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def _run_update(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Run an aggregating stream in update mode, logging changed keys per batch, until input is drained."""
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_batch(batch, out_dir, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def store_revenue_updates(t: RetailTables, sales: DataFrame) -> DataFrame:
    """Yearly revenue per known store from a sale stream, under the store price rule."""
    known = sales.join(t.store.select("store_number"), "store_number", "left_semi")
    priced = price_sales_positive(known, t.product, t.have_discount, t.sale_date)
    return priced.groupBy("store_number", F.year("time_stamp").cast("int").alias("sales_year")).agg(
        sum_revenue().alias("revenue")
    )


def run_store_revenue_stream(t: RetailTables, sales: DataFrame, out_dir: str, checkpoint: str) -> None:
    # Sales that were shuffled to their products stay there for the discounts, which are matched by product and day.
    with session_settings(t.spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}):
        _run_update(store_revenue_updates(t, sales), out_dir, checkpoint)


def read_store_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest_per_key(spark, out_dir, STORE_REVENUE, ["store_number", "sales_year"])


def category_day_units_updates(t: RetailTables, sales: DataFrame) -> DataFrame:
    """Units per category and day from a sale stream; a sale counts in each known category of its product."""
    members = membership(t)
    return (
        sales.join(members, "pid")
        .groupBy("category_name", "time_stamp")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )


def run_category_day_units_stream(t: RetailTables, sales: DataFrame, out_dir: str, checkpoint: str) -> None:
    _run_update(category_day_units_updates(t, sales), out_dir, checkpoint)


def read_category_day_units(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest_per_key(spark, out_dir, CATEGORY_DAY_UNITS, ["category_name", "time_stamp"])


def campaign_units_updates(t: RetailTables, sales: DataFrame) -> DataFrame:
    """Discounted units per known product on and off campaign days, from a sale stream."""
    # Only sales with a discount are looked up among the products. (Spark would move a semi join before the other join.)
    matched = sales.join(t.have_discount.select("pid", "time_stamp"), ["pid", "time_stamp"])
    discounted = matched.join(t.hinted(t.product.select("pid").distinct(), "product"), "pid")
    days = campaign_days(t.have_camp, t.sale_date).select("time_stamp", F.lit(True).alias("_campaign"))
    flagged = discounted.join(t.broadcast_if_small(days, "have_camp"), "time_stamp", "left")
    per_product = flagged.groupBy(F.col("pid").alias("product_id")).agg(
        F.sum("quantity").alias("_total"),
        F.coalesce(F.sum(F.when(F.col("_campaign"), F.col("quantity"))), F.lit(0)).alias("_during"),
    )
    outside = F.col("_total") - F.col("_during")
    return per_product.select(
        "product_id",
        F.col("_during").cast("bigint").alias("sold_during_campaign"),
        outside.cast("bigint").alias("sold_outside_campaign"),
        (F.col("_during") - outside).cast("bigint").alias("difference"),
    )


def run_campaign_units_stream(t: RetailTables, sales: DataFrame, out_dir: str, checkpoint: str) -> None:
    _run_update(campaign_units_updates(t, sales), out_dir, checkpoint)


def read_campaign_units(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest_per_key(spark, out_dir, CAMPAIGN_UNITS, ["product_id"])


def routed_sales(t: RetailTables, sales: DataFrame) -> DataFrame:
    """Each sale with the first reason to quarantine it: null_field, unknown_store, unknown_product."""
    # Both keys are unique in their tables, so the left joins keep one row per sale.
    stores = t.store.select("store_number").withColumn("_store", F.lit(True))
    products = t.product.select("pid").withColumn("_product", F.lit(True))
    joined = sales.join(stores, "store_number", "left").join(products, "pid", "left")
    reason = (
        F.when(null_reason().isNotNull(), F.lit("null_field"))
        .when(F.col("_store").isNull(), F.lit("unknown_store"))
        .when(F.col("_product").isNull(), F.lit("unknown_product"))
    )
    return joined.select(*[f.name for f in SALE.fields], reason.alias("reason"))


def run_sale_quarantine_stream(t: RetailTables, sales: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Route every arriving sale to a folder ``outcome=accepted`` or ``outcome=rejected`` of its batch.

    One write does both, so a batch is joined once and never held.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    query = (
        routed_sales(t, sales)
        .withColumn("outcome", outcome)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_batch(batch, out_dir, batch_id, ["outcome"]))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_routed(spark: SparkSession, out_dir: str, quarantined: bool = True) -> DataFrame:
    rows = read_batches(spark, out_dir, ROUTED_SALE)
    if quarantined:
        return rows.where(F.col("outcome") == "rejected").select(*QUARANTINED_SALE.fieldNames())
    return rows.where(F.col("outcome") == "accepted").select(*SALE.fieldNames())
