"""Loading raw sale files into the sales table.

``ingest_sales`` checks the files' schema before reading any row, keeps
every row whose four values are present (repeats, orphan references, returns
and days outside the calendar are genuine sales) and quarantines the rest
with a reason.

``load_new_sale_files`` appends files as they arrive, each exactly once even
across restarts. It is a Structured Streaming query run to completion
(``availableNow``): the checkpoint durably records which files were taken,
and the file sink commits each batch atomically through its metadata log,
so a stopped run is resumed without losing or repeating a file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.schemas import SALE
from shopfloor.session import session_settings
from shopfloor.sources.tables import check_schema

SALE_COLUMNS = [field.name for field in SALE.fields]
# The file source skips files this much older than the newest one it has seen;
# files moved in late keep their old time and must load all the same.
ANY_AGE = "36500d"
# Months that a loading task keeps a file open for. It needn't sort its rows by month for them, which would hold
# all of them in memory; only rows of further months are sorted.
OPEN_MONTHS = 240


@dataclass(frozen=True)
class IngestResult:
    accepted_path: str
    quarantine_path: str
    accepted: int
    rejected: int


def null_reason() -> F.Column:
    """'null_field' when any of the four sale values is missing, else null."""
    any_null = F.lit(False)
    for name in SALE_COLUMNS:
        any_null = any_null | F.col(name).isNull()
    return F.when(any_null, F.lit("null_field"))


def read_sale_files(spark: SparkSession, path: str) -> DataFrame:
    """Sale files under the declared schema; a missing or retyped column fails here."""
    df = spark.read.parquet(path)
    check_schema("sale", df.schema, SALE)
    return df.select(*SALE_COLUMNS)


def ingest_sales(spark: SparkSession, source: str, output_dir: str) -> IngestResult:
    """Load sale files into ``output_dir``: accepted rows by year and month, rejected rows with a reason.

    One pass over the input and one write: every row is tagged with its
    outcome and the table is partitioned by outcome, then by year and month,
    so ``outcome=accepted`` is the sales table and ``outcome=rejected`` the
    quarantine. The counts come from the written files.
    """
    raw = read_sale_files(spark, source)
    reason = null_reason()
    tagged = raw.select(
        *SALE_COLUMNS,
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        F.year("time_stamp").alias("year"),
        F.month("time_stamp").alias("month"),
    )
    base = output_dir.rstrip("/")
    (
        tagged.hint("rebalance", "outcome", "year", "month")
        .sortWithinPartitions("outcome", "year", "month")
        .write.mode("errorifexists")
        .partitionBy("outcome", "year", "month")
        .parquet(base)
    )
    written = spark.read.parquet(base)
    counts = {row["outcome"]: row["n"] for row in written.groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
    return IngestResult(
        f"{base}/outcome=accepted", f"{base}/outcome=rejected", int(counts.get("accepted", 0)), int(counts.get("rejected", 0))
    )


def read_sales_table(spark: SparkSession, path: str) -> DataFrame:
    """The sales table written by the loaders, with its four declared columns."""
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in SALE.fields])


def load_new_sale_files(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    max_files_per_batch: int | None = None,
) -> None:
    """Append every sale file in ``landing`` not loaded before to the table, then stop."""
    reader = spark.readStream.schema(SALE).format("parquet").option("maxFileAge", ANY_AGE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    stream = reader.load(landing).select(*SALE_COLUMNS)
    loading = (
        stream.withColumn("year", F.year("time_stamp"))
        .withColumn("month", F.month("time_stamp"))
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("year", "month")
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_MONTHS)}):
        loading.start().awaitTermination()
