"""Writing tables: snapshots, partitioned tables and JSON report files.

Parquet folders support neither UPDATE nor MERGE, so a changed table is
written as a new snapshot folder next to the old ones and never over its
input. A snapshot is complete when Spark's commit marker ``_SUCCESS`` is in
it. A job stopped half-way leaves at most an uncommitted folder, which
readers skip; rerunning it writes a fresh snapshot. Writers never replace an
existing folder: an existing target is an error, not something to delete.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUCCESS_MARKER = "_SUCCESS"


def new_snapshot_id() -> str:
    """A sortable snapshot id: milliseconds since the epoch, zero padded."""
    return f"{int(time.time() * 1000):015d}"


def snapshot_path(table_dir: str, snapshot_id: str) -> str:
    return f"{table_dir.rstrip('/')}/snapshot={snapshot_id}"


def write_snapshot(
    df: DataFrame,
    table_dir: str,
    snapshot_id: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new snapshot of the table in ``table_dir``; return its folder."""
    path = snapshot_path(table_dir, snapshot_id or new_snapshot_id())
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest committed snapshot of a table, or None."""
    fs, hadoop_path = _fs(spark, table_dir)
    if not fs.exists(hadoop_path):
        return None
    jvm = spark.sparkContext._jvm
    committed = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("snapshot="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)):
                committed.append(status.getPath().toString())
    return max(committed) if committed else None


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The newest committed snapshot of a table, under its declared schema."""
    path = latest_snapshot(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {table_dir}")
    return spark.read.schema(schema).parquet(path)


def write_partitioned_by_month(df: DataFrame, path: str, date_column: str = "time_stamp", mode: str = "errorifexists") -> None:
    """Write ``df`` partitioned by year and month of a date column.

    A month's rows are brought together first, and a large month is split, so
    there are few and full files. Rows are sorted by month inside each task,
    which keeps one file open at a time however many months it holds.
    """
    (
        df.withColumn("year", F.year(date_column))
        .withColumn("month", F.month(date_column))
        .hint("rebalance", "year", "month")
        .sortWithinPartitions("year", "month")
        .write.mode(mode)
        .partitionBy("year", "month")
        .parquet(path)
    )


def write_json_lines(df: DataFrame, path: str, folder_column: str | None = None) -> None:
    """Write rows as JSON Lines, nulls written as JSON null, one folder per value of ``folder_column``.

    The folder value is a copy of the column, so every record still carries
    it and the records read back without depending on folder names.
    Decimals are written with all their digits.
    """
    writer_df = df
    if folder_column is not None:
        writer_df = df.withColumn(f"{folder_column}_folder", F.col(folder_column))
    writer = writer_df.write.mode("errorifexists").option("ignoreNullFields", "false")
    if folder_column is not None:
        writer = writer.partitionBy(f"{folder_column}_folder")
    writer.json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines under a declared schema; a record that does not fit fails the job."""
    df = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    return df.select(*[field.name for field in schema.fields])
