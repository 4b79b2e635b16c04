"""Exactly-once output of micro-batches without overwriting anything.

``foreachBatch`` may run a batch again after a restart (the checkpoint
replays the last uncommitted batch with the same rows). Each attempt writes
its own ``batch=<id>/run=<uuid>`` folder, and readers take exactly one
committed attempt per batch, so a replayed batch is neither lost nor
counted twice, and no folder is ever deleted or replaced.

Keyed results are kept as a change log: a batch writes the new value of
every key it changed, and the current table is the value from the latest
batch per key, found with a partially aggregated ``max_by``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.sources.sinks import SUCCESS_MARKER


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: Sequence[str] = ()) -> str:
    """Write one micro-batch's rows as a new attempt folder of batch ``batch_id``."""
    path = f"{folder.rstrip('/')}/batch={batch_id:012d}/run={uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path


def committed_batches(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """(batch id, folder of one committed attempt) for every batch with a committed attempt."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    chosen = []
    for batch in fs.listStatus(root):
        name = batch.getPath().getName()
        if not (batch.isDirectory() and name.startswith("batch=")):
            continue
        runs = sorted(
            run.getPath().toString()
            for run in fs.listStatus(batch.getPath())
            if run.isDirectory()
            and run.getPath().getName().startswith("run=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(run.getPath(), SUCCESS_MARKER))
        )
        if runs:
            chosen.append((int(name.split("=", 1)[1]), runs[0]))
    return sorted(chosen)


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All committed batches' rows, one attempt per batch, with their ``batch_id``."""
    chosen = committed_batches(spark, folder)
    if not chosen:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
    # One scan over the chosen attempt folders; the batch id is read back from each file's path.
    rows = spark.read.schema(schema).option("basePath", folder).parquet(*[path for _, path in chosen])
    return rows.select(
        *[field.name for field in schema.fields],
        F.regexp_extract(F.col("_metadata.file_path"), r"batch=([0-9]+)", 1).cast("long").alias("batch_id"),
    )


def read_latest_per_key(spark: SparkSession, folder: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Current table of a change log: for every key, its row from the latest batch."""
    log = read_batches(spark, folder, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{name}").alias(name) for name in values])
