"""Session settings and the shared work folder.

Jobs that write intermediate tables or checkpoints use the folder the
cluster names in ``spark.checkpoint.dir``. A local session without that
setting gets a fresh temporary folder; a cluster session without it is an
error, because a machine-local folder would be lost with its executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# coalesces partitions from runtime sizes, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "shopfloor") -> SparkSession:
    """A local session for development and tests; clusters build their own."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Change SQL settings of the session for as long as the block runs."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Work folders of local sessions that name none, by application id. The
# setting itself cannot be changed once a session runs (Spark refuses runtime
# changes of core settings), so the fallback is kept here.
_LOCAL_WORK_DIRS: dict[str, str] = {}


def configured_work_dir(spark: SparkSession) -> str | None:
    """The folder named by ``spark.checkpoint.dir`` in the session, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    return configured.rstrip("/") if configured else None


def use_local_work_dir(spark: SparkSession, folder: str) -> str:
    """Give a local session without ``spark.checkpoint.dir`` the work folder ``folder``.

    A configured folder always wins; a cluster session must configure one.
    Returns the folder the session's jobs will use.
    """
    configured = configured_work_dir(spark)
    if configured:
        return configured
    if not (spark.sparkContext.master or "").startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = folder.rstrip("/")
    _LOCAL_WORK_DIRS[spark.sparkContext.applicationId] = folder
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
    return folder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; only a local session may fall back
    to a folder of its own, made on first use and kept for the session.
    """
    configured = configured_work_dir(spark)
    if configured:
        return configured
    recorded = _LOCAL_WORK_DIRS.get(spark.sparkContext.applicationId)
    if recorded:
        return recorded
    if not (spark.sparkContext.master or "").startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    return use_local_work_dir(spark, tempfile.mkdtemp(prefix="shopfloor-"))


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"
