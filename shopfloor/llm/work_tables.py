"""Intermediate tables in the shared work folder, so later jobs don't repeat earlier work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopfloor.session import new_work_dir


def written(df: DataFrame, purpose: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a read, not the work before it. ``options`` go to the Parquet writer.
    """
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.options(**(options or {})).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
