"""Join helpers.

Lookup tables are hinted for broadcast by ``RetailTables`` only within proven
bounds (file bytes from the listing, then an exact row count from the
Parquet footers); tables derived from lookups take the same check through
the table that bounds their size (``RetailTables.broadcast_if_small``).
Everything else is left to Spark's planner and adaptive execution, which
fall back to a shuffle join when a side is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_membership(assign_to: DataFrame, category: DataFrame) -> DataFrame:
    """Distinct (pid, category_name) pairs whose name is exactly a known category."""
    known = category.select("category_name")
    return assign_to.join(known, "category_name", "left_semi").select("pid", "category_name").distinct()


def membership(t) -> DataFrame:
    """Category membership of the bundle's products, broadcast when assign_to is small."""
    return t.broadcast_if_small(category_membership(t.assign_to, t.category), "assign_to")


def pids_in_category(assign_to: DataFrame, category_name: str) -> DataFrame:
    """Pids with an assign_to row naming the category (exact match), for semi joins.

    Repeats are harmless on the right of a semi join, so no distinct (and no
    shuffle) is spent on them.
    """
    return assign_to.where(F.col("category_name") == F.lit(category_name)).select("pid")


def campaign_days(have_camp: DataFrame, sale_date: DataFrame) -> DataFrame:
    """Distinct dates on which some campaign ran and which are in the sale calendar."""
    return (
        have_camp.select("time_stamp")
        .join(sale_date.select("time_stamp"), "time_stamp", "left_semi")
        .distinct()
    )
