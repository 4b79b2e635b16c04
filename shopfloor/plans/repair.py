"""Repair of references that miss their master row only by letter case or surrounding spaces.

Reports join stores to cities and products to categories by exact text, so a
store in "dallas " loses its sales there. A reference is corrected only where
exactly one master row can be meant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.schemas import ASSIGN_TO, STORE
from shopfloor.sources.sinks import write_snapshot
from shopfloor.sources.tables import RetailTables


@dataclass(frozen=True)
class RepairResult:
    """Folders of all broken references, of those left as they are, and of the corrected tables."""

    references_path: str
    unresolved_path: str
    store_path: str
    assign_to_path: str


def plain_name(name: str) -> Column:
    """A name without surrounding spaces and in lower case."""
    return F.lower(F.trim(F.col(name)))


def _proposed(broken: DataFrame, master: DataFrame, names: list[str]) -> DataFrame:
    """``broken`` with the number of master rows that fit, and the row's values where it is one."""
    plain = [plain_name(name).alias(f"_plain_{name}") for name in names]
    fitting = master.select(*names, *plain).groupBy(*[f"_plain_{name}" for name in names]).agg(
        F.count("*").alias("_fitting"), *[F.first(name).alias(f"_new_{name}") for name in names]
    )
    found = broken.select("*", *plain).join(fitting, [f"_plain_{name}" for name in names], "left")
    return found.withColumn("candidates", F.coalesce("_fitting", F.lit(0)).cast("bigint"))


def broken_references(t: RetailTables) -> DataFrame:
    """Every store without its exact city and every product category without its exact category.

    ``candidates`` counts the master rows whose names are the same without
    surrounding spaces and in lower case; new_name and new_state are set where
    there is exactly one. A missing name fits nothing.
    """
    only = F.col("candidates") == 1
    stores = t.store.join(t.city.select("city_name", "state"), ["city_name", "state"], "left_anti")
    of_stores = _proposed(stores.select("store_number", "city_name", "state"), t.city, ["city_name", "state"]).select(
        F.lit("store").alias("source"),
        F.col("store_number").alias("id"),
        F.col("city_name").alias("old_name"),
        F.col("state").alias("old_state"),
        "candidates",
        F.when(only, F.col("_new_city_name")).alias("new_name"),
        F.when(only, F.col("_new_state")).alias("new_state"),
    )
    pairs = t.assign_to.select("pid", "category_name").distinct().join(t.category.select("category_name"), "category_name", "left_anti")
    none = F.lit(None).cast("string")
    of_products = _proposed(pairs, t.category, ["category_name"]).select(
        F.lit("assign_to").alias("source"),
        F.col("pid").alias("id"),
        F.col("category_name").alias("old_name"),
        none.alias("old_state"),
        "candidates",
        F.when(only, F.col("_new_category_name")).alias("new_name"),
        none.alias("new_state"),
    )
    return of_stores.unionByName(of_products)


def corrected_stores(store: DataFrame, references: DataFrame) -> DataFrame:
    """The store table with the cities of repaired references; all other rows and columns stay."""
    repaired = references.where("source = 'store' and new_name is not null").select(F.col("id").alias("store_number"), "new_name", "new_state")
    new = {"city_name": F.coalesce("new_name", "city_name"), "state": F.coalesce("new_state", "state")}
    return store.join(repaired, "store_number", "left").select(*[new.get(name, F.col(name)).alias(name) for name in STORE.fieldNames()])


def corrected_assignments(assign_to: DataFrame, references: DataFrame) -> DataFrame:
    """The assign_to table with repaired categories, each only where the product doesn't have it yet."""
    repaired = references.where("source = 'assign_to' and new_name is not null").select(
        F.col("id").alias("pid"), F.col("old_name").alias("category_name"), F.col("new_name")
    )
    staying = assign_to.join(repaired, ["pid", "category_name"], "left_anti").select(*ASSIGN_TO.fieldNames())
    added = repaired.select("pid", F.col("new_name").alias("category_name")).distinct().join(staying, ["pid", "category_name"], "left_anti")
    return staying.unionByName(added)


def repair_reference_names(t: RetailTables, out_dir: str) -> RepairResult:
    """Write the broken references, those that stay unresolved, and the corrected tables as new snapshots."""
    references_path = write_snapshot(broken_references(t), f"{out_dir}/references")
    references = t.spark.read.parquet(references_path)
    return RepairResult(
        references_path,
        write_snapshot(references.where("new_name is null"), f"{out_dir}/unresolved_references"),
        write_snapshot(corrected_stores(t.store, references), f"{out_dir}/store"),
        write_snapshot(corrected_assignments(t.assign_to, references), f"{out_dir}/assign_to"),
    )
