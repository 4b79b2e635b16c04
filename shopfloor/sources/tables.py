"""Reading the retail tables under their declared schemas (table scans).

A table is a folder or file of Parquet. Its footer schema is checked against
the declaration before any row is read, so a renamed or retyped column fails
the job naming the table and column instead of silently reading nulls.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.calendar import date_range
from shopfloor.schemas import ALL_TABLES, RETAIL_TABLES
from shopfloor.sources.sinks import latest_snapshot


class SchemaMismatch(ValueError):
    """A table on disk lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Tables that join the sales as lookups; they are broadcast when proven small.
LOOKUP_TABLES = frozenset(
    {"have_discount", "product", "assign_to", "category", "store", "city", "sale_date", "ad_camp", "have_camp", "holiday"}
)
# Largest lookup table that is broadcast to every task instead of shuffled: both
# bounds must hold. The byte bound (compressed, on disk) is checked first, from
# the file listing, so a large table is never counted.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
# Largest lookup table that the tasks of a shuffle join keep in hash tables. Even a single task could hold it;
# the sales then need no sorting.
HASHED_MAX_ROWS = 20_000_000

# Rows that one task of an aggregation holds at most, on average, when their keys hardly repeat.
ROWS_PER_TASK = 2_000_000

_ROW_COUNTS: dict[tuple, int] = {}


def _file_version(spark: SparkSession, path: str) -> tuple:
    """(path, total bytes, newest modification time) of the files under ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hadoop_path)
    newest = fs.getFileStatus(hadoop_path).getModificationTime()
    return (path, summary.getLength(), summary.getFileCount(), newest)


def check_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch naming the first declared column that is missing or retyped."""
    by_name = {field.name.lower(): field for field in found.fields}
    for field in declared.fields:
        actual = by_name.get(field.name.lower())
        if actual is None:
            raise SchemaMismatch(f"table {name}: column {field.name} is missing")
        if actual.dataType != field.dataType:
            raise SchemaMismatch(
                f"table {name}: column {field.name} is {actual.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


_SCANS: dict[tuple, DataFrame] = {}


def read_table(spark: SparkSession, path: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan one table and project it onto its declared columns, in declared order.

    The files' own schema is checked once per file version (inferring it
    costs a Spark job); the table is then read under the declared schema,
    and the scan is reused by later jobs of the same session until the
    files change.
    """
    declared = schema if schema is not None else ALL_TABLES[name]
    version = (spark.sparkContext.applicationId, name, declared.json(), *_file_version(spark, path))
    if version not in _SCANS:
        check_schema(name, spark.read.parquet(path).schema, declared)
        # Folders such as year=2021 add columns of their own.
        _SCANS[version] = spark.read.schema(declared).parquet(path).select(*declared.fieldNames())
    return _SCANS[version]


# Sales tables that the loaders write are in folders by year and month of the sale.
SALE_BY_MONTH = T.StructType([*RETAIL_TABLES["sale"].fields, T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())])


def has_month_folders(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` is stored in folders by year and month."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "year=*/month=*")
    return bool(pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern))


# Tables that the maintenance jobs change; they write snapshots to <root>/<name>.
MAINTAINED_TABLES = frozenset({"holiday", "city"})


def current_path(spark: SparkSession, root: str, name: str) -> str:
    """Where a table's current rows are: its newest committed snapshot, or else ``<root>/<name>.parquet``."""
    newest = latest_snapshot(spark, f"{root.rstrip('/')}/{name}") if name in MAINTAINED_TABLES else None
    return newest or table_path(root, name)


def table_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a named table as it is now."""
    return read_table(spark, current_path(spark, root, name), name)


def table_rows(spark: SparkSession, path: str) -> int:
    """Exact row count of a Parquet table, taken from its footers once per file version."""
    key = (spark.sparkContext.applicationId, *_file_version(spark, path))
    if key not in _ROW_COUNTS:
        _ROW_COUNTS[key] = spark.read.parquet(path).count()
    return _ROW_COUNTS[key]


def is_broadcastable(
    spark: SparkSession, path: str, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> bool:
    """True when the table at ``path`` has at most ``max_bytes`` of files and at most ``max_rows`` rows.

    The size comes from the file listing; rows are counted only for tables
    within the byte bound.
    """
    _, size, _, _ = _file_version(spark, path)
    return size <= max_bytes and table_rows(spark, path) <= max_rows


class RetailTables:
    """The bundle of retail tables that every report takes as its input.

    Tables are scanned lazily, once each. A lookup table within the
    broadcast bounds (at most ``BROADCAST_MAX_BYTES`` of files, checked from
    the listing first, and an exact row count from the Parquet footers of at
    most ``broadcast_max_rows``) carries a broadcast hint, so the sales stream past it without a shuffle
    and the planner never mistakes the compressed fact table for the small
    side; a larger lookup table is hashed in a shuffle join (up to ``HASHED_MAX_ROWS``) or left to Spark. Any table can be
    replaced by a DataFrame of the same schema (for example an updated city
    table); replaced tables carry no hint. ``paths`` names tables that are
    stored elsewhere than under ``root``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        broadcast_max_rows: int = BROADCAST_MAX_ROWS,
        paths: dict[str, str] | None = None,
        **frames: DataFrame,
    ):
        self.spark = spark
        self.root = root
        self.broadcast_max_rows = broadcast_max_rows
        self.paths = dict(paths or {})
        self._frames = dict(frames)
        self._given = frozenset(frames)

    def path(self, name: str) -> str:
        """Where a table of this bundle is stored."""
        return self.paths.get(name) or current_path(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"no table {name} in this bundle")
            df = read_table(self.spark, self.path(name), name)
            self._frames[name] = self.hinted(df, name) if name in LOOKUP_TABLES else df
        return self._frames[name]

    def is_small(self, name: str) -> bool:
        """True when the named table is stored under ``root`` within both broadcast bounds."""
        if self.root is None or name in self._given:
            return False
        return is_broadcastable(self.spark, self.path(name), self.broadcast_max_rows)

    def broadcast_if_small(self, df: DataFrame, *bounded_by: str) -> DataFrame:
        """Hint ``df`` for broadcast when every table bounding its size is small.

        For tables derived from lookups (a join of store and city has at most
        as many rows as store), whose size the planner cannot estimate.
        """
        if all(self.is_small(name) for name in bounded_by):
            return F.broadcast(df)
        return df

    def hinted(self, df: DataFrame, *bounded_by: str) -> DataFrame:
        """``df`` for joins with sales: broadcast if every table bounding its size is small, or else hashed if none is very large."""
        if all(self.is_small(name) for name in bounded_by):
            return F.broadcast(df)
        if self.root is None or self._given.intersection(bounded_by):
            return df
        hashed = all(table_rows(self.spark, self.path(name)) <= HASHED_MAX_ROWS for name in bounded_by)
        return df.hint("shuffle_hash") if hashed else df

    def dealt(self, df: DataFrame, keys: list[str], *bounded_by: str) -> DataFrame:
        """``df`` with equal ``keys`` in one task, and more tasks for larger tables.

        For aggregations whose keys hardly repeat within a file. Aggregating such rows
        before the shuffle saves nothing and keeps a whole file's rows in a task's memory. The
        tables in ``bounded_by`` have together at least as many rows as ``df``. Small or replaced tables
        are left to Spark.
        """
        if self.root is None or self._given.intersection(bounded_by):
            return df
        tasks = math.ceil(sum(table_rows(self.spark, self.path(name)) for name in bounded_by) / ROWS_PER_TASK)
        return df.repartition(tasks, *keys) if tasks > 1 else df

    def replace(self, **frames: DataFrame) -> "RetailTables":
        """A bundle that reads the same tables except for the ones given."""
        given = {name: self._frames[name] for name in self._given}
        return RetailTables(self.spark, self.root, self.broadcast_max_rows, self.paths, **{**given, **frames})

    def sales_between(self, start: dt.date, end_exclusive: dt.date | None = None) -> DataFrame:
        """The sales from ``start`` on and before ``end_exclusive``, if given.

        Of a table in folders by month only the folders of these months are opened.
        """
        end = end_exclusive or dt.date.max
        if "sale" in self._given or self.root is None or not has_month_folders(self.spark, self.path("sale")):
            return self.sale.where(date_range("time_stamp", start, end))
        # Checks the schema of the files.
        columns = self.sale.columns
        by_month = self.spark.read.schema(SALE_BY_MONTH).parquet(self.path("sale"))
        month = F.col("year") * 12 + F.col("month")
        inside = month.between(start.year * 12 + start.month, end.year * 12 + end.month)
        return by_month.where(inside & date_range("time_stamp", start, end)).select(*columns)

    @cached_property
    def sale(self) -> DataFrame:
        return self.table("sale")

    @cached_property
    def have_discount(self) -> DataFrame:
        return self.table("have_discount")

    @cached_property
    def product(self) -> DataFrame:
        return self.table("product")

    @cached_property
    def assign_to(self) -> DataFrame:
        return self.table("assign_to")

    @cached_property
    def category(self) -> DataFrame:
        return self.table("category")

    @cached_property
    def store(self) -> DataFrame:
        return self.table("store")

    @cached_property
    def city(self) -> DataFrame:
        return self.table("city")

    @cached_property
    def sale_date(self) -> DataFrame:
        return self.table("sale_date")

    @cached_property
    def ad_camp(self) -> DataFrame:
        return self.table("ad_camp")

    @cached_property
    def have_camp(self) -> DataFrame:
        return self.table("have_camp")

    @cached_property
    def holiday(self) -> DataFrame:
        return self.table("holiday")

    @cached_property
    def change_requests(self) -> DataFrame:
        return self.table("change_requests")


def load_retail_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read all eleven retail tables under their schemas and count their rows.

    Every schema is checked before any count runs. The counts are one
    distributed job: each table contributes a one-row global aggregate and
    the rows are stacked, so no table is pulled to the driver.
    """
    frames = {name: table_scan(spark, root, name) for name in RETAIL_TABLES}
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in frames.items()]
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result
