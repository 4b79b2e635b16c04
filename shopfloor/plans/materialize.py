"""Jobs that leave tables behind: snapshots of maintained tables, the priced
sales table, report exports and a parameterised query.

Every writer here takes its output folder as an argument and never writes
over its input; updated tables are new snapshots (see ``sources.sinks``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.pricing import priced_sales
from shopfloor.plans import maintenance
from shopfloor.plans.reports import yearly_store_revenue
from shopfloor.schemas import CITY, HOLIDAY, STORE_REVENUE_EXPORT
from shopfloor.sources.sinks import read_json_lines, write_json_lines, write_partitioned_by_month, write_snapshot
from shopfloor.sources.tables import RetailTables


@dataclass(frozen=True)
class MaintenanceResult:
    table_path: str
    rejected_path: str


def _maintain(spark: SparkSession, new_table: DataFrame, rejected: DataFrame, out_dir: str, name: str, snapshot_id):
    table_path = write_snapshot(new_table, f"{out_dir}/{name}", snapshot_id)
    rejected_path = write_snapshot(rejected, f"{out_dir}/{name}_rejected", snapshot_id)
    return MaintenanceResult(table_path, rejected_path)


def apply_holiday_requests(
    spark: SparkSession, holiday: DataFrame, change_requests: DataFrame, out_dir: str, snapshot_id: str | None = None
) -> MaintenanceResult:
    """Write the holiday table with the valid requests added, and the rejected requests."""
    new_table, rejected = maintenance.add_holidays(holiday, change_requests)
    return _maintain(spark, new_table, rejected, out_dir, "holiday", snapshot_id)


def apply_population_changes(
    spark: SparkSession, city: DataFrame, change_requests: DataFrame, out_dir: str, snapshot_id: str | None = None
) -> MaintenanceResult:
    """Write the city table with the valid population changes applied, and the rejected changes."""
    new_table, rejected = maintenance.update_populations(city, change_requests)
    return _maintain(spark, new_table, rejected, out_dir, "city", snapshot_id)


def read_holiday_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HOLIDAY).parquet(path)


def read_city_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CITY).parquet(path)


def write_change_request_batches(change_requests: DataFrame, out_dir: str) -> str:
    """Write the holiday and population batches of the form log, one folder per batch."""
    batches = maintenance.change_request_batches(change_requests)
    batches.write.mode("errorifexists").partitionBy("batch").parquet(out_dir)
    return out_dir


def read_change_request_batches(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(
        F.col("batch").cast("string"), "seq", "date", "name", "city", "state", "population"
    )


def write_priced_sales(t: RetailTables, path: str) -> str:
    """Materialise priced sales partitioned by year and month, for reuse by many reports."""
    priced = priced_sales(t.sale, t.product, t.have_discount, t.sale_date, by_product=not t.is_small("product"))
    # The revenue is there as a decimal already.
    write_partitioned_by_month(priced.drop("revenue_cents"), path)
    return path


def read_priced_sales(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(
        "store_number", "pid", "time_stamp", "quantity", "unit_price", "discounted", "revenue"
    )


def store_revenue_all_states(t: RetailTables) -> DataFrame:
    """Yearly store revenue for every state that has a city, with the state attached."""
    states = t.city.where(F.col("state").isNotNull()).select("state").distinct()
    stores = t.store.join(states, "state", "left_semi").select("store_number", "street_address", "city_name", "state")
    yearly = yearly_store_revenue(t, stores)
    return yearly.join(stores, "store_number").select(
        "state", "store_number", "street_address", "city_name", F.col("sales_year").cast("int"), "revenue"
    )


def export_store_revenue_json(t: RetailTables, path: str) -> str:
    """Write the yearly store revenue report as JSON Lines, one folder per state."""
    write_json_lines(store_revenue_all_states(t), path, folder_column="state")
    return path


def read_store_revenue_json(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported store revenue report back under its declared schema."""
    return read_json_lines(spark, path, STORE_REVENUE_EXPORT)


# Spark SQL over the bundle's tables; :state is a bound parameter, never pasted text.
STORE_REVENUE_FOR_STATE = """
SELECT st.store_number, st.street_address, st.city_name,
       CAST(year(s.time_stamp) AS INT) AS sales_year,
       CAST(sum(CASE WHEN d.dis_price > 0 THEN d.dis_price ELSE p.retail_price END * s.quantity) AS DECIMAL(38,2))
           AS revenue
FROM {sale} s
JOIN {store} st ON st.store_number = s.store_number
JOIN {product} p ON p.pid = s.pid
LEFT JOIN (SELECT * FROM {have_discount} h LEFT SEMI JOIN {sale_date} c ON c.time_stamp = h.time_stamp) d
       ON d.pid = s.pid AND d.time_stamp = s.time_stamp
WHERE st.state = :state
GROUP BY st.store_number, st.street_address, st.city_name, year(s.time_stamp)
ORDER BY sales_year ASC, revenue DESC, st.store_number
"""


def parameterized_query(spark: SparkSession, sql: str, frames: dict[str, DataFrame], args: dict) -> DataFrame:
    """Run Spark SQL over the given DataFrames with values bound as parameters."""
    return spark.sql(sql, args=args, **frames)


def parameterized_store_revenue(t: RetailTables, state: str) -> DataFrame:
    """Yearly store revenue for a user-supplied state string, bound as a value."""
    frames = {name: t.table(name) for name in ("sale", "store", "product", "have_discount", "sale_date")}
    return parameterized_query(t.spark, STORE_REVENUE_FOR_STATE, frames, {"state": state})
