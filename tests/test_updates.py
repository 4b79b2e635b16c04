"""Late files load, and updated tables are what later reports read."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

from pyspark.sql import functions as F

from shopfloor import schemas
from shopfloor.plans import  quality, revenue
from shopfloor.sources import ingest, tables
from shopfloor.sources.sinks import write_partitioned_by_month, write_snapshot
from shopfloor.sources.tables import RetailTables


def test_files_dated_long_before_the_newest_are_loaded(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    os.mkdir(landing)
    for number, days in enumerate((0, 400)):
        part = spark.createDataFrame([(number, 1, dt.date(2021, 1, 1), 2)], schemas.SALE).coalesce(1)
        part.write.parquet(str(tmp_path / f"made{number}"))
        name = next(f for f in os.listdir(tmp_path / f"made{number}") if f.endswith(".parquet"))
        target = f"{landing}/{number}.parquet"
        shutil.copy(tmp_path / f"made{number}" / name, target)
        os.utime(target, (time.time() - 86400 * days,) * 2)
        ingest.load_new_sale_files(spark, landing, table, checkpoint)
    assert sorted(r.store_number for r in ingest.read_sales_table(spark, table).collect()) == [0, 1]


def test_reports_read_the_newest_snapshot(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([("Kiel", "SH", 1)], schemas.CITY).write.parquet(f"{root}/city.parquet")
    assert [r.population for r in RetailTables(spark, root).city.collect()] == [1]
    write_snapshot(spark.createDataFrame([("Kiel", "SH", 2)], schemas.CITY), f"{root}/city")
    assert [r.population for r in RetailTables(spark, root).city.collect()] == [2]


def test_partitioned_sales_have_the_declared_columns_and_few_files(spark, tmp_path):
    root = str(tmp_path)
    days = spark.range(600).selectExpr("id as store_number", "id as pid", "date_add(date'2021-01-01', cast(id % 90 as int)) as time_stamp", "1 as quantity")
    write_partitioned_by_month(days.repartition(20), f"{root}/sale.parquet")
    assert RetailTables(spark, root).sale.columns == ["store_number", "pid", "time_stamp", "quantity"]
    files = [f for _, _, names in os.walk(f"{root}/sale.parquet") for f in names if f.endswith(".parquet")]
    assert len(files) <= 6


def test_a_replaced_table_is_never_taken_as_small(spark, data_dir):
    t = RetailTables(spark, os.path.join(data_dir, "sf0.001"))
    assert t.is_small("assign_to")
    assert not t.replace(assign_to=t.assign_to).is_small("assign_to")


def write_small_tables(spark, root):
    day = "date_add(date'2021-01-01', cast(id % 90 as int)) as time_stamp"
    made = {
        "sale": spark.range(600).selectExpr("id % 7 as store_number", "id % 40 as pid", day, "1 as quantity"),
        "have_discount": spark.range(200).selectExpr("id % 50 as pid", day, "id % 3 as dis_price"),
        "product": spark.range(45).selectExpr("id as pid", "concat('p', id) as product_name", "5 as retail_price"),
        "sale_date": spark.range(60).selectExpr(day),
        "assign_to": spark.range(30).selectExpr("id as pid", "if(id % 2 = 0, 'Chairs', 'Tables') as category_name"),
        "category": spark.createDataFrame([("Chairs",), ("Tables",)], "category_name string"),
        "store": spark.range(7).selectExpr("id as store_number"),
        "holiday": spark.range(1).selectExpr("date'2021-02-15' as time_stamp"),
    }
    for name, rows in made.items():
        declared = schemas.RETAIL_TABLES[name]
        columns = [(rows[f.name] if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in declared.fields]
        rows.select(*columns).write.parquet(f"{root}/{name}.parquet")


def test_large_tables_are_dealt_over_more_tasks(spark, tmp_path, monkeypatch):
    """The same rows either way, with as many tasks as the sales need."""
    root = str(tmp_path)
    write_small_tables(spark, root)
    jobs = (revenue.store_assortment, quality.discount_calendar_coverage)
    whole = [sorted(map(str, job(RetailTables(spark, root)).collect())) for job in jobs]
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 50)
    t = RetailTables(spark, root)
    assert t.dealt(t.sale, ["store_number", "pid"], "sale").rdd.getNumPartitions() == 12
    assert all(whole) and [sorted(map(str, job(t).collect())) for job in jobs] == whole
