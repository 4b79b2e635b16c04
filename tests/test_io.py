"""Reading, writing and round trips: schema checks, snapshots, JSON, ingest, incremental loads, JDBC."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopfloor import schemas
from shopfloor.plans import materialize
from shopfloor.sources import ingest, sinks
from shopfloor.sources.tables import SchemaMismatch, load_retail_tables, read_table
from tests.fixture import SALE, fixture_tables


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="shopfloor-io-")


def test_schema_mismatch_names_table_and_column(spark, scratch):
    path = f"{scratch}/sale.parquet"
    spark.createDataFrame([(1, 2, "2021-01-01", 3)], "store_number long, pid long, time_stamp string, quantity int").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="table sale: column time_stamp"):
        read_table(spark, path, "sale")
    missing = f"{scratch}/product.parquet"
    spark.createDataFrame([(1, "x")], "pid long, product_name string").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="table product: column retail_price is missing"):
        read_table(spark, missing, "product")


def test_load_retail_tables_counts_rows(spark, data_dir):
    import duckdb

    root = os.path.join(data_dir, "sf0.001")
    got = {r.table_name: r.rows for r in load_retail_tables(spark, root).collect()}
    assert set(got) == set(schemas.RETAIL_TABLES)
    for name, n in got.items():
        assert n == duckdb.sql(f"SELECT count(*) FROM '{root}/{name}.parquet'").fetchall()[0][0]


def test_snapshots_never_replace_and_latest_wins(spark, scratch):
    table_dir = f"{scratch}/holiday"
    first = sinks.write_snapshot(spark.createDataFrame([(dt.date(2021, 1, 1), "A")], schemas.HOLIDAY), table_dir, "000000000000001")
    second = sinks.write_snapshot(spark.createDataFrame([(dt.date(2021, 1, 2), "B")], schemas.HOLIDAY), table_dir, "000000000000002")
    assert sinks.latest_snapshot(spark, table_dir) == second.replace(scratch, "file:" + scratch)
    assert [r.holiday_name for r in sinks.read_latest(spark, table_dir, schemas.HOLIDAY).collect()] == ["B"]
    with pytest.raises(Exception):
        sinks.write_snapshot(spark.createDataFrame([(dt.date(2021, 1, 3), "C")], schemas.HOLIDAY), table_dir, "000000000000001")
    assert [r.holiday_name for r in spark.read.parquet(first).collect()] == ["A"]


def test_maintenance_jobs_write_new_snapshots(spark, scratch):
    t = fixture_tables(spark)
    result = materialize.apply_holiday_requests(spark, t.holiday, t.change_requests, scratch)
    assert materialize.read_holiday_snapshot(spark, result.table_path).count() == 3
    assert spark.read.parquet(result.rejected_path).count() == 5
    rerun = materialize.apply_holiday_requests(spark, t.holiday, t.change_requests, scratch)
    assert sorted(materialize.read_holiday_snapshot(spark, rerun.table_path).collect()) == sorted(
        materialize.read_holiday_snapshot(spark, result.table_path).collect()
    )
    city = materialize.apply_population_changes(spark, t.city, t.change_requests, scratch)
    got = {(r.city_name, r.state): r.population for r in materialize.read_city_snapshot(spark, city.table_path).collect()}
    assert got[("Springfield", "IL")] == 4000000


def test_json_export_round_trip_keeps_types_nulls_and_digits(spark, scratch):
    # A made-up store with a null address and a revenue that needs all its digits.
    rows = [
        ("TX", 1, None, "Dallas", 2021, Decimal("123456789012345678.91")),
        ("TX", 2, "2 Oak St", "Dallas", 2020, None),
        ("mt ", 3, "  padded  ", "Zürich", 2019, Decimal("0.01")),
    ]
    df = spark.createDataFrame(rows, schemas.STORE_REVENUE_EXPORT)
    sinks.write_json_lines(df, f"{scratch}/report", folder_column="state")
    folders = sorted(os.listdir(f"{scratch}/report"))
    assert "state_folder=TX" in folders and len([f for f in folders if f.startswith("state_folder=")]) == 2
    text = open(
        [os.path.join(dp, f) for dp, _, fs in os.walk(f"{scratch}/report") for f in fs if f.endswith(".json")][0]
    ).read()
    assert "null" in text or "0.01" in text
    back = materialize.read_store_revenue_json(spark, f"{scratch}/report")
    assert back.schema == schemas.STORE_REVENUE_EXPORT
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: r)


def test_json_import_fails_on_a_bad_record(spark, scratch):
    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/part.json", "w") as f:
        f.write('{"state": "TX", "store_number": "not a number", "street_address": null, "city_name": "x", "sales_year": 2020, "revenue": 1.0}\n')
    with pytest.raises(Exception):
        materialize.read_store_revenue_json(spark, f"{scratch}/bad").collect()


def test_parameterized_state_cannot_change_the_query(spark):
    t = fixture_tables(spark)
    assert materialize.parameterized_store_revenue(t, "TX").count() == 5
    for hostile in ["TX' OR '1'='1", "TX; DROP TABLE store", "' UNION SELECT 1,2,3,4,5 --", "TX\\"]:
        assert materialize.parameterized_store_revenue(t, hostile).count() == 0


def test_ingest_keeps_every_usable_row_and_quarantines_the_rest(spark, scratch):
    # Made-up raw sale rows: a repeat, an orphan product, a return and rows with nulls.
    raw = [
        (1, 1, dt.date(2021, 1, 1), 2),
        (1, 1, dt.date(2021, 1, 1), 2),
        (9, 999, dt.date(2031, 5, 5), -3),
        (None, 1, dt.date(2021, 1, 2), 1),
        (1, 1, None, 1),
        (1, 1, dt.date(2021, 1, 3), None),
    ]
    src = f"{scratch}/raw"
    spark.createDataFrame(raw, schemas.SALE).write.parquet(src)
    result = ingest.ingest_sales(spark, src, f"{scratch}/out")
    assert (result.accepted, result.rejected) == (3, 3)
    accepted = sorted(tuple(r) for r in ingest.read_sales_table(spark, result.accepted_path).collect())
    assert accepted == sorted(raw[:3])
    assert spark.read.parquet(result.quarantine_path).where(F.col("reason") == "null_field").count() == 3
    assert any(d.startswith("year=") for d in os.listdir(result.accepted_path))


def test_incremental_load_takes_each_file_once_across_restarts(spark, scratch):
    t = fixture_tables(spark)
    landing, table, checkpoint = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint"
    sale = t.sale
    sale.where(F.col("store_number") <= 2).write.parquet(f"{landing}/a")
    ingest.load_new_sale_files(spark, f"{landing}/*", table, checkpoint, max_files_per_batch=1)
    ingest.load_new_sale_files(spark, f"{landing}/*", table, checkpoint)
    sale.where(F.col("store_number") > 2).write.parquet(f"{landing}/b")
    ingest.load_new_sale_files(spark, f"{landing}/*", table, checkpoint)
    loaded = sorted(tuple(r) for r in ingest.read_sales_table(spark, table).collect())
    assert loaded == sorted(SALE)
