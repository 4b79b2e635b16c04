"""Physical plan properties that keep the jobs cheap at scale."""

from __future__ import annotations

import os
import re

import pytest

from shopfloor import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sale_scans(text: str) -> int:
    return len(re.findall(r"FileScan parquet [^\n]*sale\.parquet", text))


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize(
    "name",
    [
        "special_day_sales",
        "revenue_by_city_size",
        "revenue_by_childcare",
        "store_revenue_by_year",
        "store_assortment",
        "store_year_over_year_growth",
        "discount_calendar_coverage",
    ],
)
def test_one_scan_of_sale(spark, root, name):
    assert sale_scans(plan_text(getattr(jobs, name)(spark, root))) == 1


def test_chain_totals_reuse_the_per_product_shuffle(spark, root):
    df = jobs.product_sales_concentration(spark, root)
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final


def test_year_range_reaches_the_parquet_reader(spark, root):
    text = plan_text(jobs.revenue_by_city_size(spark, root))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(time_stamp,2016-01-01\)", text)


def test_month_filter_reaches_the_parquet_reader(spark, root):
    text = plan_text(jobs.top_state_per_category(spark, root))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(time_stamp,2021-06-01\)", text)


def test_only_needed_columns_are_read(spark, root):
    text = plan_text(jobs.special_day_sales(spark, root))
    assert "ReadSchema: struct<pid:bigint,time_stamp:date,quantity:int>" in text


@pytest.mark.parametrize(
    "name",
    ["revenue_by_city_size", "restaurant_impact", "monthly_category_revenue", "campaign_impact", "revenue_rollup", "actual_vs_predicted_revenue"],
)
def test_sale_is_never_broadcast(spark, root, name):
    text = plan_text(getattr(jobs, name)(spark, root))
    for block in re.findall(r"BroadcastExchange[^\n]*\n(?:[ :]*\+- [^\n]*\n){0,4}", text):
        assert "sale.parquet" not in block, name


@pytest.mark.parametrize(
    "name",
    ["summary_counts", "actual_vs_predicted_revenue", "store_revenue_by_year", "revenue_by_city_size", "campaign_impact", "revenue_rollup"],
)
def test_reports_stay_in_the_jvm(spark, root, name):
    text = plan_text(getattr(jobs, name)(spark, root))
    assert "EvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_broadcast_bounds_check_bytes_before_counting(spark, root):
    from shopfloor.sources import tables as retail_tables

    path = retail_tables.table_path(root, "have_discount")
    counted_before = dict(retail_tables._ROW_COUNTS)
    assert not retail_tables.is_broadcastable(spark, path, max_bytes=1)
    assert retail_tables._ROW_COUNTS == counted_before
    assert retail_tables.is_broadcastable(spark, path)
    assert not retail_tables.is_broadcastable(spark, path, max_rows=10)


def test_lookup_above_the_row_bound_is_shuffled_not_broadcast(spark, root):
    from shopfloor.plans import reports
    from shopfloor.sources.tables import RetailTables

    plan = reports.store_revenue_by_year(RetailTables(spark, root, broadcast_max_rows=0), "CA")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastExchange" not in text


def test_large_lookups_cost_one_shuffle_of_the_sales_each(spark, root):
    from shopfloor.operators.pricing import priced_sales
    from shopfloor.plans import revenue
    from shopfloor.sources.tables import RetailTables

    small, large = RetailTables(spark, root), RetailTables(spark, root, broadcast_max_rows=0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rollup = revenue.revenue_rollup(large)
        text = plan_text(rollup)
        by_product = plan_text(priced_sales(large.sale, large.product, large.have_discount, large.sale_date, by_product=True))
        assert sorted(map(str, rollup.collect())) == sorted(map(str, revenue.revenue_rollup(small).collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Sales aren't dealt again by state, product and year, and products are hashed, not sorted.
    assert not re.search(r"hashpartitioning\(state#\d+, pid#", text)
    assert "ShuffledHashJoin" in text
    # Sales are dealt by product alone, not once more by product and day.
    assert "hashpartitioning(pid#" in by_product
    assert not re.search(r"hashpartitioning\(pid#\d+L, time_stamp#", by_product)
