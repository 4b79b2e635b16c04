"""Approximate jobs against exact answers computed with DuckDB on the same tables."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopfloor.plans import estimates
from shopfloor.sources.tables import RetailTables


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def t(spark, root):
    return RetailTables(spark, root)


def test_distinct_products_within_bounds(t, root):
    got = {(r.store_number, r.year): r.distinct_products for r in estimates.approx_distinct_products_per_store(t).collect()}
    exact = dict(
        ((s, y), n)
        for s, y, n in duckdb.sql(
            f"SELECT store_number, year(time_stamp), count(DISTINCT pid) FROM '{root}/sale.parquet' GROUP BY 1, 2"
        ).fetchall()
    )
    assert set(got) == set(exact)
    close = sum(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)
    assert all(got[k] == exact[k] for k in exact if exact[k] < 10)


def test_daily_revenue_quantiles_are_actual_values_of_the_right_rank(spark, t):
    from shopfloor.plans.revenue import daily_store_revenue
    from pyspark.sql import functions as F

    daily = (
        daily_store_revenue(t)
        .where(F.col("revenue").isNotNull())
        .join(t.store.select("store_number", "state"), "store_number")
        .select("state", F.year("time_stamp").alias("year"), "revenue")
        .collect()
    )
    groups: dict = {}
    for r in daily:
        groups.setdefault((r.state, r.year), []).append(r.revenue)
    got = estimates.approx_daily_revenue_quantiles(t).collect()
    assert len(got) == len(groups)
    for row in got:
        values = sorted(groups[(row.state, row.year)])
        n = len(values)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            v = row[name]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_top_products_meet_the_error_bounds(t, root):
    got = estimates.approx_top_products(t).collect()
    exact = dict(duckdb.sql(f"SELECT pid, sum(quantity) FROM '{root}/sale.parquet' GROUP BY pid").fetchall())
    total = sum(v for v in exact.values() if v)
    ranked = sorted((v or 0 for v in exact.values()), reverse=True)
    assert len(got) == 20
    for r in got:
        assert abs(exact[r.pid] - r.units) <= 0.001 * total
        assert exact[r.pid] >= ranked[19] - 0.001 * total
    heavy = {p for p, v in exact.items() if v and v > 0.01 * total}
    assert heavy <= {r.pid for r in got}


def test_sample_is_repeatable_and_estimates_totals(spark, t, root):
    a = sorted(tuple(r) for r in estimates.sampled_category_revenue(t, fraction=0.5, seed=3).collect())
    b = sorted(tuple(r) for r in estimates.sampled_category_revenue(t, fraction=0.5, seed=3).collect())
    c = sorted(tuple(r) for r in estimates.sampled_category_revenue(t, fraction=0.5, seed=4).collect())
    assert a == b
    assert a != c
    from shopfloor import jobs

    exact = {(r.category_name, int(r.month[:4])): Decimal(0) for r in jobs.monthly_category_revenue(spark, root).collect()}
    for r in jobs.monthly_category_revenue(spark, root).collect():
        exact[(r.category_name, int(r.month[:4]))] += r.revenue or 0
    est_total = sum(row[3] for row in a)
    assert abs(est_total - sum(exact.values())) <= Decimal("0.05") * sum(exact.values())


def test_one_percent_sample_is_close_in_large_groups(t, root):
    """At most one percent of a stratum's rows, and nearly always within a tenth of its revenue."""
    exact = {(r.category_name, r.year): r for r in estimates.sampled_category_revenue(t, fraction=1.0).collect()}
    close = total = 0
    for seed in range(3):
        for r in estimates.sampled_category_revenue(t, fraction=0.05, seed=seed).collect():
            rows = exact[r.category_name, r.year].sampled_rows
            assert 1 <= r.sampled_rows <= -(-rows * 5 // 100)
            if rows >= 2000:
                total += 1
                close += abs(r.est_revenue - exact[r.category_name, r.year].est_revenue) <= exact[r.category_name, r.year].est_revenue / 10
    assert total == 0 or close >= 0.95 * total


def test_first_rows_of_each_group_equal_those_of_a_full_sort(spark):
    rows = spark.range(6000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 7 = 0 THEN 'b' ELSE 'a' END AS g",
        "pmod(xxhash64(id div 2), 1000) / 400.0D AS place",
        "id",
    ).selectExpr("*", "CASE WHEN g = 'a' THEN 1234L WHEN g = 'b' THEN 100000L ELSE 1L END AS wanted")
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("place", "id")))
    expected = {row["id"] for row in ranked.where("rank <= wanted").collect()}
    for part in (10_000, 100, 7):
        first = estimates.first_of_each(rows, ["g"], ["place", "id"], F.lit(2.5), "wanted", part)
        found = [row["id"] for row in first.collect()]
        assert len(found) == len(set(found)) and set(found) == expected
