"""Every job that has reference SQL returns the same rows as DuckDB running that SQL.

Run on the smallest table set and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from shopfloor import jobs
from shopfloor.plans import reference_sql
from tests.compare import duckdb_rows, same_rows

SQL = reference_sql()
# Reports whose row order is part of their result.
ORDERED = {
    "category_price_summary",
    "actual_vs_predicted_revenue",
    "store_revenue_by_year",
    "special_day_sales",
    "revenue_by_city_size",
    "revenue_by_childcare",
    "restaurant_impact",
    "campaign_impact",
    "parameterized_store_revenue",
}


def table_sets(data_dir: str) -> list[str]:
    found = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        found.append(odd)
    return found


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, name):
    for root in table_sets(data_dir):
        df = getattr(jobs, name)(spark, root)
        got = [tuple(r) for r in df.collect()]
        columns, expected = duckdb_rows(root, SQL[name])
        assert df.columns == columns, (root, name)
        ok, message = same_rows(got, expected, ordered=name in ORDERED)
        assert ok, f"{name} on {root}: {message}"
