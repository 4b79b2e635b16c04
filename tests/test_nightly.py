"""The nightly run against the single reports, and after a stop at any step."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopfloor.plans import lookups, nightly, reports
from shopfloor.plans.maintenance import add_holidays, update_populations
from shopfloor.sources import ingest
from shopfloor.sources.tables import RetailTables, table_path
from tests.fixture import fixture_tables


@pytest.fixture()
def site():
    return tempfile.mkdtemp(prefix="shopfloor-site-")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def stored_fixture(spark, folder: str) -> RetailTables:
    t = fixture_tables(spark)
    for name in ("sale", "have_discount", "product", "assign_to", "category", "store", "city", "sale_date", "ad_camp", "have_camp", "holiday", "change_requests"):
        t.table(name).write.parquet(table_path(folder, name))
    return RetailTables(spark, folder)


def total(df, columns):
    values = [row[c] for row in df.collect() for c in columns if row[c] is not None]
    return sum(values) if values else None


def test_run_equals_every_report_run_one_by_one(spark, site, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = RetailTables(spark, root)
    got = {row["report"]: (row["rows"], row["total"]) for row in nightly.refresh_reports(t, table_path(root, "sale"), site, "1").collect()}
    sales = t.sale.where(ingest.null_reason().isNull())
    new = t.replace(sale=sales, holiday=add_holidays(t.holiday, t.change_requests)[0], city=update_populations(t.city, t.change_requests)[0])
    months = [tuple(row) for row in sales.select(F.year("time_stamp"), F.month("time_stamp")).distinct().collect()][:12]
    one_by_one = {
        "summary_counts": [reports.summary_counts(new)],
        "category_price_summary": [reports.category_price_summary(new)],
        "actual_vs_predicted_revenue": [reports.actual_vs_predicted_revenue(new, row[0]) for row in t.category.collect()],
        "store_revenue_by_year": [reports.store_revenue_by_year(new, row["state"]) for row in lookups.list_states(new).collect()],
        "special_day_sales": [reports.special_day_sales(new)],
        "revenue_by_city_size": [reports.revenue_by_city_size(new, 2000, 2030)],
        "revenue_by_childcare": [reports.revenue_by_childcare(new)],
        "restaurant_impact": [reports.restaurant_impact(new)],
        "campaign_impact": [reports.campaign_impact(new)],
        "list_holidays": [lookups.list_holidays(new)],
        "list_city_populations": [lookups.list_city_populations(new)],
    }
    assert set(got) == {*one_by_one, "top_state_per_category"}
    for name, frames in one_by_one.items():
        together = frames[0]
        for frame in frames[1:]:
            together = together.unionByName(frame)
        expected = (together.count(), total(together, nightly.REPORTS[name][1]))
        assert got[name] == expected, name
    leaders = reports.top_states_of_all_months(new)
    for year, month in months:
        assert rows(leaders.where(F.col("month") == f"{year:04d}-{month:02d}").drop("month")) == rows(reports.top_state_per_category(new, year, month))


def test_stopped_run_ends_with_the_same_reports(spark, site, monkeypatch):
    folder = f"{site}/tables"
    t = stored_fixture(spark, folder)
    expected = rows(nightly.refresh_reports(t, table_path(folder, "sale"), f"{site}/whole", "1"))
    starts = {"left": 0}
    real = nightly.snapshot_path

    def stopping(*args):
        starts["left"] -= 1
        if starts["left"] < 0:
            raise InterruptedError
        return real(*args)

    monkeypatch.setattr(nightly, "snapshot_path", stopping)
    stops = 0
    while True:
        # Each start completes one more step and is stopped at the next.
        starts["left"] = 1
        try:
            found = rows(nightly.refresh_reports(t, table_path(folder, "sale"), f"{site}/stopped", "1"))
            break
        except InterruptedError:
            stops += 1
            seen = nightly.published_tables(spark, folder, f"{site}/stopped")
            assert set(seen.paths) == (set() if stops < 5 else {"sale", "holiday", "city"})
    assert stops == 4 + len(nightly.REPORTS) and found == expected
    assert rows(nightly.published_tables(spark, folder, f"{site}/stopped").holiday) == rows(add_holidays(t.holiday, t.change_requests)[0])


def test_published_sales_open_only_the_months_of_a_report(spark, site):
    folder = f"{site}/tables"
    t = nightly.publish_tables(stored_fixture(spark, folder), table_path(folder, "sale"), site, "1")
    for report in (reports.top_state_per_category(t, 2021, 2), reports.revenue_by_city_size(t, 2020, 2021), reports.revenue_by_childcare(t)):
        plan = report._jdf.queryExecution().sparkPlan().toString()
        filters = [part for part in plan.split("PartitionFilters: [")[1:] if "year" in part.split("]")[0]]
        assert filters, plan
