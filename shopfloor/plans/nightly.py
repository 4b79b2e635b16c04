"""The nightly run: take in new sales and form submissions, publish, rebuild all reports.

A run is a row of steps. Each writes its result into a folder of its own in the
run's folder, and Spark's commit marker says that it is complete. A run that was
stopped is started again under the same id: it takes over what is complete and
goes on from there, so it ends with the same tables and reports.

The sales, holiday and city tables become visible together. They are written
first, and then one small table, the manifest, says where they are. Readers go by the
newest manifest, so they see all three of a night or none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.plans import lookups, maintenance, reports
from shopfloor.plans.materialize import store_revenue_all_states
from shopfloor.sources.ingest import ingest_sales
from shopfloor.sources.sinks import latest_snapshot, new_snapshot_id, snapshot_path
from shopfloor.sources.tables import RetailTables

MANIFEST = "table_name string, path string"
REVENUE_BANDS = ("revenue_1", "revenue_2", "revenue_3", "revenue_4")
# Every report of the site, with all values of its parameters in one plan, and the columns that its total adds up.
REPORTS: dict[str, tuple[Callable[[RetailTables], DataFrame], tuple[str, ...]]] = {
    "summary_counts": (reports.summary_counts, ("count",)),
    "category_price_summary": (reports.category_price_summary, ("total_quantity",)),
    "actual_vs_predicted_revenue": (reports.actual_vs_predicted_of_all_categories, ("actual_revenue",)),
    "store_revenue_by_year": (store_revenue_all_states, ("revenue",)),
    "special_day_sales": (reports.special_day_sales, ("total_sale",)),
    "top_state_per_category": (reports.top_states_of_all_months, ("number_of_unit",)),
    "revenue_by_city_size": (reports.revenue_by_city_size, REVENUE_BANDS),
    "revenue_by_childcare": (reports.revenue_by_childcare, REVENUE_BANDS),
    "restaurant_impact": (reports.restaurant_impact, ("quantity_sold",)),
    "campaign_impact": (reports.campaign_impact, ("difference",)),
    "list_holidays": (lookups.list_holidays, ()),
    "list_city_populations": (lookups.list_city_populations, ("population",)),
}


def completed(spark: SparkSession, folder: str, write: Callable[[str], object]) -> str:
    """The complete result in ``folder``; ``write`` makes it, in a new subfolder, where there is none yet."""
    if latest_snapshot(spark, folder) is None:
        write(snapshot_path(folder, new_snapshot_id()))
    return latest_snapshot(spark, folder)


def publish_tables(t: RetailTables, sale_files: str, site: str, run_id: str) -> RetailTables:
    """Load the sale files, apply the form submissions, and make the new tables visible together.

    Beside the tables the run's folder keeps rejected sale rows with their reason
    and rejected submissions with form, seq and reason.
    """
    run = f"{site.rstrip('/')}/run={run_id}"

    def table(name: str, make: Callable[[], DataFrame]) -> str:
        return completed(t.spark, f"{run}/{name}", lambda path: make().write.parquet(path))

    sales = completed(t.spark, f"{run}/sale", lambda path: ingest_sales(t.spark, sale_files, path))
    paths = {
        "sale": f"{sales}/outcome=accepted",
        "holiday": table("holiday", lambda: maintenance.add_holidays(t.holiday, t.change_requests)[0]),
        "city": table("city", lambda: maintenance.update_populations(t.city, t.change_requests)[0]),
    }
    table("rejected_forms", lambda: maintenance.rejected_form_requests(t.holiday, t.city, t.change_requests))
    # Named by run, so that the newest run's manifest is the last one.
    published = latest_snapshot(t.spark, f"{site.rstrip('/')}/published")
    if published is None or manifest_run(published) < run_id:
        rows = t.spark.createDataFrame(list(paths.items()), MANIFEST)
        rows.coalesce(1).write.parquet(snapshot_path(f"{site.rstrip('/')}/published", f"{run_id}.{new_snapshot_id()}"))
    return RetailTables(t.spark, t.root, t.broadcast_max_rows, {**t.paths, **paths})


def manifest_run(path: str) -> str:
    """The id of the run that wrote a manifest."""
    return path.rsplit("snapshot=", 1)[1].rsplit(".", 1)[0]


def published_tables(spark: SparkSession, root: str, site: str) -> RetailTables:
    """The tables under ``root``, with sales, holidays and cities as the newest complete run published them."""
    manifest = latest_snapshot(spark, f"{site.rstrip('/')}/published")
    paths = {row["table_name"]: row["path"] for row in spark.read.schema(MANIFEST).parquet(manifest).collect()} if manifest else {}
    return RetailTables(spark, root, paths=paths)


def rebuild_reports(t: RetailTables, site: str, run_id: str) -> dict[str, str]:
    """Write the rows of every report on these tables; returns each report's folder."""
    folder = f"{site.rstrip('/')}/run={run_id}/reports"
    return {name: completed(t.spark, f"{folder}/{name}", lambda path: report(t).write.parquet(path)) for name, (report, _) in REPORTS.items()}


def report_totals(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """report, rows and total of written reports; total is null where no value adds to it."""
    totals = None
    for name, path in folders.items():
        columns = REPORTS[name][1]
        counted = spark.read.parquet(path).agg(F.count("*").alias("rows"), *[F.sum(c).cast("decimal(38,2)").alias(c) for c in columns])
        total = sum((F.coalesce(F.col(c), F.lit(0)) for c in columns), F.lit(0)).cast("decimal(38,2)")
        known = F.coalesce(*[F.col(c) for c in columns], F.lit(None)).isNotNull()
        row = counted.select(F.lit(name).alias("report"), "rows", F.when(known, total).alias("total"))
        totals = row if totals is None else totals.unionByName(row)
    return totals


def refresh_reports(t: RetailTables, sale_files: str, site: str, run_id: str) -> DataFrame:
    """One night's run into the folder ``site``; returns ``report_totals``.

    Run ids sort by time, such as dates written year first. A stopped run goes on when it is
    started again with its id.
    """
    updated = publish_tables(t, sale_files, site, run_id)
    return report_totals(t.spark, rebuild_reports(updated, site, run_id))
