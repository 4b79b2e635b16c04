"""Ready-to-run jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls. Each reads the tables under
``root``, runs one report or maintenance job with its standard parameters
and returns the result as a DataFrame. Jobs that must leave tables behind
write them under the session's shared work folder (``spark.checkpoint.dir``)
and return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopfloor.plans import (
    assortment,
    campaigns,
    controls,
    drivers,
    estimates,
    lookups,
    maintenance,
    materialize,
    models,
    nightly,
    quality,
    reconciliation,
    repair,
    reports,
    revenue,
)
from shopfloor.session import new_work_dir
from shopfloor.sources import ingest
from shopfloor.sources import tables as retail_tables
from shopfloor.sources.tables import RetailTables, table_path

# Standard parameters of the parameterised reports.
DEFAULT_STATE = "CA"
DEFAULT_YEAR_MONTH = (2021, 6)
DEFAULT_YEAR_RANGE = (2016, 2022)
DEFAULT_HOLIDAY_DATE = dt.date(2016, 7, 4)
DEFAULT_CITY = ("Lopelgan", "AL")


def tables(spark: SparkSession, root: str) -> RetailTables:
    return RetailTables(spark, root)


# Reports


def summary_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.summary_counts(tables(spark, root))


def category_price_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_price_summary(tables(spark, root))


def actual_vs_predicted_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.actual_vs_predicted_revenue(tables(spark, root))


def store_revenue_by_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.store_revenue_by_year(tables(spark, root), DEFAULT_STATE)


def special_day_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.special_day_sales(tables(spark, root))


def top_state_per_category(spark: SparkSession, root: str) -> DataFrame:
    year, month = DEFAULT_YEAR_MONTH
    return reports.top_state_per_category(tables(spark, root), year, month)


def revenue_by_city_size(spark: SparkSession, root: str) -> DataFrame:
    start, end = DEFAULT_YEAR_RANGE
    return reports.revenue_by_city_size(tables(spark, root), start, end)


def revenue_by_childcare(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_childcare(tables(spark, root))


def restaurant_impact(spark: SparkSession, root: str) -> DataFrame:
    return reports.restaurant_impact(tables(spark, root))


def campaign_impact(spark: SparkSession, root: str) -> DataFrame:
    return reports.campaign_impact(tables(spark, root))


# Lookups


def list_states(spark: SparkSession, root: str) -> DataFrame:
    return lookups.list_states(tables(spark, root))


def list_holidays(spark: SparkSession, root: str) -> DataFrame:
    return lookups.list_holidays(tables(spark, root))


def holiday_on(spark: SparkSession, root: str) -> DataFrame:
    return lookups.holiday_on(tables(spark, root), DEFAULT_HOLIDAY_DATE)


def list_city_populations(spark: SparkSession, root: str) -> DataFrame:
    return lookups.list_city_populations(tables(spark, root))


def city_population(spark: SparkSession, root: str) -> DataFrame:
    city, state = DEFAULT_CITY
    return lookups.city_population(tables(spark, root), city, state)


# Form validation


def validate_holidays(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.validate_holidays(tables(spark, root).change_requests)


def validate_population_changes(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return maintenance.validate_population_changes(t.change_requests, t.city)


# Revenue analyses over priced sales

def daily_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.daily_store_revenue(tables(spark, root))


def monthly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.monthly_category_revenue(tables(spark, root))


def state_year_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.state_year_revenue(tables(spark, root))


def store_revenue_rank_in_state(spark: SparkSession, root: str) -> DataFrame:
    return revenue.store_revenue_rank_in_state(tables(spark, root))


def store_year_over_year_growth(spark: SparkSession, root: str) -> DataFrame:
    return revenue.store_year_over_year_growth(tables(spark, root))


def monthly_revenue_running_total(spark: SparkSession, root: str) -> DataFrame:
    return revenue.monthly_revenue_running_total(tables(spark, root))


def store_units_moving_average(spark: SparkSession, root: str) -> DataFrame:
    return revenue.store_units_moving_average(tables(spark, root))


def holiday_sales_lift(spark: SparkSession, root: str) -> DataFrame:
    return revenue.holiday_sales_lift(tables(spark, root))


def discount_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    return revenue.discount_share_by_category(tables(spark, root))


def campaign_impact_by_category(spark: SparkSession, root: str) -> DataFrame:
    return revenue.campaign_impact_by_category(tables(spark, root))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return revenue.top_products_per_category(tables(spark, root))


def product_sales_concentration(spark: SparkSession, root: str) -> DataFrame:
    return revenue.product_sales_concentration(tables(spark, root))


def food_amenity_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.food_amenity_revenue(tables(spark, root))


def city_band_store_average(spark: SparkSession, root: str) -> DataFrame:
    return revenue.city_band_store_average(tables(spark, root))


def weekday_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    return revenue.weekday_sales_profile(tables(spark, root))


def product_sales_span(spark: SparkSession, root: str) -> DataFrame:
    return revenue.product_sales_span(tables(spark, root))


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_rollup(tables(spark, root))


def store_assortment(spark: SparkSession, root: str) -> DataFrame:
    return revenue.store_assortment(tables(spark, root))


# Data quality checks

def orphan_sales(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_sales(tables(spark, root))


def duplicate_discount_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_discount_keys(tables(spark, root))


def store_city_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.store_city_mismatch(tables(spark, root))


def uncategorised_products(spark: SparkSession, root: str) -> DataFrame:
    return quality.uncategorised_products(tables(spark, root))


def discount_price_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return quality.discount_price_anomalies(tables(spark, root))


def sale_days_missing_from_calendar(spark: SparkSession, root: str) -> DataFrame:
    return quality.sale_days_missing_from_calendar(tables(spark, root))


def assignment_reference_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.assignment_reference_check(tables(spark, root))


def campaign_calendar(spark: SparkSession, root: str) -> DataFrame:
    return quality.campaign_calendar(tables(spark, root))


def discount_calendar_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.discount_calendar_coverage(tables(spark, root))


def sale_volume_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.sale_volume_gaps(tables(spark, root))


# Maintenance and materialisation jobs (write under the shared work folder)

def add_holidays(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    out = new_work_dir(spark, "add_holidays")
    result = materialize.apply_holiday_requests(spark, t.holiday, t.change_requests, out)
    return materialize.read_holiday_snapshot(spark, result.table_path)


def update_populations(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    out = new_work_dir(spark, "update_populations")
    result = materialize.apply_population_changes(spark, t.city, t.change_requests, out)
    return materialize.read_city_snapshot(spark, result.table_path)


def population_update_then_city_size_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    out = new_work_dir(spark, "population_update")
    result = materialize.apply_population_changes(spark, t.city, t.change_requests, out)
    updated = t.replace(city=materialize.read_city_snapshot(spark, result.table_path))
    start, end = DEFAULT_YEAR_RANGE
    return reports.revenue_by_city_size(updated, start, end)


def change_request_batches(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "change_request_batches")
    materialize.write_change_request_batches(tables(spark, root).change_requests, out)
    return materialize.read_change_request_batches(spark, out)


def priced_sales(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "priced_sales")
    materialize.write_priced_sales(tables(spark, root), out)
    return materialize.read_priced_sales(spark, out)


def store_revenue_json_export(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "store_revenue_json")
    materialize.export_store_revenue_json(tables(spark, root), out)
    return materialize.read_store_revenue_json(spark, out)


def parameterized_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    return materialize.parameterized_store_revenue(tables(spark, root), DEFAULT_STATE)


def load_retail_tables(spark: SparkSession, root: str) -> DataFrame:
    return retail_tables.load_retail_tables(spark, root)


def ingest_sales(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "ingest_sales")
    result = ingest.ingest_sales(spark, table_path(root, "sale"), out)
    return ingest.read_sales_table(spark, result.accepted_path)


def nightly_report_refresh(spark: SparkSession, root: str) -> DataFrame:
    site = new_work_dir(spark, "site")
    return nightly.refresh_reports(tables(spark, root), table_path(root, "sale"), site, "2022-12-31")


def repair_reference_names(spark: SparkSession, root: str) -> DataFrame:
    result = repair.repair_reference_names(tables(spark, root), new_work_dir(spark, "repair"))
    return spark.read.parquet(result.references_path)


def campaign_run_lift(spark: SparkSession, root: str) -> DataFrame:
    return campaigns.campaign_run_lift(tables(spark, root))


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    return drivers.revenue_change_drivers(tables(spark, root))


def revenue_report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.revenue_report_reconciliation(tables(spark, root))


def city_population_history(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return maintenance.city_population_history(t.city, t.change_requests)


def control_store_matching(spark: SparkSession, root: str) -> DataFrame:
    return controls.control_store_matching(tables(spark, root))


# Approximate answers and models


def store_assortment_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return assortment.store_assortment_suggestions(tables(spark, root))

def approx_distinct_products_per_store(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_distinct_products_per_store(tables(spark, root))


def approx_daily_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_daily_revenue_quantiles(tables(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_top_products(tables(spark, root))


def sampled_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return estimates.sampled_category_revenue(tables(spark, root))


def demand_factor_fit(spark: SparkSession, root: str) -> DataFrame:
    return models.demand_factor_fit(tables(spark, root))


def price_elasticity_by_category(spark: SparkSession, root: str) -> DataFrame:
    return models.price_elasticity_by_category(tables(spark, root))


def weekly_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.weekly_demand_forecast(tables(spark, root))


def store_segmentation(spark: SparkSession, root: str) -> DataFrame:
    return models.store_segmentation(tables(spark, root))


def weekly_demand_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    return models.weekly_demand_forecast_backtest(tables(spark, root))


def store_segment_profiles(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return models.store_segment_profiles(t, models.store_segmentation(t))


# Added analyses

def returns_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue.returns_by_store_month(tables(spark, root))


def bulk_order_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    return revenue.bulk_order_share_by_category(tables(spark, root))


def discount_cost_by_category(spark: SparkSession, root: str) -> DataFrame:
    return revenue.discount_cost_by_category(tables(spark, root))


def rejected_form_requests(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return maintenance.rejected_form_requests(t.holiday, t.city, t.change_requests)
