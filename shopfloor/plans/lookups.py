"""Lookups behind the site's pickers and edit forms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.sources.tables import RetailTables


def list_states(t: RetailTables) -> DataFrame:
    """Distinct non-null states of the city table, including states with no store."""
    return t.city.where(F.col("state").isNotNull()).select("state").distinct()


def list_holidays(t: RetailTables) -> DataFrame:
    """Every holiday row as stored."""
    return t.holiday.select("time_stamp", "holiday_name")


def holiday_on(t: RetailTables, date: dt.date) -> DataFrame:
    """The holiday stored on one date (zero or one row)."""
    return t.holiday.where(F.col("time_stamp") == F.lit(date)).select("time_stamp", "holiday_name")


def list_city_populations(t: RetailTables) -> DataFrame:
    """Every city row: population, city_name and state as stored."""
    return t.city.select("population", "city_name", "state")


def city_population(t: RetailTables, city: str, state: str) -> DataFrame:
    """Population of the city whose name and state equal the given ones exactly."""
    return t.city.where((F.col("city_name") == F.lit(city)) & (F.col("state") == F.lit(state))).select("population")
