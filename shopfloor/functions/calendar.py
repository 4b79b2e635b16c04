"""Calendar expressions.

Filters on a period are written as date ranges rather than as equality on
``year(d)`` or ``month(d)``, because a range reaches the Parquet reader as a
pushed filter (and prunes row groups and partitions) while a function of the
column does not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label_of_index(index: Column) -> Column:
    """'YYYY-MM' of a month index (see ``month_index``).

    Grouping by the integer index and labelling after the aggregation
    formats one string per group instead of one per row.
    """
    year = F.floor(index / 12).cast("int")
    month = (index - year * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


def month_index(date: Column) -> Column:
    """Months since year 0: year * 12 + month - 1, so consecutive months differ by 1."""
    return F.year(date) * 12 + F.month(date) - 1


def date_range(column: str | Column, start: dt.date, end_exclusive: dt.date) -> Column:
    """``start <= column < end_exclusive`` with date literals, so the filter is pushed down."""
    col = F.col(column) if isinstance(column, str) else column
    return (col >= F.lit(start)) & (col < F.lit(end_exclusive))


def year_range(column: str | Column, start_year: int, end_year: int) -> Column:
    """Dates of the calendar years ``start_year`` to ``end_year``, both included."""
    return date_range(column, dt.date(start_year, 1, 1), dt.date(end_year + 1, 1, 1))


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    """First day of a calendar month and of the month after it."""
    return dt.date(year, month, 1), dt.date(year + (month == 12), month % 12 + 1, 1)


def month_range(column: str | Column, year: int, month: int) -> Column:
    """Dates of one calendar month."""
    return date_range(column, *month_bounds(year, month))
