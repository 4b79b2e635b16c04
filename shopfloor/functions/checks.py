"""Checks on raw form text, as column expressions.

Patterns are anchored with ``\\A`` and ``\\z``: Java's ``$`` would also
match before a trailing newline and let ``"12\\n"`` pass as digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"\A[0-9]+\z"
# Year of exactly four digits, month and day of one or two digits.
FORM_DATE = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def is_blank(value: Column) -> Column:
    """Null or the empty string; a value of spaces is not blank."""
    return value.isNull() | (value == F.lit(""))


def is_digits(value: Column) -> Column:
    """Only ASCII digits 0-9, at least one (no sign, space, comma or exponent)."""
    return F.coalesce(value.rlike(DIGITS), F.lit(False))


def parse_form_date(text: Column) -> Column:
    """The date written as year-month-day (1 or 2 digit month and day), or null.

    The year must be 0001 to 9999 and the day must exist in that month and
    year. Every part is checked before a date is built, so impossible dates
    such as 2021-02-30 give null rather than an error.
    """
    well_formed = F.coalesce(text.rlike(FORM_DATE), F.lit(False))
    year = F.when(well_formed, F.regexp_extract(text, FORM_DATE, 1).cast("int"))
    month = F.when(well_formed, F.regexp_extract(text, FORM_DATE, 2).cast("int"))
    day = F.when(well_formed, F.regexp_extract(text, FORM_DATE, 3).cast("int"))
    parts_ok = F.coalesce(well_formed & (year >= 1) & month.between(1, 12) & (day >= 1), F.lit(False))
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(parts_ok, F.when(day <= days_in_month, F.make_date(year, month, day)))
