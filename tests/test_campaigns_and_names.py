"""Campaign runs, drivers of revenue, repaired names and suggested products on hand-made cases."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest

from shopfloor import schemas
from shopfloor.plans import campaigns, drivers, repair
from shopfloor.sources.tables import RetailTables
from tests.fixture import fixture_tables


def table(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, schemas.ALL_TABLES[name])


def test_runs_are_compared_with_quiet_days_of_the_same_weekday(spark):
    day = lambda n: dt.date(2021, 3, 1) + dt.timedelta(days=n)
    # Monday, 1 March: 10 units on Mondays, 4 on Tuesdays; no calendar entry for any Wednesday.
    calendar = [(day(n),) for n in range(60) if n % 7 != 2]
    sale = [(1, 1, day(n), 10) for n in range(0, 60, 7)] + [(1, 1, day(n), 4) for n in range(1, 60, 7)] + [(1, 1, day(35), None), (2, 1, day(35), 20)]
    # "b" runs on two days of the four weeks before "a", which are therefore no quiet days.
    camp = [("a", day(35)), ("a", day(36)), ("a", day(37)), ("a", day(35)), ("b", day(35)), ("b", day(28)), ("b", day(27)), ("c", day(2)), ("d", day(0))]
    t = RetailTables(spark, sale=table(spark, "sale", sale), have_camp=table(spark, "have_camp", camp), sale_date=table(spark, "sale_date", calendar))
    found = {row[:2]: row[2:] for row in map(tuple, campaigns.campaign_run_lift(t).collect())}
    assert found == {
        ("a", day(35)): (day(37), 2, 34, 14.0, 34 / 14),
        ("b", day(35)): (day(35), 1, 30, 10.0, 3.0),
        # Sunday without sales, then a Monday.
        ("b", day(27)): (day(28), 2, 10, 10.0, 1.0),
        ("c", day(2)): (day(2), 0, 0, 0.0, None),
        ("d", day(0)): (day(0), 1, 10, None, None),
    }


def test_effects_add_up_to_the_change(spark):
    sale = [(1, p, dt.date(y, 5, 1), n) for p, y, n in [(1, 2019, 10), (1, 2020, 15), (2, 2019, 3), (3, 2020, 2), (4, 2019, 5), (4, 2020, -1), (1, 2022, 1)]]
    t = fixture_tables(spark).replace(
        sale=table(spark, "sale", sale),
        product=table(spark, "product", [(i, "p", Decimal(price)) for i, price in enumerate(["10.00", "7.00", "3.00", "2.00"], 1)]),
        have_discount=table(spark, "have_discount", [(1, dt.date(2020, 5, 1), Decimal("8.00"))]),
        sale_date=table(spark, "sale_date", [(dt.date(2020, 5, 1),)]),
        category=table(spark, "category", [("C",)]),
        assign_to=table(spark, "assign_to", [(i, "C") for i in (1, 2, 3, 4, 4)]),
    )
    rows = drivers.revenue_change_drivers(t).collect()
    # Product 1 sells 5 more at 10.00, then 15 at 2.00 less; product 2 goes, 3 comes, 4 has returns only.
    assert [tuple(row) for row in rows] == [("C", 2020, Decimal("131.00"), Decimal("124.00"), 50.0, -30.0, pytest.approx(-21 + 6 - 12))]


def test_second_repair_finds_only_unresolved_names(spark):
    stores = [(1, "a", "dallas ", "tx", True, None, 1), (2, "b", "Dallas", "TX", None, None, 0), (3, "c", "Springfield", None, None, None, 0), (4, "d", "reno", "NV", None, None, 0)]
    cities = [("Dallas", "TX", 5), ("Reno", "NV", 1), ("RENO", "NV", 2), ("Springfield", "IL", 3)]
    pairs = [(1, "Sofas"), (1, "sofas "), (1, "sofas "), (2, " SOFAS"), (2, "sofas"), (3, "So fas"), (4, "Sofas"), (4, "Sofas"), (5, "\tSofas")]
    t = RetailTables(
        spark, store=table(spark, "store", stores), city=table(spark, "city", cities), assign_to=table(spark, "assign_to", pairs), category=table(spark, "category", [("Sofas",), ("Beds",)])
    )
    result = repair.repair_reference_names(t, tempfile.mkdtemp(prefix="shopfloor-repair-"))
    found = {row[:3]: row[3:] for row in map(tuple, spark.read.parquet(result.references_path).collect())}
    assert found == {
        ("store", 1, "dallas "): ("tx", 1, "Dallas", "TX"),
        ("store", 3, "Springfield"): (None, 0, None, None),
        ("store", 4, "reno"): ("NV", 2, None, None),
        ("assign_to", 1, "sofas "): (None, 1, "Sofas", None),
        ("assign_to", 2, " SOFAS"): (None, 1, "Sofas", None),
        ("assign_to", 2, "sofas"): (None, 1, "Sofas", None),
        ("assign_to", 3, "So fas"): (None, 0, None, None),
        ("assign_to", 5, "\tSofas"): (None, 0, None, None),
    }
    repaired = t.replace(store=spark.read.parquet(result.store_path), assign_to=spark.read.parquet(result.assign_to_path))
    assert sorted(map(tuple, repaired.assign_to.collect())) == [(1, "Sofas"), (2, "Sofas"), (3, "So fas"), (4, "Sofas"), (4, "Sofas"), (5, "\tSofas")]
    assert [tuple(row) for row in repaired.store.where("store_number = 1").collect()] == [(1, "a", "Dallas", "TX", True, None, 1)]
    left = repair.broken_references(repaired).collect()
    assert sorted(map(tuple, left)) == sorted(map(tuple, spark.read.parquet(result.unresolved_path).collect())) and len(left) == 4
