"""Population history, matched stores and the steps between two revenue reports on hand-made cases."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np

from shopfloor import schemas
from shopfloor.plans import controls, maintenance, reconciliation, reports
from shopfloor.sources.tables import RetailTables
from tests.fixture import fixture_tables


def table(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, schemas.ALL_TABLES[name])


def test_history_restores_the_city_table_after_any_submission(spark):
    cities = [("Reno", "NV", 5), ("Austin", "TX", None), ("Dallas", "TX", 7)]
    changes = [(1, "Reno", 5), (2, "Reno", 6), (3, "Austin", 0), (4, "Reno", 6), (6, "Reno", 5), (7, "Nowhere", 1), (9, "Austin", 3)]
    states = {name: state for name, state, _ in cities}
    forms = [(seq, "population", None, None, name, states.get(name, "TX"), str(n)) for seq, name, n in changes]
    city, log = table(spark, "city", cities), table(spark, "change_requests", forms)
    history = [tuple(row) for row in maintenance.city_population_history(city, log).collect()]
    assert len(history) == 7
    for s in range(11):
        then = {row[:3] for row in history if (row[3] is None or row[3] <= s) and (row[4] is None or row[4] > s)}
        updated, _ = maintenance.update_populations(city, log.where(f"seq <= {s}"))
        assert then == set(map(tuple, updated.collect()))


def test_steps_lead_from_one_report_to_the_other(spark):
    t = fixture_tables(spark)
    # Two discount rows on a day outside the calendar, and one of a price below 0 inside it.
    more = [(5, dt.date(2020, 6, 29), Decimal("5.00")), (5, dt.date(2020, 6, 29), None), (5, dt.date(2021, 2, 10), Decimal("-1.00"))]
    sales = [(1, 5, dt.date(2020, 6, 29), 2), (1, 5, dt.date(2020, 6, 29), None), (1, 99, dt.date(2020, 6, 29), 1)]
    t = t.replace(
        have_discount=t.have_discount.unionByName(table(spark, "have_discount", more)),
        sale=t.sale.unionByName(spark.createDataFrame(sales, "store_number long, pid long, time_stamp date, quantity int").select(t.sale.columns)),
    )
    steps = defaultdict(dict)
    for row in reconciliation.revenue_report_reconciliation(t).collect():
        steps[row["year"]][row["step"]] = row["amount"]
    report = {row[0]: sum(row[1:]) for row in reports.revenue_by_city_size(t, 2000, 2030).collect()}
    assert report
    for amounts in steps.values():
        assert len(amounts) == 7 and sum(amounts.values()) == 2 * amounts["city_report"]
    assert {year: amounts["city_report"] for year, amounts in steps.items() if amounts["city_report"]} == report
    # 2 * (5.00 + 20.00) instead of 2 * 20.00.
    assert steps[2020]["day_not_in_calendar"] == Decimal("10.00")


def test_matched_stores_equal_brute_force(spark):
    rng = random.Random(3)
    units = {store: [rng.randrange(0, 40) for _ in range(14)] for store in range(1, 30)}
    units[5] = [3 * n for n in units[20]]
    units[25] = [2 * n for n in units[20]]
    units[7], units[8] = [4] * 14, [0] * 14
    rows = [(1, store, dt.date(2020 + month // 12, month % 12 + 1, 3), n) for store, series in units.items() for month, n in enumerate(series) if n]
    rows += [(1, 3, dt.date(2020, 1, 9), None), (1, 99, dt.date(2021, 4, 1), 5)]
    sale = spark.createDataFrame([(pid, store, day, n) for pid, store, day, n in rows], "pid long, store_number long, time_stamp date, quantity int")
    stores = table(spark, "store", [(i, "a", "b", "TX", None, None, 0) for i in [*units, 50]])
    t = RetailTables(spark, sale=sale.select(schemas.ALL_TABLES["sale"].fieldNames()), store=stores)
    moving = {store: np.array([*series, 0, 0]) for store, series in units.items() if store != 8}
    expected = {}
    for store, series in moving.items():
        found = {other: np.corrcoef(series, own)[0, 1] for other, own in moving.items() if other != store}
        expected[store] = min(other for other, value in found.items() if value >= max(found.values()) - 1e-9)
    for block in (2048, 4):
        got = controls.control_store_matching(t, block).collect()
        assert {row["store_number"]: row["match_store"] for row in got} == expected
        assert {row["months"] for row in got} == {16}
    assert expected[20] == 5 and expected[5] == 20 and expected[25] == 5


def test_no_or_one_store_has_no_match(spark):
    sale = table(spark, "sale", [(1, 1, dt.date(2020, 1, 1), 4), (1, 1, dt.date(2020, 2, 1), 5)])
    stores = table(spark, "store", [(1, "a", "b", "TX", None, None, 0)])
    assert controls.control_store_matching(RetailTables(spark, sale=sale, store=stores)).count() == 0
    assert controls.control_store_matching(RetailTables(spark, sale=sale.limit(0), store=stores)).count() == 0
