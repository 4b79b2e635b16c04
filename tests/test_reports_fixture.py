"""The ten reports, lookups and maintenance jobs on the hand-made data set, rows and order exact."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shopfloor import schemas
from shopfloor.plans import lookups, maintenance, reports
from tests.fixture import NAME_50, d, fixture_tables, m


@pytest.fixture(scope="module")
def t(spark):
    return fixture_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_summary_counts(t):
    assert rows(reports.summary_counts(t)) == [
        ("Product", 5),
        ("Store", 5),
        ("Store with food", 3),
        ("Store with childcare", 4),
        ("Campaign", 3),
    ]


def test_category_price_summary(t):
    assert rows(reports.category_price_summary(t)) == [
        ("Couches and Sofas", 3, Decimal("1000.00"), Decimal("400.00"), 700.0),
        ("Outdoor Furniture", 2, Decimal("400.00"), Decimal("100.00"), 250.0),
    ]


def test_actual_vs_predicted_revenue(t):
    got = rows(reports.actual_vs_predicted_revenue(t))
    assert got == [
        (2, "Patio Sofa", Decimal("400.00"), 51, 50, 1, Decimal("10400.00"), Decimal("15400.0000"), None),
        (1, "Sofa", Decimal("1000.00"), 36, 34, 2, Decimal("20600.00"), Decimal("27500.0000"), Decimal("-6900.0000")),
    ]


def test_store_revenue_by_year(t):
    assert rows(reports.store_revenue_by_year(t, "TX")) == [
        (4, "4 Fir St", "Dallas", 2020, Decimal("320.00")),
        (3, "3 Ash St", "Austin", 2020, Decimal("60.00")),
        (3, "3 Ash St", "Austin", 2021, Decimal("5000.00")),
        (4, "4 Fir St", "Dallas", 2021, Decimal("2000.00")),
        (5, "5 Yew St", "Dallas", 2021, Decimal("60.00")),
    ]


def test_store_revenue_by_year_unknown_state_is_empty(t):
    assert rows(reports.store_revenue_by_year(t, "tx")) == []


def test_special_day_sales(t):
    assert rows(reports.special_day_sales(t)) == [
        (2019, 7, Decimal("0.0192"), 7),
        (2021, 101, Decimal("0.2767"), 100),
    ]


def test_top_state_per_category_keeps_ties(t):
    assert rows(reports.top_state_per_category(t, 2021, 2)) == [
        ("Couches and Sofas", "MO", 50),
        ("Outdoor Furniture", "MO", 50),
        ("Outdoor Furniture", "TX", 50),
    ]


def test_top_state_per_category_month_13_is_empty(t):
    assert rows(reports.top_state_per_category(t, 2021, 13)) == []


def test_revenue_by_city_size(t):
    assert rows(reports.revenue_by_city_size(t, 2019, 2021)) == [
        (2020, Decimal("3620.00"), Decimal("40.00"), Decimal("60.00"), Decimal("320.00")),
        (2021, Decimal("15400.00"), Decimal("10000.00"), Decimal("0.00"), Decimal("2060.00")),
    ]


def test_revenue_by_city_size_rejects_reversed_range(t):
    with pytest.raises(ValueError):
        reports.revenue_by_city_size(t, 2021, 2019)


def test_revenue_by_childcare(t):
    assert rows(reports.revenue_by_childcare(t)) == [
        ("2020-07", Decimal("3600.00"), Decimal("20.00"), Decimal("40.00"), Decimal("300.00")),
        ("2021-02", Decimal("15000.00"), Decimal("10000.00"), Decimal("0.00"), Decimal("2000.00")),
    ]


def test_restaurant_impact(t):
    assert rows(reports.restaurant_impact(t)) == [
        ("Couches and Sofas", "Non-restaurant", 35),
        ("Couches and Sofas", "Restaurant", 52),
        ("Outdoor Furniture", "Non-restaurant", 58),
        ("Outdoor Furniture", "Restaurant", 53),
    ]


def test_restaurant_impact_null_flag_is_its_own_row(spark):
    from tests.fixture import STORE

    stores = [s if s[0] != 4 else (4, "4 Fir St", "Dallas", "TX", None, True, 60) for s in STORE]
    t = fixture_tables(spark, store=stores)
    got = rows(reports.restaurant_impact(t))
    assert got == [
        ("Couches and Sofas", "Non-restaurant", 35),
        ("Couches and Sofas", "Restaurant", 50),
        ("Couches and Sofas", "Restaurant", 2),
        ("Outdoor Furniture", "Non-restaurant", 58),
        ("Outdoor Furniture", "Restaurant", 50),
        ("Outdoor Furniture", "Restaurant", 3),
    ]


def test_campaign_impact(t):
    assert rows(reports.campaign_impact(t)) == [
        (2, "Patio Sofa", 50, 0, 50),
        (3, "Bench", 50, 0, 50),
        (1, "Sofa", 30, 4, 26),
    ]


def test_campaign_impact_ranks_a_missing_difference_lowest(spark):
    day, quiet = d("2021-02-02"), d("2021-02-10")
    # Product 1 has no quantity at all, product 2 none on the campaign day, product 3 both.
    sale = [(1, 1, day, None), (1, 2, day, None), (1, 2, quiet, 4), (1, 3, day, 5), (1, 3, quiet, 1)]
    t = fixture_tables(spark).replace(
        sale=spark.createDataFrame(sale, schemas.SALE),
        have_discount=spark.createDataFrame([(p, x, m("1.00")) for p in (1, 2, 3) for x in (day, quiet)], schemas.HAVE_DISCOUNT),
        have_camp=spark.createDataFrame([("Any", day)], schemas.HAVE_CAMP),
    )
    assert [(r[0], *r[2:]) for r in rows(reports.campaign_impact(t))] == [(3, 5, 1, 4), (2, 0, 4, -4), (1, 0, None, None)]
    assert [r[0] for r in rows(reports.campaign_impact(t, k=1))] == [3, 1]


def test_campaign_impact_ignores_repeated_campaign_dates(spark):
    from tests.fixture import HAVE_CAMP

    t = fixture_tables(spark, have_camp=HAVE_CAMP + HAVE_CAMP)
    assert rows(reports.campaign_impact(t)) == rows(reports.campaign_impact(fixture_tables(spark)))


def test_lookups(t):
    assert sorted(r.state for r in lookups.list_states(t).collect()) == ["IL", "MO", "NV", "TX"]
    assert rows(lookups.holiday_on(t, d("2021-02-02"))) == [(d("2021-02-02"), "Groundhog Day")]
    assert rows(lookups.holiday_on(t, d("2021-02-03"))) == []
    assert rows(lookups.city_population(t, "Springfield", "MO")) == [(3700000,)]
    assert rows(lookups.city_population(t, "springfield", "MO")) == []
    assert len(rows(lookups.list_city_populations(t))) == 5
    assert len(rows(lookups.list_holidays(t))) == 1


def test_validate_and_add_holidays(t):
    checked = {r.seq: r.reason for r in maintenance.validate_holidays(t.change_requests).collect()}
    assert checked == {1: None, 2: None, 3: None, 4: "invalid_date", 5: "missing_field", 6: "name_too_long", 7: None}
    table, rejected = maintenance.add_holidays(t.holiday, t.change_requests)
    assert sorted(rows(table)) == [
        (d("2021-02-02"), "Groundhog Day"),
        (d("2021-03-05"), "Founders Day"),
        (dt.date(2021, 6, 15), NAME_50),
    ]
    assert dict(rows(rejected)) == {
        2: "duplicate_date",
        3: "duplicate_date",
        4: "invalid_date",
        5: "missing_field",
        6: "name_too_long",
    }


def test_add_holidays_twice_changes_nothing(spark, t):
    once, _ = maintenance.add_holidays(t.holiday, t.change_requests)
    twice, rejected = maintenance.add_holidays(once, t.change_requests)
    assert sorted(rows(once)) == sorted(rows(twice))
    assert {seq for seq, reason in rows(rejected) if reason == "duplicate_date"} == {1, 2, 3, 7}


def test_validate_and_update_populations(spark, t):
    checked = {r.seq: (r.new_population, r.reason) for r in maintenance.validate_population_changes(t.change_requests, t.city).collect()}
    assert checked == {
        11: (0, None),
        12: (4000000, None),
        13: (None, "not_an_integer"),
        14: (None, "too_many_digits"),
        15: (None, "unknown_city"),
        16: (None, "missing_field"),
    }
    table, rejected = maintenance.update_populations(t.city, t.change_requests)
    assert sorted(rows(table)) == sorted(
        [
            ("Springfield", "IL", 4000000),
            ("Springfield", "MO", 3700000),
            ("Austin", "TX", 6700000),
            ("Dallas", "TX", 9000000),
            ("Reno", "NV", 250000),
        ]
    )
    assert len(rows(rejected)) == 4
    again, _ = maintenance.update_populations(table, t.change_requests)
    assert sorted(rows(again)) == sorted(rows(table))
    # Springfield, IL leaves the small band, so 2020 and 2021 lack small-city sales.
    assert rows(reports.revenue_by_city_size(t.replace(city=table), 2019, 2021)) == []


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2021-6-5", dt.date(2021, 6, 5)),
        ("2020-02-29", dt.date(2020, 2, 29)),
        ("2021-02-29", None),
        ("0000-01-01", None),
        (" 2021-01-01", None),
        ("2021-01-01\n", None),
        ("21-01-01", None),
        ("2021-13-01", None),
        ("2021-001-01", None),
        ("２０２１-01-01", None),
    ],
)
def test_form_date_parsing(spark, text, expected):
    from pyspark.sql import functions as F

    from shopfloor.functions.checks import parse_form_date

    got = spark.createDataFrame([(text,)], "t string").select(parse_form_date(F.col("t")).alias("d")).first()["d"]
    assert got == expected


@pytest.mark.parametrize(
    "text,ok",
    [("0", True), ("007", True), ("12\n", False), (" 12", False), ("1,000", False), ("1e5", False), ("-5", False), ("１２", False), ("", False)],
)
def test_digit_check(spark, text, ok):
    from pyspark.sql import functions as F

    from shopfloor.functions.checks import is_digits

    assert spark.createDataFrame([(text,)], "t string").select(is_digits(F.col("t")).alias("ok")).first()["ok"] is ok


def test_discount_calendar_coverage_on_hand_rows(spark):
    """Odd discount rows: a repeated key with a zero and a positive price, a day missing from the
    calendar, a discount of an unknown product and a sale without a day. All rows are made up."""
    from shopfloor.plans import quality
    from tests.fixture import HAVE_DISCOUNT, SALE, m

    have_discount = HAVE_DISCOUNT + [
        (3, d("2021-02-02"), m("80.00")),
        (2, d("2021-03-05"), m("300.00")),
        (2, d("2021-03-06"), m("300.00")),
        (99, d("2021-02-02"), m("1.00")),
    ]
    sale = SALE + [(1, 2, None, 1), (2, 2, d("2021-03-06"), 1)]
    t = fixture_tables(spark, have_discount=have_discount, sale=sale)
    rows = {(r.pid, r.month): tuple(r)[2:] for r in quality.discount_calendar_coverage(t).collect()}
    # (discount_days, chargeable_discount_days, sale_days, sale_days_with_discount, sale_days_charged_discount)
    assert rows[(3, d("2021-02-01"))] == (1, 1, 1, 1, 1)
    assert rows[(2, d("2021-03-01"))] == (2, 1, 2, 2, 1)
    assert rows[(1, d("2020-07-01"))] == (1, 1, 1, 1, 1)
    assert rows[(5, d("2020-06-01"))] == (0, 0, 1, 0, 0)
    assert not any(pid == 99 for pid, _ in rows)
    assert all(month is not None for _, month in rows)


def test_returns_by_store_month_on_hand_rows(spark):
    """A return of a discounted product is valued at the discount price, a zero quantity is no
    return, and a month with returns only has no share. All rows are made up."""
    from shopfloor.plans import revenue
    from tests.fixture import SALE

    sale = SALE + [(1, 1, d("2021-02-02"), -2), (1, 1, d("2021-02-02"), 0), (5, 5, d("2021-06-15"), -1), (5, 5, None, -4)]
    t = fixture_tables(spark, sale=sale)
    rows = {(r.store_number, r.month): tuple(r)[2:] for r in revenue.returns_by_store_month(t).collect()}
    # (return_rows, returned_units, returned_value, sold_units, return_share)
    assert rows == {
        (1, "2021-02"): (1, 2, Decimal("1000.00"), 30, pytest.approx(2 / 30)),
        (5, "2021-06"): (1, 1, Decimal("20.00"), 0, None),
    }


def test_store_assortment_on_hand_rows(spark):
    """A product in two categories counts once, an unknown product counts without a category, a
    repeated sale counts once and a sale without a product is no product. All rows are made up."""
    from shopfloor.plans import revenue

    sale = [
        (1, 2, d("2021-02-02"), 1),
        (1, 2, d("2021-02-02"), 1),
        (1, 3, d("2021-03-05"), 1),
        (1, 77, d("2021-03-05"), 1),
        (1, None, d("2021-03-05"), 1),
        (2, None, d("2021-03-05"), 1),
    ]
    t = fixture_tables(spark, sale=sale)
    rows = sorted(tuple(r) for r in revenue.store_assortment(t).collect())
    assert rows == [(1, 2021, 3, 2), (2, 2021, 0, 0)]


def test_year_over_year_growth_skips_a_gap_year(spark):
    """Sales in 2019, 2021 and 2022 only: 2021 has no previous year, 2022 compares with 2021.
    All rows are made up."""
    from shopfloor.plans import revenue

    sale = [(1, 5, d("2019-02-02"), 1), (1, 5, d("2021-02-02"), 2), (1, 5, d("2022-02-02"), 3)]
    t = fixture_tables(spark, sale=sale, have_discount=[])
    rows = sorted(tuple(r) for r in revenue.store_year_over_year_growth(t).collect())
    assert rows == [
        (1, 2019, Decimal("20.00"), None, None),
        (1, 2021, Decimal("40.00"), None, None),
        (1, 2022, Decimal("60.00"), Decimal("40.00"), pytest.approx(0.5)),
    ]


def test_sale_volume_gaps_on_hand_rows(spark):
    """Week 2 sells 10 rows in 2019 and 2020 but 2 in 2021; the partial first and last weeks and a
    row without a day are not judged. All rows are made up."""
    from shopfloor.plans import quality

    sale = (
        [(1, 5, d("2019-01-03"), 1)]
        + [(1, 5, d("2019-01-08"), 1)] * 10
        + [(1, 5, d("2020-01-07"), 1)] * 10
        + [(1, 5, d("2021-01-12"), 1)] * 2
        + [(1, 5, d("2021-01-20"), 1), (1, 5, None, 1)]
    )
    t = fixture_tables(spark, sale=sale)
    rows = [tuple(r) for r in quality.sale_volume_gaps(t).collect()]
    assert rows == [(d("2021-01-11"), 2, 2, 2, 10.0, 0.2)]


def test_bulk_order_share_threshold_on_hand_rows(spark):
    """Exactly 10 units is a bulk order, 9 is not, and a return is not; product 2 counts in both of
    its categories. All rows are made up."""
    from shopfloor.plans import revenue

    sale = [(1, 2, d("2021-03-05"), 10), (1, 2, d("2021-03-05"), 9), (1, 2, d("2021-03-05"), -12), (1, 2, d("2021-03-05"), None)]
    t = fixture_tables(spark, sale=sale, have_discount=[])
    rows = {r.category_name: tuple(r)[1:8] for r in revenue.bulk_order_share_by_category(t).collect()}
    # (year, rows, bulk_rows, units, bulk_units, revenue, bulk_revenue) at 400.00 a unit
    expected = (2021, 3, 1, 7, 10, Decimal("2800.00"), Decimal("4000.00"))
    assert rows == {"Couches and Sofas": expected, "Outdoor Furniture": expected}


def test_thresholds_outside_their_range_are_refused(t):
    from shopfloor.plans import quality, revenue

    with pytest.raises(ValueError):
        quality.sale_volume_gaps(t, threshold=0)
    with pytest.raises(ValueError):
        quality.sale_volume_gaps(t, threshold=1.5)
    with pytest.raises(ValueError):
        revenue.bulk_order_share_by_category(t, threshold=0)
