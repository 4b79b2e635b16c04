"""A small hand-made retail data set whose report results are worked out by hand.

All rows are made up for the tests. Edge cases it pins: a store with both
food flags, a time limit of 90, band edges of exactly 3,700,000 and
9,000,000, two cities of the same name in different states, a discount price
of 0, an empty category, a product in two categories, overlapping campaigns,
a campaign with no dates, and a latest calendar day later than the last sale.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopfloor import schemas
from shopfloor.sources.tables import RetailTables


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def m(text: str) -> Decimal:
    return Decimal(text)


CITY = [
    ("Springfield", "IL", 3699999),
    ("Springfield", "MO", 3700000),
    ("Austin", "TX", 6700000),
    ("Dallas", "TX", 9000000),
    ("Reno", "NV", 250000),
]
STORE = [
    (1, "1 Elm St", "Springfield", "IL", False, False, 0),
    (2, "2 Oak St", "Springfield", "MO", True, False, 30),
    (3, "3 Ash St", "Austin", "TX", False, True, 45),
    (4, "4 Fir St", "Dallas", "TX", True, True, 60),
    (5, "5 Yew St", "Dallas", "TX", False, False, 90),
]
PRODUCT = [
    (1, "Sofa", m("1000.00")),
    (2, "Patio Sofa", m("400.00")),
    (3, "Bench", m("100.00")),
    (4, "Loveseat", m("700.00")),
    (5, "Lamp", m("20.00")),
]
CATEGORY = [("Couches and Sofas",), ("Outdoor Furniture",), ("Empty",)]
ASSIGN_TO = [
    (1, "Couches and Sofas"),
    (2, "Couches and Sofas"),
    (2, "Outdoor Furniture"),
    (3, "Outdoor Furniture"),
    (4, "Couches and Sofas"),
]
SALE_DATE = [
    (d(x),)
    for x in ["2019-02-02", "2020-06-30", "2020-07-01", "2021-02-02", "2021-02-10", "2021-03-05", "2021-06-15"]
]
SALE = [
    (1, 3, d("2019-02-02"), 7),
    (1, 5, d("2020-06-30"), 1),
    (2, 5, d("2020-06-30"), 1),
    (3, 5, d("2020-06-30"), 1),
    (4, 5, d("2020-06-30"), 1),
    (1, 1, d("2020-07-01"), 4),
    (2, 5, d("2020-07-01"), 1),
    (3, 5, d("2020-07-01"), 2),
    (4, 3, d("2020-07-01"), 3),
    (1, 1, d("2021-02-02"), 30),
    (2, 2, d("2021-02-02"), 50),
    (3, 3, d("2021-02-02"), 50),
    (4, 1, d("2021-02-10"), 2),
    (5, 5, d("2021-02-10"), 3),
    (1, 2, d("2021-03-05"), 1),
]
HAVE_DISCOUNT = [
    (1, d("2020-07-01"), m("900.00")),
    (1, d("2021-02-02"), m("500.00")),
    (2, d("2021-02-02"), m("200.00")),
    (3, d("2021-02-02"), m("0.00")),
    (4, d("2021-02-02"), m("600.00")),
]
AD_CAMP = [("Winter",), ("Groundhog",), ("Unused",)]
HAVE_CAMP = [("Winter", d("2021-02-02")), ("Groundhog", d("2021-02-02")), ("Winter", d("2021-02-10"))]
HOLIDAY = [(d("2021-02-02"), "Groundhog Day")]

NAME_51 = "N" * 51
NAME_50 = "M" * 50
CHANGE_REQUESTS = [
    (1, "holiday", "2021-03-05", "Founders Day", None, None, None),
    (2, "holiday", "2021-03-05", "Second Name", None, None, None),
    (3, "holiday", "2021-02-02", "Other", None, None, None),
    (4, "holiday", "2021-02-30", "Bad Day", None, None, None),
    (5, "holiday", "2021-02-10", "", None, None, None),
    (6, "holiday", "not-a-date", NAME_51, None, None, None),
    (7, "holiday", "2021-6-15", NAME_50, None, None, None),
    (11, "population", None, None, "Springfield", "IL", "0"),
    (12, "population", None, None, "Springfield", "IL", "4000000"),
    (13, "population", None, None, "Springfield", "IL", "-5"),
    (14, "population", None, None, "Dallas", "TX", "1000000000"),
    (15, "population", None, None, "Dallas", "NV", "1000000000"),
    (16, "population", None, None, "", "TX", "10"),
]

ROWS = {
    "city": CITY,
    "store": STORE,
    "product": PRODUCT,
    "category": CATEGORY,
    "assign_to": ASSIGN_TO,
    "sale_date": SALE_DATE,
    "sale": SALE,
    "have_discount": HAVE_DISCOUNT,
    "ad_camp": AD_CAMP,
    "have_camp": HAVE_CAMP,
    "holiday": HOLIDAY,
    "change_requests": CHANGE_REQUESTS,
}


def fixture_tables(spark, **overrides) -> RetailTables:
    """The hand-made tables as a bundle; ``overrides`` replace rows of named tables."""
    rows = {**ROWS, **overrides}
    frames = {name: spark.createDataFrame(rows[name], schemas.ALL_TABLES[name]) for name in rows}
    return RetailTables(spark, None, **frames)
