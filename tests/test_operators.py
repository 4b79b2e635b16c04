"""Shared operators against brute-force versions on rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopfloor.operators.aggregates import pivot_complete, rank_leaders, rank_within_groups, top_and_bottom
from shopfloor.operators.pricing import price_sales_positive


def skewed_rows(n: int = 3000, seed: int = 5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c", None])
        value = None if rng.random() < 0.05 else rng.choice([rng.randint(0, 40), 7, 7, 7])
        rows.append((i, group, value))
    return rows


def test_rank_within_groups_equals_window_rank(spark):
    df = spark.createDataFrame(skewed_rows(), "id long, g string, v long")
    window = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    expected = {
        r.id: (r.rank, r.size)
        for r in df.select("id", F.rank().over(window).alias("rank"), F.count(F.lit(1)).over(Window.partitionBy("g")).alias("size")).collect()
    }
    for buckets in (1, 4, 64):
        got = {r.id: (r.rank, r.size) for r in rank_within_groups(df, ["g"], "v", "rank", "size", buckets=buckets).collect()}
        assert got == expected


def test_pivot_complete_keeps_only_complete_rows_and_null_sums(spark):
    rows = [
        ("x", 1, 10),
        ("x", 2, None),
        ("y", 1, 5),
        ("y", 1, 6),
        ("z", 2, 1),
        ("z", 1, None),
        ("z", 2, 3),
    ]
    df = spark.createDataFrame(rows, "k string, c int, m long")
    got = sorted(tuple(r) for r in pivot_complete(df, "k", "c", [1, 2], "m").collect())
    assert got == [("x", 10, None), ("z", None, 4)]


def test_rank_leaders_keeps_ties_and_all_null_groups(spark):
    rows = [("a", "s1", 5), ("a", "s2", 5), ("a", "s3", 1), ("b", "s1", None), ("b", "s2", None), ("c", "s1", None), ("c", "s2", 2)]
    df = spark.createDataFrame(rows, "g string, s string, v long")
    got = sorted(tuple(r) for r in rank_leaders(df, "g", "v").collect())
    assert got == [("a", "s1", 5), ("a", "s2", 5), ("b", "s1", None), ("b", "s2", None), ("c", "s2", 2)]


def test_top_and_bottom_breaks_ties_by_key_and_overlaps(spark):
    rows = [(i, v) for i, v in enumerate([5, 5, 5, 1, 1, None, 3])]
    df = spark.createDataFrame(rows, "k long, v long")
    got = sorted((tuple(r) for r in top_and_bottom(df, "v", "k", 2).collect()), key=lambda r: r[0])
    # A null is smaller than any number.
    assert got == [(0, 5), (1, 5), (3, 1), (5, None)]
    everything = sorted(tuple(r) for r in top_and_bottom(df, "v", "k", 10).collect())
    assert everything == sorted(rows)


def test_pricing_by_product_gives_the_same_rows(spark):
    days = [dt.date(2021, 3, 1), dt.date(2021, 3, 2), dt.date(2021, 3, 3)]
    sale = spark.createDataFrame(
        [(1, pid, day, q) for pid in (1, 2, 3, None) for day in (*days, None) for q in (1, 1, None)],
        "store_number long, pid long, time_stamp date, quantity int",
    )
    product = spark.range(1, 3).selectExpr("id as pid", "cast(10 * id as decimal(10,2)) as retail_price", "array('a', 'b') as names")
    # Repeated rows, one without a price, one of 0, one without a day, one on a day outside the calendar.
    rows = [(1, days[0], "4"), (1, days[0], "4"), (1, days[0], None), (1, days[1], "0"), (2, None, "3"), (2, days[2], "5"), (None, days[0], "1")]
    discounts = spark.createDataFrame(rows, "pid long, time_stamp date, price string").selectExpr(
        "pid", "time_stamp", "cast(price as decimal(10,2)) as dis_price"
    )
    calendar = spark.createDataFrame([(day,) for day in days[:2]], "time_stamp date")
    expected = sorted(map(str, price_sales_positive(sale, product, discounts, calendar).collect()))
    assert len(expected) == 2 * 4 * 3 + 2 * 3
    assert sorted(map(str, price_sales_positive(sale, product, discounts, calendar, by_product=True).collect())) == expected
    for by_product in (False, True):
        kept = price_sales_positive(sale, product, discounts, calendar, by_product, keep=["names"])
        assert sorted(map(str, kept.drop("names").collect())) == expected
        assert {tuple(r.names) for r in kept.select("names").collect()} == {("a", "b")}
