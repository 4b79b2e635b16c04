"""Streaming jobs end where the batch jobs end, across restarts and late files."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopfloor.plans import maintenance, reports, revenue
from shopfloor.sources import ingest
from shopfloor.streaming import change_requests as change_stream
from shopfloor.streaming import sales as streams
from tests.fixture import fixture_tables


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="shopfloor-stream-")


def arrive(df, landing: str, parts: int) -> None:
    """Write rows as ``parts`` waves of files; the last wave holds the earliest days (late rows)."""
    day = F.dayofmonth("time_stamp")
    for i in range(parts):
        df.where(F.pmod(day, F.lit(parts)) == parts - 1 - i).write.parquet(f"{landing}/wave_{i}")


@pytest.fixture()
def settings_at_start(spark, monkeypatch):
    """Gives a function of a setting's name; it returns a list that gets the setting's value whenever a stream starts."""

    def watch(name: str) -> list:
        values, start = [], DataStreamWriter.start

        def watched(self, *args, **options):
            values.append(spark.conf.get(name))
            return start(self, *args, **options)

        monkeypatch.setattr(DataStreamWriter, "start", watched)
        return values

    return watch


def test_loading_keeps_a_file_open_for_each_month(spark, scratch, settings_at_start):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before, during = spark.conf.get(name), settings_at_start(name)
    sale = fixture_tables(spark).sale
    arrive(sale, f"{scratch}/in", 2)
    ingest.load_new_sale_files(spark, f"{scratch}/in/*", f"{scratch}/table", f"{scratch}/ckpt")
    assert during == [str(ingest.OPEN_MONTHS)]
    assert spark.conf.get(name) == before
    assert sorted(ingest.read_sales_table(spark, f"{scratch}/table").collect()) == sorted(sale.collect())


def test_store_revenue_stream_equals_batch(spark, scratch):
    t = fixture_tables(spark)
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    arrive(t.sale, landing, 3)
    streams.run_store_revenue_stream(t, streams.sale_stream(spark, f"{landing}/*", 1), out, ckpt)
    # A restart with nothing new changes nothing.
    streams.run_store_revenue_stream(t, streams.sale_stream(spark, f"{landing}/*", 1), out, ckpt)
    got = sorted(tuple(r) for r in streams.read_store_revenue(spark, out).collect())
    expected = sorted(
        (r.store_number, r.sales_year, r.revenue) for r in revenue.store_yearly_revenue(t).collect()
    )
    assert got == expected


def test_store_revenue_stream_deals_sales_once(spark, scratch, settings_at_start):
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before, during = spark.conf.get(name), settings_at_start(name)
    t = fixture_tables(spark)
    arrive(t.sale, f"{scratch}/in", 1)
    streams.run_store_revenue_stream(t, streams.sale_stream(spark, f"{scratch}/in/*"), f"{scratch}/out", f"{scratch}/ckpt")
    assert during == ["false"]
    assert spark.conf.get(name) == before


def test_campaign_units_look_up_only_discounted_sales(spark):
    t = fixture_tables(spark)
    plan = streams.campaign_units_updates(t, t.sale)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    # The plan lists later joins first; the one by product and day comes before the one by product alone.
    by_day = next(i for i, line in enumerate(joins) if "pid#" in line and "time_stamp#" in line)
    by_product = next(i for i, line in enumerate(joins) if "pid#" in line and "time_stamp#" not in line)
    assert by_product < by_day


def test_category_units_and_campaign_streams_equal_batch(spark, scratch):
    t = fixture_tables(spark)
    landing = f"{scratch}/in"
    arrive(t.sale, landing, 2)
    streams.run_category_day_units_stream(t, streams.sale_stream(spark, f"{landing}/*", 1), f"{scratch}/a", f"{scratch}/ca")
    got = sorted(tuple(r) for r in streams.read_category_day_units(spark, f"{scratch}/a").collect())
    from shopfloor.operators.joins import membership

    expected = sorted(
        tuple(r)
        for r in t.sale.join(membership(t), "pid").groupBy("category_name", "time_stamp").agg(F.sum("quantity").cast("bigint")).collect()
    )
    assert got == expected
    streams.run_campaign_units_stream(t, streams.sale_stream(spark, f"{landing}/*", 1), f"{scratch}/b", f"{scratch}/cb")
    got = sorted(tuple(r) for r in streams.read_campaign_units(spark, f"{scratch}/b").collect())
    assert got == sorted(tuple(r) for r in reports.campaign_units_per_product(t).collect())


def test_quarantine_stream_routes_every_row_once(spark, scratch):
    from tests.fixture import SALE

    # Made-up bad rows: an unknown store, an unknown product and a null quantity.
    bad = [(99, 1, SALE[0][2], 1), (1, 99, SALE[0][2], 1), (1, 1, SALE[0][2], None)]
    t = fixture_tables(spark, sale=SALE + bad)
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    arrive(t.sale, landing, 2)
    streams.run_sale_quarantine_stream(t, streams.sale_stream(spark, f"{landing}/*", 1), out, ckpt)
    streams.run_sale_quarantine_stream(t, streams.sale_stream(spark, f"{landing}/*", 1), out, ckpt)
    quarantined = sorted(tuple(r) for r in streams.read_routed(spark, out).collect())
    assert quarantined == sorted(
        [(99, 1, SALE[0][2], 1, "unknown_store"), (1, 99, SALE[0][2], 1, "unknown_product"), (1, 1, SALE[0][2], None, "null_field")]
    )
    assert sorted(tuple(r) for r in streams.read_routed(spark, out, quarantined=False).collect()) == sorted(SALE)


def test_quarantine_stream_writes_each_batch_once(spark, scratch):
    from shopfloor.streaming.batches import committed_batches
    from tests.fixture import SALE

    # A made-up sale of an unknown store.
    t = fixture_tables(spark, sale=[*SALE, (99, 1, SALE[0][2], 1)])
    arrive(t.sale, f"{scratch}/in", 1)
    streams.run_sale_quarantine_stream(t, streams.sale_stream(spark, f"{scratch}/in/*"), f"{scratch}/out", f"{scratch}/ckpt")
    ((_, written),) = committed_batches(spark, f"{scratch}/out")
    assert spark.read.parquet(written).count() == len(SALE) + 1


def test_change_request_stream_matches_batch_even_when_low_seqs_arrive_late(spark, scratch):
    t = fixture_tables(spark)
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    requests = t.change_requests
    requests.where(F.col("seq") % 2 == 0).write.parquet(f"{landing}/wave_0")
    change_stream.run_change_request_stream(spark, change_stream.change_request_stream(spark, f"{landing}/*", 1), t.holiday, t.city, out, ckpt)
    requests.where(F.col("seq") % 2 == 1).write.parquet(f"{landing}/wave_1")
    change_stream.run_change_request_stream(spark, change_stream.change_request_stream(spark, f"{landing}/*", 1), t.holiday, t.city, out, ckpt)
    batch_holiday, batch_rejected = maintenance.add_holidays(t.holiday, t.change_requests)
    batch_city, _ = maintenance.update_populations(t.city, t.change_requests)
    assert sorted(change_stream.current_holiday(spark, t.holiday, out).collect()) == sorted(batch_holiday.collect())
    assert sorted(change_stream.current_city(spark, t.city, out).collect()) == sorted(batch_city.collect())
    rejected = sorted(tuple(r) for r in change_stream.rejected_requests(spark, out).collect())
    expected = sorted(tuple(r) for r in batch_rejected.collect()) + [(13, "not_an_integer"), (14, "too_many_digits"), (15, "unknown_city"), (16, "missing_field")]
    assert rejected == sorted(expected)
