"""Whole-result properties that must hold on any input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from slotwise.plans import dashboard, reports, scheduling, tracking


@pytest.fixture(params=["sf0.001", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_status_classes_cover_every_pair(spark, base):
    pairs = dashboard.orders_with_schedule(spark, base)
    since = pairs.filter(F.col("ordered_at") >= F.lit("2026-01-01").cast("timestamp_ntz")).count()
    counts = dashboard.order_status_counts(spark, base).agg(F.sum("n")).first()[0]
    assert counts == since
    share = dashboard.order_status_share(spark, base).agg(F.sum("percent")).first()[0]
    assert share == pytest.approx(100.0)


def test_tracking_shares_sum_to_hundred(spark, base):
    assert dashboard.tracking_status_share(spark, base).agg(F.sum("percent")).first()[0] == pytest.approx(100.0)


def test_pages_partition_the_listing(spark, base):
    listing = {r.order_id for r in reports.pending_orders(spark, base).collect()}
    seen, page = [], 1
    while True:
        rows = reports.pending_orders_page(spark, base, page=page, size=100).collect()
        if not rows:
            break
        seen += [r.order_id for r in rows]
        assert all(r.total_rows == len(listing) for r in rows)
        page += 1
    assert len(seen) == len(set(seen)) and set(seen) == listing


def test_every_create_item_gets_one_verdict(spark, base, tmp_path):
    items = scheduling.request_order_ids(spark, base)
    creates = (spark.read.parquet(os.path.join(base, "schedule_requests.parquet"))
               .filter(F.col("kind").isin("create", "bulk_create")).select("request_id").distinct())
    want = items.join(creates, "request_id").count()
    got = scheduling.schedule_create_requests(spark, base, out_dir=str(tmp_path / "o"))
    assert got.count() == want
    assert got.groupBy("request_id", "position").count().filter("count > 1").count() == 0
    booked = got.filter(F.col("reason") == "accepted").groupBy("order_id").count()
    assert booked.filter("count > 1").count() == 0


def test_delivered_status_matches_delivered_time(spark, base):
    status = tracking.pair_delivery_status(spark, base)
    delivered = tracking.delivered_at(spark, base)
    assert status.filter(F.col("delivery_status") == "ENTREGUE").count() >= delivered.count()
    assert status.filter(F.col("delivered_at").isNotNull()).count() == delivered.count()


def test_filtered_report_equals_filtered_full_report(spark, base):
    import collections
    import datetime as dt

    from conftest import spark_rows

    lo, hi = dt.date(2026, 2, 1), dt.date(2026, 4, 30)
    part = reports.confirmed_deliveries(spark, base, date_from=lo, date_to=hi)
    full = reports.confirmed_deliveries(spark, base).filter(
        (F.col("delivery_at") >= F.lit(dt.datetime(2026, 2, 1))) & (F.col("delivery_at") <= F.lit(dt.datetime(2026, 4, 30))))
    assert collections.Counter(spark_rows(part)) == collections.Counter(spark_rows(full))
    assert part.count() > 0


def test_status_upsert_is_independent_of_split_and_idempotent(spark, base, tmp_path):
    import collections

    from conftest import spark_rows
    from slotwise.sources.tables import read_table
    from slotwise.streaming import tracking_status

    ids = read_table(spark, base, "tracking_events").agg(F.min("event_id"), F.max("event_id")).first()
    results = [collections.Counter(spark_rows(tracking_status.delivery_status_upsert(
        spark, base, split_event_id=split, out_dir=str(tmp_path / f"s{i}"))))
        for i, split in enumerate((ids[0] - 1, ids[0] + (ids[1] - ids[0]) // 3, ids[1]))]
    assert results[0] == results[1] == results[2]
    events = read_table(spark, base, "tracking_events")
    stored = spark.read.parquet(str(tmp_path / "s1" / "v=000000000001"))
    late = events.filter(F.col("event_id") > ids[0] + (ids[1] - ids[0]) // 3)
    again = tracking_status.upsert_status(stored, late)
    assert collections.Counter(spark_rows(again)) == collections.Counter(spark_rows(stored))
