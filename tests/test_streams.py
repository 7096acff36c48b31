"""Streaming jobs fed file by file, stopped and restarted, end with the batch result."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from slotwise.operators import tracking
from slotwise.plans import activity, scheduling
from slotwise.sources.tables import SCHEMAS, TABLE_NAMES, read_table
from slotwise.streaming import common, login_codes, quotas, request_queue, tracking_status

from conftest import spark_rows


def rows(df):
    return collections.Counter(spark_rows(df))


def copy_tables(spark, src, dst, skip):
    for name in TABLE_NAMES:
        if name not in skip:
            read_table(spark, src, name).write.mode("overwrite").parquet(os.path.join(dst, f"{name}.parquet"))


def write_in_parts(spark, df, folder, order_col, parts, first, last):
    """Append parts first..last-1 of `df` (sorted by order_col) as separate files, oldest first."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col, *df.columns)))
    for p in range(first, last):
        ranked.filter(F.col("__part") == p + 1).drop("__part").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)


@pytest.fixture()
def stream_base(spark, tmp_path, sf_small):
    return str(tmp_path / "data"), sf_small


def run_twice(spark, base, src, table, order_col, job, last=None, **kw):
    df = read_table(spark, src, table)
    folder = os.path.join(base, f"{table}.parquet")
    write_in_parts(spark, df, folder, order_col, 4, 0, 2)
    early = job(spark, base, max_files_per_trigger=1, **kw)
    seen = rows(early)
    write_in_parts(spark, df, folder, order_col, 4, 2, 4)
    return seen, job(spark, base, max_files_per_trigger=1, **kw, **(last or {}))


def test_live_status_restart(spark, stream_base, tmp_path):
    base, src = stream_base
    copy_tables(spark, src, base, {"tracking_events"})
    state = str(tmp_path / "state")
    seen, out = run_twice(spark, base, src, "tracking_events", "event_id", tracking_status.live_delivery_status,
                    state_dir=state)
    want = tracking.status_report(tracking.pair_status(read_table(spark, src, "tracking_events")))
    assert rows(out) == rows(want)


def test_quota_stream_restart(spark, stream_base, tmp_path):
    base, src = stream_base
    copy_tables(spark, src, base, {"request_log"})
    seen, out = run_twice(spark, base, src, "request_log", "event_id", quotas.quota_breaches_stream,
                          {"log_closed": True}, state_dir=str(tmp_path / "state"))
    assert not seen - rows(out)
    assert rows(out) == rows(activity.quota_breaches(spark, src))


def test_login_code_stream_restart(spark, stream_base, tmp_path):
    base, src = stream_base
    copy_tables(spark, src, base, {"code_events"})
    seen, out = run_twice(spark, base, src, "code_events", "event_id", login_codes.login_code_audit_stream,
                          {"log_closed": True}, state_dir=str(tmp_path / "state"))
    assert not seen - rows(out)
    assert rows(out) == rows(activity.login_code_audit(spark, src))


def test_request_queue_restart(spark, stream_base, tmp_path):
    base, src = stream_base
    copy_tables(spark, src, base, {"schedule_requests"})
    seen, out = run_twice(spark, base, src, "schedule_requests", "submitted_at", request_queue.queued_request_ingest,
                    state_dir=str(tmp_path / "state"))
    want = scheduling.schedule_create_requests(spark, src, out_dir=str(tmp_path / "batch"))
    assert rows(out) == rows(want)
    folder = tmp_path / "state" / "bookings"
    booked = spark.read.parquet(*[str(folder / d) for d in sorted(os.listdir(folder)) if d.startswith("v=")
                                  and "staging" not in d])
    assert booked.count() == want.filter(F.col("reason") == "accepted").count()
    assert booked.groupBy("order_id").count().filter("count > 1").count() == 0


def test_parts_merge_step_by_step(spark, tmp_path):
    """Each part may take in earlier ones, but leaves their files alone; together the current ones hold every row once."""
    folder, files, written = str(tmp_path), {}, 0
    for batch in range(18):
        new = spark.range(batch * 10, batch * 10 + 10, numPartitions=1)
        written += spark.read.parquet(common.add_part(new, folder, batch, type(new).union)).count()
        now = {p: p.stat().st_mtime_ns for p in tmp_path.glob("v=*/part-*")}
        assert files.items() <= now.items()
        files = now
        parts = common.current_parts(spark, folder)
        assert len(parts) <= 8 and sorted(r.id for r in spark.read.parquet(*parts).collect()) == list(range(batch * 10 + 10))
        assert common.current_parts(spark, folder, batch + 1) == parts
    assert written == 180 + 2 * 70


def test_codes_of_a_log_read_in_many_parts(spark, tmp_path):
    """Made-up events up to an hour late, each file a micro-batch; a rep's code must outlast the micro-batch that issued it."""
    rng = random.Random(5)
    start, events = dt.datetime(2026, 1, 1), []
    for i in range(240):
        late = rng.choice([0, 0, 0, rng.randint(0, 3599)])
        ts = start + dt.timedelta(seconds=i * 90 - late)
        events.append((i, ts, rng.randint(1, 2), rng.choice(["issue", "attempt", "attempt"]), rng.choice("ab")))
    base, log = str(tmp_path / "data"), str(tmp_path / "data" / "code_events.parquet")
    for i in range(0, 240, 40):
        spark.createDataFrame(events[i:i + 40], SCHEMAS["code_events"]).coalesce(1).write.mode("append").parquet(log)
        out = login_codes.login_code_audit_stream(spark, base, state_dir=str(tmp_path / "state"), log_closed=i == 200)
    assert rows(out) == rows(activity.login_code_audit(spark, base))
