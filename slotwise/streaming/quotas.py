"""Quota breaches detected continuously from the request log with event-time windows.

Each quota window length gets its own streaming aggregation over clock-aligned tumbling windows,
with a watermark of (newest event time - allowed lateness): rows logged up to that much later than
newer rows still count, and a window is emitted once, with its final count, when the watermark
passes its end (append mode). The aggregations are unioned into one query whose micro-batches are
written to folders named by batch id, so a retried batch replaces its own output.

Windows that may still grow are not reported. Only when the caller says that the log is closed are the
last ones read from the query's state store and reported too.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.times import wall_clock
from slotwise.operators import activity
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import new_run_dir
from slotwise.sources.sinks import publish, write_batch_output
from slotwise.streaming.common import all_versions, run_available, stream_source, version_name

GROUP = ["ip", "route", "limit_per_window", "window_minutes"]
_EPOCH = dt.datetime(1970, 1, 1)


def event_time(ts: Column) -> Column:
    """A zoneless time as an instant whose UTC reading is the same wall clock.

    Streaming windows and watermarks need instants, and windows align to the epoch in UTC, so
    this keeps day windows starting at local midnight whatever the session time zone is.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", wall_clock(_EPOCH), ts))


def window_lengths(policy: Policy) -> list[int]:
    return sorted({m for _, _, m in policy.route_quotas} | {m for _, m in policy.default_quotas})


def windowed_counts(tagged: DataFrame, minutes: int) -> DataFrame:
    """Counts per (ip, route, quota, window) for one window length, from the watermarked stream."""
    rows = tagged.filter(F.col("window_minutes") == F.lit(minutes))
    return (rows.groupBy(*GROUP, F.window("event_time", f"{minutes} minutes").alias("w"), "window_start")
            .agg(F.count(F.lit(1)).cast("long").alias("requests")))


def quota_breaches_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                          lateness_minutes: int = 15, log_closed: bool = False,
                          max_files_per_trigger: int | None = None, state_partitions: int | None = None,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stream the request log and return every breached window reported so far.

    With `log_closed` no more rows may follow, and the windows still open are reported as final.
    `state_partitions` (default: the cluster's default parallelism) is the number of partitions of
    each window aggregation's state, fixed when the query first starts.
    """
    state = state_dir or new_run_dir(spark, "quota_breaches_stream")
    out_dir, checkpoint = os.path.join(state, "breaches"), os.path.join(state, "checkpoint")
    log = stream_source(spark, base_dir, "request_log", max_files_per_trigger)
    tagged = (activity.request_windows(log, policy)
              .withColumn("event_time", event_time(F.col("ts")))
              .withWatermark("event_time", f"{lateness_minutes} minutes"))
    lengths = window_lengths(policy)
    parts = [windowed_counts(tagged, m) for m in lengths]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    breached = activity.breaches(counts.drop("w"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(batch, f"{out_dir}/{version_name(batch_id)}")

    run_available(breached, write, checkpoint, state_partitions or spark.sparkContext.defaultParallelism)
    paths = all_versions(spark, out_dir)
    if log_closed and paths:
        # Named after the newest batch, so a later run over more input flushes its own state.
        final = os.path.join(state, "final", os.path.basename(paths[-1]))
        paths.append(publish(activity.breaches(_open_windows(spark, checkpoint, len(lengths))), final, keep=True))
    if not paths:
        return activity.breaches(spark.createDataFrame(
            [], "ip string, route string, limit_per_window int, window_minutes int, window_start timestamp_ntz, "
                "requests bigint"))
    return spark.read.parquet(*paths)


def closed_log_breaches(spark: SparkSession, base_dir: str, **options) -> DataFrame:
    """Run the stream to the end of the log and return every breached window of a log that gets no more rows."""
    return quota_breaches_stream(spark, base_dir, log_closed=True, **options)


def _open_windows(spark: SparkSession, checkpoint: str, operators: int) -> DataFrame:
    """Windows still held in the aggregations' state: the input ended before they closed."""
    frames = []
    for op in range(operators):
        st = spark.read.format("statestore").option("operatorId", op).load(checkpoint)
        count_field = st.schema["value"].dataType.fieldNames()[0]
        frames.append(st.select(*[F.col(f"key.{c}").alias(c) for c in GROUP], F.col("key.window_start"),
                                F.col(f"value.{count_field}").cast("long").alias("requests")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
