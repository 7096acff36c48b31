"""Per-pair delivery status kept current from the tracking feed instead of recomputed each time.

The stored table holds, per (load_ref, order_ref), the delivered time and the sort key and text of
the newest event. New events are reduced to the same shape and merged with `merge_status`, which
is idempotent, so replaying a batch or receiving late events leaves the same state as computing
from all events at once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import tracking
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import new_run_dir
from slotwise.sources.sinks import publish
from slotwise.sources.tables import Tables
from slotwise.streaming.common import add_part, current_parts, run_available, stream_source, version_name


def upsert_status(stored: DataFrame, new_events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stored status with `new_events` merged into their pairs; other pairs pass unchanged."""
    return tracking.merge_status(stored, tracking.pair_status(new_events, policy))


def delivery_status_upsert(spark: SparkSession, base_dir: str, split_event_id: int | None = None,
                           out_dir: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Build the status table from events up to `split_event_id`, then upsert the later events.

    Without a split, the middle of the event id range is used. Both versions are kept under
    `out_dir`; the result is the merged one.
    """
    events = Tables(spark, base_dir).tracking_events
    if split_event_id is None:
        r = events.agg(F.min("event_id").alias("lo"), F.max("event_id").alias("hi")).first()
        split_event_id = 0 if r["lo"] is None else (r["lo"] + r["hi"]) // 2
    base = out_dir or new_run_dir(spark, "delivery_status_upsert")
    first = publish(tracking.pair_status(events.filter(F.col("event_id") <= split_event_id), policy),
                    f"{base}/{version_name(0)}")
    merged = upsert_status(spark.read.parquet(first), events.filter(F.col("event_id") > split_event_id), policy)
    final = publish(merged, f"{base}/{version_name(1)}")
    return tracking.status_report(spark.read.parquet(final), policy)


def stored_status(spark: SparkSession, folder: str) -> DataFrame | None:
    """The status table that `live_delivery_status` keeps in `folder`, or None before its first micro-batch."""
    parts = current_parts(spark, folder)
    if not parts:
        return None
    rows = spark.read.parquet(*parts)
    return tracking.merge_status(rows) if len(parts) > 1 else rows


def live_delivery_status(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stream the tracking feed into a stored status table to which each micro-batch adds a part.

    Runs until the feed has no more files, then returns the current status. Late events are never
    dropped: a pair's state is merged, not closed. A micro-batch costs as much as its own events, not as the table.
    """
    state = state_dir or new_run_dir(spark, "live_delivery_status")
    table = os.path.join(state, "status")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        add_part(tracking.pair_status(batch, policy), table, batch_id, tracking.merge_status)

    run_available(stream_source(spark, base_dir, "tracking_events", max_files_per_trigger), add_batch,
                  os.path.join(state, "checkpoint"))
    current = stored_status(spark, table)
    if current is None:
        current = tracking.pair_status(Tables(spark, base_dir).tracking_events.limit(0), policy)
    return tracking.status_report(current, policy)
