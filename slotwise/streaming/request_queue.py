"""Create requests drained from a stream, each judged once even when delivered twice.

An offline queue re-sends requests whose acknowledgement was lost, so the same request_id can
arrive again in a later micro-batch or after a restart. The stream drops repeated request ids with
Spark's streaming de-duplication, whose seen-id state is checkpointed with the query; each
micro-batch then judges its new requests with the same rules as the batch job against the starting
schedules plus the bookings earlier batches appended, and writes its verdicts and bookings to
folders named by its batch id. `current_parts` names the folders that hold all bookings once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import requests as rq
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import new_run_dir
from slotwise.sources.sinks import publish
from slotwise.sources.tables import Tables
from slotwise.streaming.common import add_part, all_versions, current_parts, run_available, stream_source, version_name

VERDICT_COLUMNS = ["request_id", "position", "order_id", "reason"]


def queued_request_ingest(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                          max_files_per_trigger: int | None = None, state_partitions: int | None = None,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Judge create requests arriving as a stream; returns every verdict written so far."""
    state = state_dir or new_run_dir(spark, "queued_request_ingest")
    verdict_dir, booking_dir = os.path.join(state, "verdicts"), os.path.join(state, "bookings")
    t = Tables(spark, base_dir)

    def handle(creates: DataFrame, batch_id: int) -> None:
        schedules = t.schedules
        added = current_parts(spark, booking_dir, batch_id)
        if added:
            schedules = schedules.unionByName(spark.read.parquet(*added))
        items = rq.create_items(creates, t.sales_orders, schedules, policy)
        stored = publish(items.select(*VERDICT_COLUMNS, "submitted_at", "delivery_day", "slot_start_at",
                                      "slot_end_at", "note", "order_ordered_at"), f"{verdict_dir}/{version_name(batch_id)}", keep=True)
        accepted = spark.read.parquet(stored).filter(F.col("reason") == F.lit("accepted"))
        add_part(rq.new_bookings(accepted, policy), booking_dir, batch_id, DataFrame.unionByName)

    requests = (stream_source(spark, base_dir, "schedule_requests", max_files_per_trigger)
                .filter(F.col("kind").isin(*rq.CREATE_KINDS))
                .dropDuplicates(["request_id"]))
    run_available(requests, handle, os.path.join(state, "checkpoint"),
                  state_partitions or spark.sparkContext.defaultParallelism)
    parts = all_versions(spark, verdict_dir)
    if not parts:
        return spark.createDataFrame([], "request_id bigint, position int, order_id bigint, reason string")
    return spark.read.parquet(*parts).select(*VERDICT_COLUMNS)
