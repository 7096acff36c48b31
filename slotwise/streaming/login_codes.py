"""Login-code attempts judged continuously from the code log, in event-time order.

Events may be logged up to an hour late. An event is judged once one logged after it is an hour newer, since no
earlier-stamped event can still arrive. Each micro-batch judges what has become due with the rules of the batch job, which
deal a rep's events over many tasks, and stores what the next one needs: the events that still wait, and each
rep's current code as an event that issues it. That is the log's last hour and a row per rep, however long the log is.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.times import wall_clock
from slotwise.operators import activity
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import new_run_dir
from slotwise.sources.sinks import publish
from slotwise.streaming.common import all_versions, run_available, stream_source, version_name

EVENT_COLUMNS = ["event_id", "ts", "rep_id", "kind", "code_ref"]
RESULT_SCHEMA = "event_id bigint, rep_id bigint, ts timestamp_ntz, outcome string"


def current_codes(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The issue event of each rep's code that no attempt has used up or found expired, after all of `events`."""
    ended = (outcomes.filter(F.col("outcome").isin("accepted", "expired")).groupBy("rep_id")
             .agg(F.max(F.struct("ts", "event_id")).alias("end")))
    issued = (events.filter(F.col("kind") == "issue").groupBy("rep_id")
              .agg(F.max(F.struct("ts", "event_id", "kind", "code_ref")).alias("issue")))
    left = F.col("end").isNull() | (F.col("end") < F.struct("issue.ts", "issue.event_id"))
    return issued.join(ended, "rep_id", "left").filter(left).select("rep_id", "issue.*").select(EVENT_COLUMNS)


def login_code_audit_stream(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                            lateness_minutes: int = 60, log_closed: bool = False,
                            max_files_per_trigger: int | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stream the code log, judging each attempt once; returns every outcome emitted so far.

    An event that comes later than `lateness_minutes` allows is judged when it comes.
    """
    state = state_dir or new_run_dir(spark, "login_code_audit_stream")
    out_dir, waiting_dir = os.path.join(state, "outcomes"), os.path.join(state, "waiting")

    def judge(batch: DataFrame, batch_id: int) -> None:
        events = batch.select(EVENT_COLUMNS)
        if batch_id:
            events = spark.read.parquet(f"{waiting_dir}/{version_name(batch_id - 1)}").unionByName(events)
        # The newest event always waits, so this is the newest time of the whole log so far.
        newest = events.agg(F.max("ts")).first()[0] or dt.datetime.min
        waits = F.coalesce(F.col("ts") >= wall_clock(newest) - F.expr(f"INTERVAL {int(lateness_minutes)} MINUTES"), F.lit(False))
        due = events.filter(~waits)
        outcomes = spark.read.parquet(publish(activity.code_outcomes(due, policy), f"{out_dir}/{version_name(batch_id)}", keep=True))
        publish(events.filter(waits).unionByName(current_codes(due, outcomes)), f"{waiting_dir}/{version_name(batch_id)}", keep=True)

    run_available(stream_source(spark, base_dir, "code_events", max_files_per_trigger), judge, os.path.join(state, "checkpoint"))
    paths = all_versions(spark, out_dir)
    if not paths:
        return spark.createDataFrame([], RESULT_SCHEMA)
    if log_closed:
        last = os.path.basename(paths[-1])
        waiting = spark.read.parquet(f"{waiting_dir}/{last}")
        paths.append(publish(activity.code_outcomes(waiting, policy), os.path.join(state, "final", last), keep=True))
    return spark.read.parquet(*paths)


def closed_log_outcomes(spark: SparkSession, base_dir: str, **options) -> DataFrame:
    """Run the stream to the end of the log and return the outcome of every attempt in a log that gets no more rows."""
    return login_code_audit_stream(spark, base_dir, log_closed=True, **options)
