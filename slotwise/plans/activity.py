"""Log jobs: request quota breaches, distinct addresses, login-code checks and login history."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import activity, guessing, visits
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import work_root
from slotwise.sources.sinks import holds_parts, qualified
from slotwise.sources.tables import Tables


def quota_breaches(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Clock-aligned windows per address and route whose request count exceeded the route's quota."""
    return activity.quota_breaches(Tables(spark, base_dir).request_log, policy)


def distinct_addresses_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and approximate distinct client addresses per day and route."""
    return activity.distinct_addresses_daily(Tables(spark, base_dir).request_log)


def login_code_audit(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every login-code attempt classified as accepted, mismatch, expired or no_code."""
    return activity.code_outcomes(Tables(spark, base_dir).code_events, policy)


def recent_auth_attempts(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    """The n most recent rep login attempts, oldest first."""
    return activity.recent_attempts(Tables(spark, base_dir).auth_attempts, n)


def rep_login_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rep: attempts, successes, failures, first attempt, last success and distinct addresses."""
    return activity.login_activity(Tables(spark, base_dir).auth_attempts)


def login_notification_outbox(spark: SparkSession, base_dir: str, outbox_dir: str | None = None,
                              policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Append the messages to each admin about successful logins not yet in the outbox; return this log's messages.

    The outbox keeps every message ever queued for a log (by default one outbox per source
    folder), so a rerun over the same attempts adds nothing.
    """
    if outbox_dir is None:
        source = hashlib.sha1(qualified(spark, base_dir).encode("utf-8")).hexdigest()[:16]
        outbox_dir = os.path.join(work_root(spark), "outbox", "login_notifications", source)
    attempts = Tables(spark, base_dir).auth_attempts
    messages = activity.login_notifications(attempts, policy.admin_numbers)
    if holds_parts(spark, outbox_dir):
        sent = spark.read.parquet(outbox_dir).select("event_id", "recipient")
        messages = messages.join(sent, ["event_id", "recipient"], "left_anti")
    messages.write.mode("append").parquet(outbox_dir)
    current = attempts.filter(F.col("success") == F.lit(True)).select("event_id")
    return (spark.read.parquet(outbox_dir)
            .filter(F.col("recipient").isin((policy.admin_numbers or "").split()))
            .join(current, "event_id", "left_semi"))


def code_guessing_alerts(spark: SparkSession, base_dir: str, limit: int = 3, span: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Reps and addresses with more than `limit` wrong login codes within `span`, per day."""
    t = Tables(spark, base_dir)
    return guessing.guessing_alerts(t.code_events, t.code_entries, limit, span)


def panel_visits(spark: SparkSession, base_dir: str, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """The access log as visits, with whether and when each led to a booking."""
    return visits.panel_visits(Tables(spark, base_dir).request_log, gap)
