"""Tracking jobs: per-pair delivered time and newest event, and delivery performance reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import delivery, loads, risk, tracking, visit_plan
from slotwise.plans.common import resolve_as_of
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.sources.tables import Tables


def delivered_at(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Time of the last delivered-type event for each (load, order) pair of the feed."""
    return tracking.delivered_at(Tables(spark, base_dir).tracking_events, policy)


def latest_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest tracking event of each (load, order) pair."""
    return tracking.latest_event(Tables(spark, base_dir).tracking_events)


def pair_delivery_status(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Delivered time, newest description and resulting status of every pair, from all events."""
    return tracking.status_report(tracking.pair_status(Tables(spark, base_dir).tracking_events, policy), policy)


def rep_delivery_scorecard(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per rep since the cutoff: orders, scheduled, delivered per tracking, pending, delivered percent."""
    t = Tables(spark, base_dir)
    return delivery.rep_delivery_scorecard(t.sales_orders, t.schedules, t.tracking_events, policy)


def customer_delivery_history(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per customer across all time: orders, scheduled, delivered and the last delivery time."""
    t = Tables(spark, base_dir)
    return delivery.customer_delivery_history(t.sales_orders, t.customers, t.schedules, t.tracking_events, policy)


def load_delivery_progress(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per truck load: orders, tracked, delivered, first and last event time."""
    t = Tables(spark, base_dir)
    return delivery.load_delivery_progress(t.sales_orders, t.tracking_events, policy)


def delivery_promise_check(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per planned month: deliveries on the planned day, early or late."""
    t = Tables(spark, base_dir)
    return delivery.delivery_promise_check(t.sales_orders, t.schedules, t.tracking_events, policy)


def overdue_deliveries(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Bookings whose planned day has passed with no delivery recorded."""
    t = Tables(spark, base_dir)
    return delivery.overdue_deliveries(t.sales_orders, t.schedules, t.tracking_events, resolve_as_of(t, policy),
                                       policy)


def tracking_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracking pairs that match no order and load, by cause."""
    t = Tables(spark, base_dir)
    return delivery.tracking_orphans(t.tracking_events, t.sales_orders)


def duplicate_schedules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders holding more than one schedule row."""
    return delivery.duplicate_schedules(Tables(spark, base_dir).schedules)


def load_route_delay(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per truck load, the time from its first loaded event to each delivery."""
    return loads.load_route_delay(Tables(spark, base_dir).tracking_events, policy)


def customer_visit_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's booked deliveries in the fewest visits, none later than planned."""
    t = Tables(spark, base_dir)
    return visit_plan.visit_plan(t.schedules, t.sales_orders)


def late_delivery_risk(spark: SparkSession, base_dir: str, split: dt.date = dt.date(2026, 1, 1), policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How likely each booked delivery is to arrive after its planned day."""
    t = Tables(spark, base_dir)
    return risk.late_delivery_risk(t.schedules, t.sales_orders, t.tracking_events, split, policy)
