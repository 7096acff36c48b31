"""Delivery performance and data-quality reports built on the tracking feed and the bookings.

Per-order facts (has a schedule row, has a dated one, delivered per tracking) are computed once
per order with grouped aggregates, so an order counts once however many schedule or event rows it
has, and the fact tables are never joined row-to-row with each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.times import wall_clock
from slotwise.functions import calendar as cal
from slotwise.functions.numeric import percent
from slotwise.operators import tracking
from slotwise.policy import DEFAULT_POLICY, Policy


def schedule_flags(schedules: DataFrame) -> DataFrame:
    """One row per booked order: whether any of its schedule rows has a planned date."""
    return (schedules.groupBy("order_id")
            .agg(F.max(F.col("delivery_at").isNotNull()).alias("any_dated")))


def order_delivery(orders: DataFrame, events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Orders with the delivered time of their own (order, load) pair, null when not delivered."""
    delivered = tracking.delivered_at(events, policy)
    return tracking.match_orders(orders, delivered, "left")


def rep_delivery_scorecard(orders: DataFrame, schedules: DataFrame, events: DataFrame,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    o = orders.filter(F.col("ordered_at") >= wall_clock(policy.cutoff)).select("order_id", "rep_id", "load_id")
    o = order_delivery(o, events, policy).join(schedule_flags(schedules), "order_id", "left")
    scheduled = F.coalesce(F.col("any_dated"), F.lit(False))
    agg = (o.groupBy("rep_id")
           .agg(F.count(F.lit(1)).cast("long").alias("orders"),
                F.count_if(scheduled).cast("long").alias("scheduled_orders"),
                F.count_if(F.col("any_dated").isNull()).cast("long").alias("pending_orders"),
                F.count_if(scheduled & F.col("delivered_at").isNotNull()).cast("long").alias("delivered_orders")))
    return agg.withColumn("delivered_pct", percent(F.col("delivered_orders"), F.col("scheduled_orders")))


def customer_delivery_history(orders: DataFrame, customers: DataFrame, schedules: DataFrame, events: DataFrame,
                              policy: Policy = DEFAULT_POLICY) -> DataFrame:
    o = orders.select("order_id", "customer_id", "load_id")
    o = order_delivery(o, events, policy).join(schedule_flags(schedules), "order_id", "left")
    agg = (o.groupBy("customer_id")
           .agg(F.count(F.lit(1)).cast("long").alias("orders"),
                F.count_if(F.coalesce(F.col("any_dated"), F.lit(False))).cast("long").alias("scheduled_orders"),
                F.count_if(F.col("delivered_at").isNotNull()).cast("long").alias("delivered_orders"),
                F.max("delivered_at").alias("last_delivered_at")))
    return (agg.join(customers.select("customer_id", "customer_name"), "customer_id", "left")
            .select("customer_id", "customer_name", "orders", "scheduled_orders", "delivered_orders",
                    "last_delivered_at"))


def load_delivery_progress(orders: DataFrame, events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    pairs = (events.groupBy(*tracking.PAIR)
             .agg(F.min("registered_at").alias("first_at"), F.max("registered_at").alias("last_at"),
                  F.max(F.when(F.col("event_type") == policy.delivered_event_type, F.col("registered_at")))
                  .alias("delivered_at"),
                  F.lit(True).alias("tracked")))
    o = orders.filter(F.col("load_id").isNotNull()).select("order_id", "load_id")
    o = tracking.match_orders(o, pairs, "left")
    return (o.groupBy("load_id")
            .agg(F.count(F.lit(1)).cast("long").alias("orders"),
                 F.count_if(F.col("tracked").isNotNull()).cast("long").alias("tracked_orders"),
                 F.count_if(F.col("delivered_at").isNotNull()).cast("long").alias("delivered_orders"),
                 F.min("first_at").alias("first_event_at"), F.max("last_at").alias("last_event_at")))


def delivery_promise_check(orders: DataFrame, schedules: DataFrame, events: DataFrame,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    s = (schedules.filter(F.col("delivery_at").isNotNull()).select("order_id", "delivery_at")
         .join(orders.select("order_id", "load_id"), "order_id", "inner"))
    s = tracking.match_orders(s, tracking.delivered_at(events, policy), "left")
    planned_day = F.to_date("delivery_at")
    got_day = F.to_date("delivered_at")
    agg = (s.groupBy(cal.month_key(F.col("delivery_at")).alias("month_key"))
           .agg(F.count(F.lit(1)).cast("long").alias("planned"),
                F.count_if(F.col("delivered_at").isNotNull()).cast("long").alias("delivered"),
                F.count_if(got_day == planned_day).cast("long").alias("on_day"),
                F.count_if(got_day < planned_day).cast("long").alias("early"),
                F.count_if(got_day > planned_day).cast("long").alias("late")))
    return agg.withColumn("on_day_pct", percent(F.col("on_day"), F.col("delivered")))


def overdue_deliveries(orders: DataFrame, schedules: DataFrame, events: DataFrame, as_of: dt.datetime,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    today = dt.date(as_of.year, as_of.month, as_of.day)
    s = (schedules.filter(F.col("delivery_at").isNotNull()
                          & (F.col("delivery_at") < wall_clock(dt.date(today.year, today.month, today.day)))
                          & ~F.coalesce(F.col("status") == F.lit(policy.status_delivered), F.lit(False)))
         .select("order_id", "delivery_at")
         .join(orders.select("order_id", "rep_id", "customer_id", "load_id"), "order_id", "inner"))
    status = tracking.pair_status(events, policy).select("load_ref", "order_ref", "delivered_at",
                                                         "latest_description")
    s = tracking.match_orders(s, status, "left").filter(F.col("delivered_at").isNull())
    return s.select("order_id", "rep_id", "customer_id", "delivery_at",
                    F.datediff(F.lit(today), F.to_date("delivery_at")).cast("int").alias("days_overdue"),
                    "latest_description")


def tracking_orphans(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Event pairs matching no (order, load): unknown order text, or an order filed under another load."""
    pairs = (events.select(*tracking.PAIR, "event_id").distinct()
             .groupBy("order_ref", "load_ref").agg(F.count(F.lit(1)).cast("long").alias("events")))
    keys = orders.filter(F.col("load_id").isNotNull()).select(
        F.col("order_id").cast("string").alias("order_ref"), F.col("load_id").cast("string").alias("load_ref"))
    unmatched = pairs.join(keys, ["order_ref", "load_ref"], "left_anti")
    known = orders.select(F.col("order_id").cast("string").alias("order_ref"), F.lit(True).alias("__known"))
    return (unmatched.join(known, "order_ref", "left")
            .select("order_ref", "load_ref", "events",
                    F.when(F.col("__known").isNull(), F.lit("order_unknown")).otherwise(F.lit("load_mismatch"))
                    .alias("reason")))


def duplicate_schedules(schedules: DataFrame) -> DataFrame:
    """Orders with two or more schedule rows, telling exact repeats from conflicting bookings."""
    distinct_rows = schedules.groupBy(*schedules.columns).agg(F.count(F.lit(1)).alias("__n"))
    per = (distinct_rows.groupBy("order_id")
           .agg(F.sum("__n").cast("long").alias("rows"),
                F.count(F.lit(1)).cast("long").alias("distinct_rows"),
                F.min("created_at").alias("first_created_at"), F.max("created_at").alias("last_created_at"),
                F.countDistinct(F.to_date("delivery_at")).cast("long").alias("distinct_delivery_days")))
    return (per.filter(F.col("rows") >= 2)
            .select("order_id", "rows", "distinct_rows", (F.col("distinct_rows") == 1).alias("exact_repeats_only"),
                    "first_created_at", "last_created_at", "distinct_delivery_days"))
