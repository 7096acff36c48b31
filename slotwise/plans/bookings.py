"""Jobs around the table of booked deliveries: what all requests make of it, who changed what, and free slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import backlog, bookings, capacity, contacts, dashboard, listings, slot_plan, timeline
from slotwise.operators import requests as rq
from slotwise.plans.common import materialize, resolve_as_of
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import new_run_dir
from slotwise.sources.releases import publish_release, read_release
from slotwise.sources.tables import Tables


def stored_changes(spark: SparkSession, t: Tables, base: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All accepted changes of all requests, written once below `base` and read back."""
    items = materialize(spark, bookings.listed_orders(t.schedule_requests, t.sales_orders, t.schedules), "bookings", "items", base)
    return materialize(spark, bookings.accepted_changes(items, policy), "bookings", "changes", base)


def booked_schedules(spark: SparkSession, base_dir: str, out_dir: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Apply every create and edit request in the order received; writes and returns the new `schedules` table."""
    t = Tables(spark, base_dir)
    base = out_dir or new_run_dir(spark, "booked_schedules")
    changes = stored_changes(spark, t, base, policy)
    return materialize(spark, bookings.final_schedules(t.schedules, changes, policy), "booked_schedules", "schedules", base)


def schedule_change_log(spark: SparkSession, base_dir: str, out_dir: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Who booked or moved which order, when, and from which delivery day to which."""
    t = Tables(spark, base_dir)
    changes = stored_changes(spark, t, out_dir or new_run_dir(spark, "schedule_change_log"), policy)
    actors = contacts.audit_actor(rq.unique_requests(t.schedule_requests), t.reps, t.employees)
    return bookings.change_log(t.schedules, changes, actors)


def order_timeline(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each order's whole story: order, invoice, bookings, edits and tracking events of any load."""
    t = Tables(spark, base_dir)
    log = schedule_change_log(spark, base_dir, policy=policy)
    entries = timeline.order_entries(t.sales_orders, t.schedules, log, t.tracking_events)
    return timeline.order_timeline(materialize(spark, entries, "order_timeline", "entries"))


def slot_capacity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booked orders per delivery slot against what the crews valid on that day can take."""
    t = Tables(spark, base_dir)
    return capacity.slot_capacity_check(t.schedules, t.slot_capacity)


def booking_deadlines(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """For each order still waiting for a booking, the days its rep may choose and how many are left."""
    t = Tables(spark, base_dir)
    return backlog.booking_deadlines(t.sales_orders, t.customers, t.schedules, resolve_as_of(t, policy), policy)


def delivery_slot_plan(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Propose a delivery day and hour for every order still waiting, as far as its allowed days and the crews permit."""
    t = Tables(spark, base_dir)
    today = resolve_as_of(t, policy).date()
    waiting = materialize(spark, backlog.waiting_orders(t.sales_orders, t.customers, t.schedules, policy), "delivery_slot_plan", "waiting")
    orders = materialize(spark, slot_plan.choosing_orders(waiting, today), "delivery_slot_plan", "orders")
    return slot_plan.delivery_slot_plan(orders, t.schedules, t.slot_capacity, today)


def backlog_history(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Orders waiting for a booking at the end of each day, overall (null rep) and per rep."""
    t = Tables(spark, base_dir)
    return backlog.backlog_history(t.sales_orders, t.schedules, policy)


def nightly_publish(spark: SparkSession, base_dir: str, root: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Apply all requests, rebuild both listings and the headline counts, and publish the four tables as one release.

    Releases stand below `root` (see `slotwise.sources.releases`). Returns the headline counts per rep, and overall
    for a null rep, with the number of rows that each listing has for it.
    """
    t = Tables(spark, base_dir)
    root = root or new_run_dir(spark, "nightly_publish")
    as_of = resolve_as_of(t, policy)
    changes = stored_changes(spark, t, new_run_dir(spark, "nightly_publish"), policy)
    schedules = materialize(spark, bookings.final_schedules(t.schedules, changes, policy), "nightly_publish", "schedules")
    publish_release(spark, root, {
        "schedules": schedules,
        "pending_orders": listings.pending_orders(t.sales_orders, t.customers, schedules, policy),
        "confirmed_deliveries": listings.confirmed_deliveries(schedules, t.sales_orders, t.customers, t.tracking_events, policy),
        "kpi_cards": dashboard.kpi_counts(t.sales_orders, schedules, t.reps, as_of, policy)})
    release = read_release(spark, root)
    reps = t.sales_orders.select("order_id", "rep_id")
    result = release["kpi_cards"]
    for name, listing in (("pending_rows", "pending_orders"), ("delivery_rows", "confirmed_deliveries")):
        # The overall row has no rep, like the total that the rollup adds; orders always have one.
        rows = release[listing].join(reps, "order_id").rollup("rep_id").agg(F.count(F.lit(1)).alias(name)).withColumnRenamed("rep_id", "listed_rep")
        result = (result.join(rows, F.col("rep_id").eqNullSafe(F.col("listed_rep")), "left").drop("listed_rep")
                  .withColumn(name, F.coalesce(name, F.lit(0)).cast("long")))
    return result.select("rep_id", "pending", "confirmed", "active_reps", "delivered_today", "pending_rows", "delivery_rows")
