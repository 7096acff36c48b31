"""Listing jobs: pending orders, confirmed deliveries, their pages and the full report export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.text import dash_blank
from slotwise.functions.times import wall_clock
from slotwise.operators import listings, paging
from slotwise.plans.common import materialize
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import new_run_dir
from slotwise.sources.sinks import JSON_TIME_FORMAT, export_json
from slotwise.sources.tables import Tables


def confirmed_deliveries(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY, rep_id=None,
                         order_id=None, customer_id=None, date_from: dt.date | None = None,
                         date_to: dt.date | None = None) -> DataFrame:
    """Booked deliveries with a planned date, their order and customer, slot labels and tracking status."""
    t = Tables(spark, base_dir)
    return listings.confirmed_deliveries(t.schedules, t.sales_orders, t.customers, t.tracking_events, policy,
                                         rep_id=rep_id, order_id=order_id, customer_id=customer_id,
                                         date_from=date_from, date_to=date_to)


def confirmed_deliveries_page(spark: SparkSession, base_dir: str, page: int = 1, size: int = 25,
                              policy: Policy = DEFAULT_POLICY, **filters) -> DataFrame:
    """One page of the confirmed-deliveries report, newest planned date first, with totals.

    Status never changes the order or the count, so the page is cut from the bookings and stored first, and
    only its few (load, order) pairs are looked up in the tracking feed.
    """
    t = Tables(spark, base_dir)
    base = listings.confirmed_base(t.schedules, t.sales_orders, t.customers, **filters)
    rows = materialize(spark, paging.paginate(base, "delivery_at", "order_id", page, size, policy),
                       "confirmed_deliveries_page", "page")
    out = listings.with_tracking_status(rows, t.tracking_events, policy, only_listed_pairs=True,
                                        keep=("total_rows", "total_pages"))
    return out.select("order_id", "rep_order_id", "customer_name", "ordered_at", "invoice_no", "load_id",
                      "delivery_at", "note", "slot_start_label", "slot_end_label", "delivery_status",
                      "total_rows", "total_pages").orderBy(F.desc("delivery_at"), F.desc("order_id"))


def delivery_report_export(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Write the whole confirmed-deliveries report as JSON lines, blank display text shown as '-'."""
    report = confirmed_deliveries(spark, base_dir, policy)
    shown = report.select(*[dash_blank(F.col(c)).alias(c) if c in ("customer_name", "note", "delivery_status")
                            else F.col(c) for c in listings.CONFIRMED_COLUMNS])
    path = export_json(shown, f"{out_dir or new_run_dir(spark, 'delivery_report_export')}/report")
    schema = shown.schema
    return spark.read.schema(schema).option("timestampNTZFormat", JSON_TIME_FORMAT).json(path)


def pending_orders(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY, rep_id=None,
                   order_id=None, day: dt.date | None = None, customer_id=None) -> DataFrame:
    """Unscheduled orders since the cutoff with a known customer and an allowed supervisor, newest first."""
    t = Tables(spark, base_dir)
    found = listings.pending_orders(t.sales_orders, t.customers, t.schedules, policy, rep_id=rep_id,
                                    order_id=order_id, day=day, customer_id=customer_id)
    return found.orderBy(F.desc("ordered_at"), F.desc("order_id"))


def pending_orders_page(spark: SparkSession, base_dir: str, page: int = 1, size: int = 25,
                        policy: Policy = DEFAULT_POLICY, **filters) -> DataFrame:
    """One page of the pending-orders listing, newest order first, with totals."""
    listing = pending_orders(spark, base_dir, policy, **filters)
    out = paging.paginate(listing, "ordered_at", "order_id", page, size, policy)
    return out.select("row_no", *listings.PENDING_COLUMNS, "total_rows", "total_pages")


def pending_backlog_by_rep(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per rep: how many orders of the pending list wait for a booking, and the oldest and newest."""
    t = Tables(spark, base_dir)
    o = t.sales_orders.filter((F.col("ordered_at") >= wall_clock(policy.cutoff)) & listings.allowed_supervisor(policy))
    o = listings.unscheduled(o.select("order_id", "rep_id", "customer_id", "ordered_at"), t.schedules)
    o = o.join(t.customers.select("customer_id"), "customer_id", "left_semi")
    return (o.groupBy("rep_id")
            .agg(F.count(F.lit(1)).alias("pending"), F.min("ordered_at").alias("oldest_ordered_at"),
                 F.max("ordered_at").alias("newest_ordered_at")))


def materialized_report(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The confirmed-deliveries report stored as Parquet, for screens that page through it often."""
    return materialize(spark, confirmed_deliveries(spark, base_dir, policy), "confirmed_deliveries", "report",
                       out_dir)
