"""The two listings: orders still waiting for a booking, and booked deliveries with their status.

Both are lazy DataFrames; paging and totals are separate transforms (see `paging`) so an export can take
the whole listing and a screen only one page. Every optional filter is an equality or a range on a
bare column, so Catalyst pushes it into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.times import slot_label, wall_clock
from slotwise.operators import tracking
from slotwise.policy import DEFAULT_POLICY, Policy

PENDING_COLUMNS = ["rep_order_id", "order_id", "customer_id", "customer_name", "ordered_at", "invoice_no",
                   "load_id"]
CONFIRMED_COLUMNS = ["rep_order_id", "order_id", "customer_name", "ordered_at", "invoice_no", "load_id",
                     "delivery_at", "note", "slot_start_label", "slot_end_label", "delivery_status"]


def _day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(day.year, day.month, day.day)
    return start, start + dt.timedelta(days=1)


def allowed_supervisor(policy: Policy) -> Column:
    """Supervisor set and not excluded; a null supervisor is excluded as well."""
    sup = F.col("supervisor_id")
    return sup.isNotNull() & ~sup.isin(*policy.excluded_supervisors)


def order_filters(orders: DataFrame, rep_id=None, order_id=None, customer_id=None,
                  day: dt.date | None = None) -> DataFrame:
    """Optional equality filters; rep id 0 is an ordinary id."""
    if rep_id is not None:
        orders = orders.filter(F.col("rep_id") == F.lit(rep_id))
    if order_id is not None:
        orders = orders.filter(F.col("order_id") == F.lit(order_id))
    if customer_id is not None:
        orders = orders.filter(F.col("customer_id") == F.lit(customer_id))
    if day is not None:
        lo, hi = _day_bounds(day)
        orders = orders.filter((F.col("ordered_at") >= wall_clock(lo)) & (F.col("ordered_at") < wall_clock(hi)))
    return orders


def unscheduled(orders: DataFrame, schedules: DataFrame) -> DataFrame:
    """Orders with no schedule row at all, dated or not."""
    return orders.join(schedules.select("order_id"), "order_id", "left_anti")


def pending_orders(orders: DataFrame, customers: DataFrame, schedules: DataFrame,
                   policy: Policy = DEFAULT_POLICY, rep_id=None, order_id=None, day=None,
                   customer_id=None) -> DataFrame:
    """Unscheduled orders since the cutoff with a known customer and an allowed supervisor."""
    o = order_filters(
        orders.filter((F.col("ordered_at") >= wall_clock(policy.cutoff)) & allowed_supervisor(policy)),
        rep_id=rep_id, order_id=order_id, customer_id=customer_id, day=day)
    o = unscheduled(o, schedules)
    return (o.join(customers.select("customer_id", "customer_name"), "customer_id", "inner")
            .select(*PENDING_COLUMNS))


def confirmed_base(schedules: DataFrame, orders: DataFrame, customers: DataFrame, rep_id=None, order_id=None,
                   customer_id=None, date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """Dated bookings of existing orders and customers, before tracking status is attached.

    `date_to` compares with midnight at the start of that day, so later bookings on it drop out.
    Repeated schedule rows give repeated rows.
    """
    s = schedules.filter(F.col("delivery_at").isNotNull())
    if date_from is not None:
        s = s.filter(F.col("delivery_at") >= wall_clock(dt.date(date_from.year, date_from.month, date_from.day)))
    if date_to is not None:
        s = s.filter(F.col("delivery_at") <= wall_clock(dt.date(date_to.year, date_to.month, date_to.day)))
    if order_id is not None:
        s = s.filter(F.col("order_id") == F.lit(order_id))
    o = order_filters(orders.select("order_id", "rep_order_id", "customer_id", "rep_id", "ordered_at",
                                    "invoice_no", "load_id"),
                      rep_id=rep_id, order_id=order_id, customer_id=customer_id)
    return (s.select("order_id", "delivery_at", "slot_start", "slot_end", "note")
            .join(o, "order_id", "inner")
            .join(customers.select("customer_id", "customer_name"), "customer_id", "inner"))


def with_tracking_status(base: DataFrame, events: DataFrame, policy: Policy = DEFAULT_POLICY,
                         only_listed_pairs: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Report columns of `base` rows with slot labels and their tracking status.

    With `only_listed_pairs`, events are first cut to the pairs of `base`, so the aggregate never sees the rest of
    the feed. That suits a `base` of a few rows, such as one page. Otherwise the feed is aggregated first, which
    keeps a pair with very many events out of any single task.
    """
    if only_listed_pairs:
        events = events.join(tracking.pair_keys(base), tracking.PAIR, "left_semi")
    status = tracking.pair_status(events, policy).select("load_ref", "order_ref", "delivered_at",
                                                         "latest_description")
    withstatus = tracking.match_orders(base, status, "left")
    return withstatus.select(
        *keep, "rep_order_id", "order_id", "customer_name", "ordered_at", "invoice_no", "load_id", "delivery_at",
        "note",
        slot_label(F.col("slot_start")).alias("slot_start_label"),
        slot_label(F.col("slot_end")).alias("slot_end_label"),
        tracking.delivery_status(F.col("delivered_at"), F.col("latest_description"), policy)
        .alias("delivery_status"))


def confirmed_deliveries(schedules: DataFrame, orders: DataFrame, customers: DataFrame, events: DataFrame,
                         policy: Policy = DEFAULT_POLICY, rep_id=None, order_id=None, customer_id=None,
                         date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """Dated bookings of existing orders and customers, with slot labels and tracking status."""
    base = confirmed_base(schedules, orders, customers, rep_id=rep_id, order_id=order_id,
                          customer_id=customer_id, date_from=date_from, date_to=date_to)
    return with_tracking_status(base, events, policy, only_listed_pairs=order_id is not None)
