"""All booking requests applied in the order received: which of them change which orders, and what is left at the end.

A request's verdict depends on other requests only through one fact: whether its orders hold a booking at that
moment. Nothing removes a booking, so an order is booked from its first accepted create on, and that create is
the earliest one that passes every other check. One grouped minimum per order therefore tells for every moment
which orders are booked; no request has to wait for the verdict on the one before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions import ids as idf
from slotwise.functions.text import empty_to_null
from slotwise.operators import lines
from slotwise.operators import requests as rq
from slotwise.policy import DEFAULT_POLICY, Policy

EDIT_KINDS = ("edit", "bulk_edit")
EDITED = ["delivery_at", "slot_start", "slot_end", "note"]


def listed_orders(requests: DataFrame, orders: DataFrame, schedules: DataFrame) -> DataFrame:
    """One row per request and listed order, with request fields, order facts and `has_schedule` before all requests.

    A single edit names exactly one order; a longer list counts as unreadable.
    """
    one = F.coalesce(idf.single_id(F.col("order_ids")).cast("string"), F.lit(""))
    requests = requests.withColumn("order_ids", F.when(F.col("kind") == F.lit("edit"), one).otherwise(F.col("order_ids")))
    return rq.request_items(requests, orders, schedules, rq.CREATE_KINDS + EDIT_KINDS)


def _moment() -> Column:
    return F.struct(*rq.ITEM_KEY)


def booked_since(items: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per order that no schedule row held at the start, the moment of the create that books it."""
    passes = (F.col("list_ok") & F.col("field_reason").isNull() & ~rq.in_blackout(F.col("submitted_at"), policy)
              & rq.create_item_reason(policy).isNull() & F.col("time_ok") & ~F.col("has_schedule"))
    return (items.filter(F.col("kind").isin(*rq.CREATE_KINDS) & passes)
            .groupBy("order_id").agg(F.min(_moment()).alias("booked_at")))


def accepted_changes(items: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per request and order that it changes, with the `action` and the values it sets.

    Creates are judged item by item; an edit changes all its orders or none. `items` comes from `listed_orders` and
    is read several times, so store it first.
    """
    items = items.join(booked_since(items, policy), "order_id", "left")
    creates = items.filter(F.col("kind").isin(*rq.CREATE_KINDS) & (F.col("booked_at") == _moment()))
    booked = F.col("has_schedule") | F.coalesce(F.col("booked_at") < _moment(), F.lit(False))
    fails = (~F.col("list_ok") | F.col("field_reason").isNotNull() | ~booked
             | rq.edit_item_reason(policy).isNotNull() | ~F.col("time_ok"))
    edits = items.filter(F.col("kind").isin(*EDIT_KINDS)).withColumn("fails", F.coalesce(fails, F.lit(True)))
    whole = edits.groupBy("request_id").agg(F.bool_or("fails").alias("any_fails")).filter(~F.col("any_fails"))
    edits = edits.join(whole, "request_id", "left_semi").dropDuplicates(["request_id", "order_id"])

    def values(rows: DataFrame, action: str) -> DataFrame:
        return rows.select(
            "request_id", "order_id", F.lit(action).alias("action"), F.col("submitted_at").alias("changed_at"),
            F.col("delivery_day").cast("timestamp_ntz").alias("delivery_at"), F.col("slot_start_at").alias("slot_start"),
            F.col("slot_end_at").alias("slot_end"), empty_to_null(F.col("note")).alias("note"))

    return values(creates, "create").unionByName(values(edits, "edit"))


def final_schedules(schedules: DataFrame, changes: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The schedules table after all changes: its old rows and one new row per create, with each order's last values."""
    last = changes.groupBy("order_id").agg(
        F.max_by(F.struct(*EDITED), F.struct("changed_at", "request_id")).alias("last"),
        F.min(F.when(F.col("action") == F.lit("create"), F.col("changed_at"))).alias("booked_at"))
    changed = F.col("last").isNotNull()
    old = schedules.join(last.select("order_id", "last"), "order_id", "left").select(
        *[F.when(changed, F.col("last")[c]).otherwise(F.col(c)).alias(c) if c in EDITED else F.col(c) for c in schedules.columns])
    new = last.filter(F.col("booked_at").isNotNull()).select(
        "order_id", "last.*", F.lit(policy.status_confirmed).alias("status"), F.col("booked_at").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("order_date_copy"))
    return old.unionByName(new)


def change_log(schedules: DataFrame, changes: DataFrame, actors: DataFrame) -> DataFrame:
    """Every change with its actor's name and the order's delivery day before and after it.

    Before its first change an order has the greatest day among its rows in `schedules`. `actors` holds an
    `actor_name` for each request_id.
    """
    start = schedules.groupBy("order_id").agg(F.max("delivery_at").alias("first_day"))
    log = lines.last_known(changes, ["order_id"], F.to_date("changed_at"), ["changed_at", "request_id"],
                           F.col("delivery_at"), "day_before", before=True)
    return (log.join(start, "order_id", "left").join(actors.select("request_id", "actor_name"), "request_id", "left")
            .select("request_id", "order_id", "action", "changed_at", "actor_name",
                    F.coalesce("day_before", "first_day").alias("old_delivery_at"), F.col("delivery_at").alias("new_delivery_at")))
