"""Delivery status from the carrier's tracking feed.

Events belong to a (load_ref, order_ref) pair compared as exact text. One grouped pass per pair
yields both the delivered time (last delivered-type event with a time) and the newest event, so
the feed is shuffled once and no window or correlated lookup is needed. The "newest" order is:
an event without a time first, then the later time, then the higher event id. Re-sent copies
share their event id and so cannot change either result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.policy import DEFAULT_POLICY, Policy

PAIR = ["load_ref", "order_ref"]


def newest_key(registered_at: Column, event_id: Column) -> Column:
    """Sort key under which the newest event is the greatest."""
    return F.struct(registered_at.isNull().alias("t_null"), registered_at.alias("t"), event_id.alias("id"))


def pair_status(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per pair: delivered_at and the newest event's key fields, type and description."""
    latest = F.max_by(
        F.struct("event_id", "event_type", "description", "registered_at"),
        newest_key(F.col("registered_at"), F.col("event_id")),
    )
    return (events
            .groupBy(*PAIR)
            .agg(F.max(F.when(F.col("event_type") == policy.delivered_event_type, F.col("registered_at")))
                  .alias("delivered_at"),
                 latest.alias("l"))
            .select(*PAIR, "delivered_at",
                    F.col("l.registered_at").isNull().alias("latest_null_time"),
                    F.col("l.registered_at").alias("latest_registered_at"),
                    F.col("l.event_id").alias("latest_event_id"),
                    F.col("l.event_type").alias("latest_event_type"),
                    F.col("l.description").alias("latest_description")))


def merge_status(*parts: DataFrame) -> DataFrame:
    """Combine status rows of the same pairs computed from different sets of events.

    The result equals `pair_status` over the union of those events, so stored status can be
    updated from new events alone; merging the same part twice changes nothing.
    """
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    latest = F.max_by(
        F.struct("latest_null_time", "latest_registered_at", "latest_event_id", "latest_event_type",
                 "latest_description"),
        F.struct(F.col("latest_null_time"), F.col("latest_registered_at"), F.col("latest_event_id")),
    )
    return (union.groupBy(*PAIR)
            .agg(F.max("delivered_at").alias("delivered_at"), latest.alias("l"))
            .select(*PAIR, "delivered_at", "l.*"))


def delivery_status(delivered_at: Column, latest_description: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """'ENTREGUE' once a delivered event has a time, even if later events exist; else the newest text."""
    return F.when(delivered_at.isNotNull(), F.lit(policy.status_delivered)).otherwise(latest_description)


def status_report(status: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return status.select(*PAIR, "delivered_at", "latest_description",
                         delivery_status(F.col("delivered_at"), F.col("latest_description"), policy)
                         .alias("delivery_status"))


def delivered_at(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Last time-stamped delivered-type event per pair; pairs without one are absent."""
    return (events
            .filter((F.col("event_type") == policy.delivered_event_type) & F.col("registered_at").isNotNull())
            .groupBy(*PAIR)
            .agg(F.max("registered_at").alias("delivered_at")))


def latest_event(events: DataFrame) -> DataFrame:
    """The newest event of every pair."""
    latest = F.max_by(F.struct("event_id", "event_type", "description", "registered_at"),
                      newest_key(F.col("registered_at"), F.col("event_id")))
    return events.groupBy(*PAIR).agg(latest.alias("l")).select(*PAIR, "l.*")


def pair_keys(df: DataFrame) -> DataFrame:
    """The (load_ref, order_ref) text keys of rows carrying load_id and order_id."""
    return df.select(F.col("load_id").cast("string").alias("load_ref"),
                     F.col("order_id").cast("string").alias("order_ref"))


def match_orders(df: DataFrame, status: DataFrame, how: str = "left") -> DataFrame:
    """Attach pair status to rows carrying order_id and load_id.

    Keys are compared as text, exactly as the feed stores them: '0123' does not match order 123,
    and a null load matches nothing.
    """
    keyed = (df.withColumn("__load_ref", F.col("load_id").cast("string"))
               .withColumn("__order_ref", F.col("order_id").cast("string")))
    cond = [keyed["__load_ref"] == status["load_ref"], keyed["__order_ref"] == status["order_ref"]]
    joined = keyed.join(status, cond, how)
    return joined.drop("__load_ref", "__order_ref", "load_ref", "order_ref")
