"""Each order's story in one table: order, invoice, bookings, edits and tracking events, in order of time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.operators import lines


def _entries(rows: DataFrame, entry: Column | str, at: str, detail: Column | None = None, delivery_at: Column | None = None) -> DataFrame:
    return rows.select(
        "order_id", (F.lit(entry) if isinstance(entry, str) else entry).alias("entry"), F.col(at).alias("happened_at"),
        (F.lit(None) if detail is None else detail).cast("string").alias("detail"),
        (F.lit(None) if delivery_at is None else delivery_at).cast("timestamp_ntz").alias("delivery_at"))


def order_entries(orders: DataFrame, schedules: DataFrame, log: DataFrame, events: DataFrame) -> DataFrame:
    """What happened to each order of `orders`; `log` is the change log of bookings.

    An event belongs to the order whose id it names, white space at the ends and leading zeros aside, on any load.
    """
    known = orders.select("order_id")
    named = F.regexp_replace(F.regexp_replace("order_ref", r"^\s+|\s+$", ""), "^0+", "")
    tracked = events.dropDuplicates(["event_id"]).select(named.try_cast("bigint").alias("order_id"), named.alias("named"), "registered_at", "description")
    tracked = tracked.filter(F.col("order_id").cast("string") == F.col("named"))
    later = (_entries(schedules.distinct(), "booked", "created_at", delivery_at=F.col("delivery_at"))
             .unionByName(_entries(log, F.when(F.col("action") == F.lit("create"), "booked").otherwise("edited"), "changed_at",
                                   F.col("actor_name"), F.col("new_delivery_at")))
             .unionByName(_entries(tracked, "tracked", "registered_at", F.col("description"))))
    return (_entries(orders, "ordered", "ordered_at")
            .unionByName(_entries(orders.filter(F.col("invoiced_at").isNotNull()), "invoiced", "invoiced_at"))
            .unionByName(later.join(known, "order_id", "left_semi")))


def order_timeline(entries: DataFrame) -> DataFrame:
    """Number each order's entries by time and add the hours since the latest earlier one.

    Entries at the same time share a number. Those without a time have neither.
    """
    moments = entries.filter(F.col("happened_at").isNotNull()).groupBy("order_id", "happened_at").agg(F.count(F.lit(1)).alias("n"))
    line = (["order_id"], F.date_trunc("MONTH", "happened_at"), ["happened_at"])
    moments = lines.running_total(moments, *line, F.col("n"), "earlier", before=True)
    moments = lines.last_known(moments, *line, F.col("happened_at"), "previous", before=True)
    hours = F.timestamp_diff("MICROSECOND", F.col("previous"), F.col("happened_at")) / F.lit(3_600_000_000.0)
    return (entries.join(moments, ["order_id", "happened_at"], "left")
            .select("order_id", "entry", "happened_at", "detail", "delivery_at", (F.col("earlier") + 1).alias("step_no"),
                    hours.alias("hours_since_previous")))
