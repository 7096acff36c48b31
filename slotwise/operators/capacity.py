"""Booked orders per delivery slot against what the crews can take."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def booked_slots(schedules: DataFrame) -> DataFrame:
    """Schedule rows and distinct orders per planned day and slot hour; rows without a day or slot start are left out."""
    dated = schedules.filter(F.col("delivery_at").isNotNull() & F.col("slot_start").isNotNull())
    return (dated.groupBy(F.to_date("delivery_at").alias("planned_day"), F.hour("slot_start").alias("slot_hour"))
            .agg(F.count(F.lit(1)).alias("bookings"), F.countDistinct("order_id").alias("orders")))


def capacity_changes(crews: DataFrame) -> DataFrame:
    """By how much the capacity of an hour changes on a day, as crews begin and end their periods.

    A period that ends before it begins never counts; one without an end only begins.
    """
    valid = crews.filter(F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("valid_from")))
    orders = F.coalesce(F.col("max_orders"), F.lit(0)).cast("long")
    points = F.array(F.struct(F.col("valid_from").alias("day"), orders.alias("change")),
                     F.struct(F.date_add("valid_to", 1).alias("day"), (-orders).alias("change")))
    return (valid.select("slot_hour", F.inline(points)).filter(F.col("day").isNotNull())
            .groupBy("slot_hour", "day").agg(F.sum("change").alias("change")))


def slot_capacity(slots: DataFrame, crews: DataFrame) -> DataFrame:
    """Add `capacity`, the sum over all crews valid on the slot's day, to rows with planned_day and slot_hour.

    The capacity of an hour on a day is the sum of its changes up to then, so no slot is compared with periods.
    Both sides hold at most one row per hour and day: a window over one hour is as long as the calendar.
    """
    changes = capacity_changes(crews).withColumnRenamed("day", "planned_day")
    upto = Window.partitionBy("slot_hour").orderBy("planned_day")
    both = slots.withColumn("is_slot", F.lit(True)).join(changes, ["slot_hour", "planned_day"], "full")
    return (both.withColumn("capacity", F.coalesce(F.sum("change").over(upto), F.lit(0)).cast("long"))
            .filter(F.col("is_slot")).drop("is_slot", "change"))


def slot_capacity_check(schedules: DataFrame, crews: DataFrame) -> DataFrame:
    slots = slot_capacity(booked_slots(schedules), crews)
    return slots.select("planned_day", "slot_hour", "bookings", "orders", "capacity",
                        (F.col("capacity") - F.col("orders")).alias("free_orders"),
                        (F.col("orders") > F.col("capacity")).alias("overbooked"))
