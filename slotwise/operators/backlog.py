"""Orders that wait for a booking: their last bookable day, and how many waited on each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.times import wall_clock
from slotwise.operators import listings
from slotwise.operators import requests as rq
from slotwise.policy import DEFAULT_POLICY, Policy


def last_bookable_day(policy: Policy = DEFAULT_POLICY) -> Column:
    """Last delivery day that a rep may choose, from the columns of `order_facts`; null where there is no limit."""
    return F.when(~F.col("customer_id").isin(*policy.exempt_customers), F.date_add("base_day", policy.max_lead_days))


def waiting_orders(orders: DataFrame, customers: DataFrame, schedules: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The pending list with each order's time and its first and last bookable day."""
    waiting = listings.pending_orders(orders, customers, schedules, policy).select("order_id")
    facts = rq.order_facts(orders).join(orders.select("order_id", "rep_id"), "order_id")
    return facts.join(waiting, "order_id", "left_semi").select(
        "order_id", "rep_id", "customer_id", F.col("order_ordered_at").alias("ordered_at"),
        F.date_add("order_day", 1).alias("first_day"), last_bookable_day(policy).alias("last_day"))


def booking_deadlines(orders: DataFrame, customers: DataFrame, schedules: DataFrame, as_of: dt.datetime,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The pending list with each order's first and last bookable day and the days left until the last one."""
    return waiting_orders(orders, customers, schedules, policy).select(
        "order_id", "rep_id", "customer_id", "first_day", "last_day", F.date_diff("last_day", F.lit(as_of.date())).alias("days_left"))


def backlog_history(orders: DataFrame, schedules: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per scope and day with new or newly booked orders: their numbers, and how many wait and are overdue at its end.

    An order waits from its order day until the day of its first schedule row. Each order adds a few changes to daily
    counts; the running sums over them are at most as long as the calendar.
    """
    first = schedules.groupBy("order_id").agg(F.to_date(F.min("created_at")).alias("first_day"))
    orders = orders.filter(F.col("ordered_at") >= wall_clock(policy.cutoff))
    facts = (rq.order_facts(orders).join(orders.select("order_id", "rep_id"), "order_id").join(first, "order_id", "left")
             .select("rep_id", "order_day", F.greatest("first_day", "order_day").alias("greater"), "first_day", last_bookable_day(policy).alias("last_day")))
    booked = F.when(F.col("first_day").isNotNull(), F.col("greater"))
    late = F.greatest(F.date_add("last_day", 1), F.col("order_day"))
    becomes_late = F.col("last_day").isNotNull() & (booked.isNull() | (late < booked))

    def change(day: Column, new: int = 0, done: int = 0, late: int = 0) -> Column:
        return F.struct(day.alias("day"), *[F.lit(n).alias(name) for n, name in ((new, "new"), (done, "done"), (late, "late"))])

    steps = F.array(change(F.col("order_day"), new=1), change(booked, done=1), change(F.when(becomes_late, late), late=1),
                    change(F.when(becomes_late, booked), late=-1))
    daily = (facts.select("rep_id", F.inline(steps)).filter(F.col("day").isNotNull()).groupBy("rep_id", "day")
             .agg(*[F.sum(c).alias(c) for c in ("new", "done", "late")]))
    everyone = daily.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("new", "done", "late")]).withColumn("rep_id", F.lit(None).cast("long"))
    upto = Window.partitionBy("rep_id").orderBy("day")
    return (daily.unionByName(everyone)
            .select("rep_id", "day", F.col("new").alias("new_orders"), F.col("done").alias("booked_orders"),
                    F.sum(F.col("new") - F.col("done")).over(upto).alias("waiting"), F.sum("late").over(upto).alias("overdue"))
            .filter((F.col("new_orders") > 0) | (F.col("booked_orders") > 0)))
