"""Each customer's deliveries grouped into the fewest visits, none later than planned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_bookings(schedules: DataFrame) -> DataFrame:
    """Per order its newest dated schedule row: order_id, delivery_at and created_at (of equals, the latest day)."""
    key = F.struct("created_at", "delivery_at")
    return (schedules.filter(F.col("delivery_at").isNotNull()).groupBy("order_id").agg(F.max(key).alias("newest"))
            .select("order_id", "newest.delivery_at", "newest.created_at"))


def visit_plan(schedules: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per booked order with the day of the visit that takes it and that visit's number of orders.

    The next visit is always on the earliest planned day left, and takes every order that may arrive by then. Which
    orders they are depends only on the first and last days they allow, so a customer's visits follow from its distinct
    days: at most as many as the calendar has, however many orders there are.
    """
    planned, ordered = F.to_date("delivery_at"), F.to_date("ordered_at")
    booked = (current_bookings(schedules).join(orders.select("order_id", "customer_id", "ordered_at"), "order_id")
              .select("order_id", "customer_id", planned.alias("planned_day"), F.least(F.date_add(ordered, 1), planned).alias("first_day")))
    days = booked.groupBy("customer_id", "first_day").agg(F.min("planned_day").alias("due"))
    # By first day: the order due soonest among those that open on each day. A visit is needed when one falls due.
    span = days.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("due", "first_day"))).alias("days"))
    never = F.lit("0001-01-01").cast("date")
    visits = F.aggregate("days", F.array(never), lambda made, d: F.when(
        d["first_day"] > F.element_at(made, -1), F.concat(made, F.array(d["due"]))).otherwise(made))
    plan = span.select("customer_id", F.slice(visits, 2, F.size("days")).alias("visits"))
    visited = (booked.join(plan, "customer_id")
               .withColumn("visit_day", F.element_at(F.filter("visits", lambda v: v >= F.col("first_day")), 1)).drop("visits"))
    sizes = visited.groupBy("customer_id", "visit_day").agg(F.count(F.lit(1)).alias("visit_orders"))
    return (visited.join(sizes, ["customer_id", "visit_day"])
            .select("order_id", "customer_id", "planned_day", "visit_day", "visit_orders"))
