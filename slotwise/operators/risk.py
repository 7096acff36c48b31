"""The chance that a booked delivery arrives after its planned day, learnt from earlier deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.times import wall_clock
from slotwise.operators import tracking
from slotwise.operators.visit_plan import current_bookings
from slotwise.policy import DEFAULT_POLICY, Policy

# Days beyond which more time makes no difference.
LONGEST_DAYS = 10


def _one_of(value: Column, low: int, high: int) -> list[Column]:
    """1.0 for the number that `value` is (or, outside the range, is nearest to), 0.0 for the others."""
    near = F.greatest(F.lit(low), F.least(F.lit(high), value))
    return [(near == i).cast("double") for i in range(low, high + 1)]


def features() -> Column:
    """What is known when a delivery is booked: days since the order, days from booking to delivery, and the weekday."""
    lead = F.date_diff(F.to_date("delivery_at"), F.to_date("ordered_at"))
    notice = F.date_diff(F.to_date("delivery_at"), F.to_date("created_at"))
    return array_to_vector(F.array(*_one_of(lead, -1, LONGEST_DAYS), *_one_of(notice, -1, LONGEST_DAYS), *_one_of(F.weekday("delivery_at"), 0, 6)))


def booking_outcomes(schedules: DataFrame, orders: DataFrame, events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each order's current booking with `delivered_at` and `late`: 1.0, 0.0 or, while undelivered, null."""
    booked = current_bookings(schedules).join(orders.select("order_id", "load_id", "ordered_at"), "order_id")
    booked = tracking.match_orders(booked, tracking.delivered_at(events, policy))
    return booked.withColumn("late", (F.to_date("delivered_at") > F.to_date("delivery_at")).cast("double"))


def late_delivery_risk(schedules: DataFrame, orders: DataFrame, events: DataFrame, split: dt.date,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The chance of a late delivery for every booking of an order placed since `split`.

    The model learns from orders placed and delivered before `split`. Without any, every chance is one half.
    """
    known = booking_outcomes(schedules, orders, events, policy)
    before = wall_clock(split)
    past = known.filter((F.col("ordered_at") < before) & (F.col("delivered_at") < before)).select(features().alias("features"), "late")
    booked = current_bookings(schedules).join(orders.filter(F.col("ordered_at") >= before).select("order_id", "ordered_at"), "order_id")
    if past.isEmpty():
        return booked.select("order_id", "delivery_at", F.lit(0.5).alias("late_risk"))
    model = LogisticRegression(labelCol="late", regParam=1e-4, maxIter=50).fit(past)
    scored = model.transform(booked.select("order_id", "delivery_at", features().alias("features")))
    return scored.select("order_id", "delivery_at", vector_to_array("probability")[1].alias("late_risk"))
