"""A delivery day and hour for each order that waits, within its allowed days and what the crews can take.

Orders choose one after another, those with the earliest last day first, and each takes the earliest place left. Orders
with the same first and last day choose in a row and meet the same slots, so only their number matters: these groups
share out the places of whole periods, and each order then finds its slot from its position in its group. Groups and
periods are as many as the calendar has days with a change, however many orders wait.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.operators import capacity
from slotwise.operators.lines import running_total

_GROUP = ["first_day", "last_day"]
# Days in a period without end.
_ENDLESS = 1 << 40


def choosing_orders(waiting: DataFrame, today: dt.date) -> DataFrame:
    """Waiting orders with the days they may choose from now on and their `position` among those with the same days.

    Once the last day has come only staff can book the order, and they are bound by no last day.
    """
    tomorrow = F.lit(today + dt.timedelta(days=1))
    orders = waiting.select("order_id", "rep_id", "ordered_at", F.greatest("first_day", tomorrow).alias("first_day"),
                            F.when(F.col("last_day") > F.lit(today), F.col("last_day")).alias("last_day"))
    hour = F.struct(F.to_date("ordered_at"), F.hour("ordered_at"))
    return running_total(orders, _GROUP, hour, ["ordered_at", "order_id"], F.lit(1), "position", before=True)


def free_periods(groups: DataFrame, schedules: DataFrame, crews: DataFrame, today: dt.date) -> DataFrame:
    """Periods of days with equal places: their first day, and the places of a day up to each hour's end (`upto`).

    No group's allowed days begin or end within a period. The last period has no end.
    """
    booked = capacity.booked_slots(schedules.filter(F.to_date("delivery_at") > F.lit(today))).drop("bookings")
    starts = [groups.select("first_day"), groups.select(F.date_add("last_day", 1)), capacity.capacity_changes(crews).select("day"),
              booked.select(F.explode(F.array("planned_day", F.date_add("planned_day", 1))))]
    days = starts[0]
    for more in starts[1:]:
        days = days.union(more)
    days = days.toDF("planned_day").filter(F.col("planned_day") > F.lit(today)).distinct()
    slots = days.select("planned_day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("slot_hour"))
    slots = capacity.slot_capacity(slots.join(booked, ["planned_day", "slot_hour"], "left"), crews)
    places = F.greatest(F.col("capacity") - F.coalesce("orders", F.lit(0)), F.lit(0))
    hours = slots.groupBy("planned_day").agg(F.array_sort(F.collect_list(F.struct("slot_hour", places.alias("places")))).alias("hours"))
    upto = F.transform(F.sequence(F.lit(1), F.lit(24)), lambda n: F.aggregate(F.slice("hours", 1, n), F.lit(0).cast("long"), lambda s, h: s + h["places"]))
    return hours.select("planned_day", upto.alias("upto"))


def _share(groups: pd.DataFrame, periods: pd.DataFrame) -> Iterator[tuple]:
    """Which places each group takes: its days, the position of the first order, how many, the period and places used before."""
    periods = periods.sort_values("planned_day")
    starts, a_day = periods["planned_day"].tolist(), periods["a_day"].tolist()
    index = {day: i for i, day in enumerate(starts)}
    left = [n * (b - a).days for n, a, b in zip(a_day, starts, starts[1:])] + [a_day[-1] * _ENDLESS]
    total, onward = left[:], list(range(1, len(left) + 1))
    for first, last, n in groups.sort_values(_GROUP[::-1], na_position="last")[[*_GROUP, "n"]].itertuples(index=False):
        last = None if pd.isna(last) else last
        position, i, full = 0, index[first], []
        while position < n and i < len(left) and (last is None or starts[i] <= last):
            if taken := min(left[i], n - position):
                yield first, last, position, taken, starts[i], total[i] - left[i]
                left[i] -= taken
                position += taken
            if not left[i]:
                full.append(i)
                i = onward[i]
        for j in full:  # later groups step over the periods that are full by now
            onward[j] = i


def delivery_slot_plan(orders: DataFrame, schedules: DataFrame, crews: DataFrame, today: dt.date) -> DataFrame:
    """One row per order of `choosing_orders` with the day and hour proposed for it, null where no place is left."""
    groups = orders.groupBy(*_GROUP).agg(F.count(F.lit(1)).alias("n"))
    periods = free_periods(groups, schedules, crews, today)
    schema = "first_day date, last_day date, position long, taken long, planned_day date, used long"

    def share(groups: pd.DataFrame, periods: pd.DataFrame) -> pd.DataFrame:
        rows = _share(groups, periods) if len(groups) else []
        return pd.DataFrame(rows, columns=["first_day", "last_day", "position", "taken", "planned_day", "used"])

    everything = F.lit(0).alias("all")
    sizes = periods.select("planned_day", F.element_at("upto", -1).alias("a_day"))
    shares = groups.groupBy(everything).cogroup(sizes.groupBy(everything)).applyInPandas(share, schema)
    shares = (shares.join(periods, "planned_day").groupBy(F.col("first_day").alias("from_day"), F.col("last_day").alias("to_day"))
              .agg(F.array_sort(F.collect_list(F.struct("position", "taken", "planned_day", "used", "upto"))).alias("shares")))
    own = (F.col("first_day") == F.col("from_day")) & F.col("last_day").eqNullSafe(F.col("to_day"))
    covers = lambda s: (s["position"] <= F.col("position")) & (F.col("position") < s["position"] + s["taken"])
    found = orders.join(shares, own, "left").select("order_id", "rep_id", "position", F.get(F.filter("shares", covers), F.lit(0)).alias("s"))
    place = F.col("s.used") + F.col("position") - F.col("s.position")
    a_day = F.element_at("s.upto", -1)
    found = found.select("order_id", "rep_id", "s", ((place - place % a_day) / a_day).cast("int").alias("days"), (place % a_day).alias("place"))
    hour = F.size(F.filter("s.upto", lambda n: n <= F.col("place")))
    return found.select("order_id", "rep_id", F.date_add("s.planned_day", F.col("days")).alias("planned_day"),
                        F.when(F.col("s").isNotNull(), hour).cast("int").alias("slot_hour"))
