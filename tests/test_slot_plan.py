"""The slot plan against orders that choose one after another, on random small tables made up for the test."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest

from slotwise.plans import bookings
from slotwise.policy import Policy

from conftest import write_tables

DAY, TODAY = dt.timedelta(days=1), dt.datetime(2026, 3, 10, 9)


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    at = lambda a, b: TODAY + DAY * rng.randint(a, b) + dt.timedelta(hours=rng.randint(0, 9))
    orders = []
    for i in range(160):
        ordered, state = at(-9, 8 if seed else 0), rng.choice("FFP")
        invoiced = rng.choice([None, ordered + DAY * rng.randint(-9, 6)])
        orders.append((i, i, 120502 if rng.random() < 0.1 else rng.randint(1, 9), rng.randint(1, 5), 1, ordered, state, invoiced, None, 1))
    booked = []
    for i in range(0, 60):
        day = at(-2, 9).replace(hour=0)
        start = rng.choice([None, day.replace(hour=rng.randint(7, 10))])
        booked.append((rng.choice([i, 1000 + i]), rng.choice([None, day, day, day]), start, None, None, "CONFIRMADO", TODAY - DAY, None))
    crews = [(i, rng.randint(7, 10), rng.choice([None, 0, 1, 2, 3]), (TODAY + DAY * rng.randint(-20, 12)).date(),
              None if i == 3 and seed % 2 else (TODAY + DAY * rng.randint(-5, 25)).date()) for i in range(14)]
    if seed % 2:
        crews.append((99, 8, 1, TODAY.date(), None))
    return {"sales_orders": orders, "customers": [(c, None) for c in [*range(1, 9), 120502]], "schedules": booked + booked[:9],
            "slot_capacity": crews}


def choose_in_turn(data: dict[str, list[tuple]]) -> dict[int, tuple]:
    today, booked = TODAY.date(), {s[0] for s in data["schedules"]}
    taken, known = collections.defaultdict(set), {c[0] for c in data["customers"]}
    for s in data["schedules"]:
        if s[1] and s[2]:
            taken[s[1].date(), s[2].hour].add(s[0])
    queue = []
    for o in data["sales_orders"]:
        if o[0] not in booked and o[2] in known:
            base = o[7] if o[6] == "F" and o[7] else o[5]
            last = base.date() + 6 * DAY if o[2] != 120502 else None
            queue.append((last if last and last > today else dt.date.max, o[5], o[0]))
    plan = {}
    for last, ordered, order in sorted(queue):
        day = max(today, ordered.date()) + DAY
        plan[order] = None, None
        while day <= min(last, today + 400 * DAY) and plan[order][0] is None:
            for hour in range(24):
                places = sum(c[2] or 0 for c in data["slot_capacity"] if c[1] == hour and c[3] <= day and (c[4] is None or c[4] >= day))
                if len(taken[day, hour]) < places:
                    taken[day, hour].add(order)
                    plan[order] = day, hour
                    break
            day += DAY
    return plan


@pytest.mark.parametrize("seed", range(5))
def test_equals_orders_choosing_in_turn(spark, tmp_path, seed):
    data = tables(seed)
    rows = bookings.delivery_slot_plan(spark, write_tables(spark, str(tmp_path), **data), Policy(as_of=TODAY)).collect()
    want = choose_in_turn(data)
    assert {r.order_id: (r.planned_day, r.slot_hour) for r in rows} == want and len(rows) == len(want)


@pytest.mark.parametrize("empty", ["sales_orders", "slot_capacity"])
def test_without_orders_or_crews(spark, tmp_path, empty):
    data = tables(1) | {empty: []}
    rows = bookings.delivery_slot_plan(spark, write_tables(spark, str(tmp_path), **data), Policy(as_of=TODAY)).collect()
    assert bool(rows) == (empty != "sales_orders") and all(r.planned_day is None and r.slot_hour is None for r in rows)
