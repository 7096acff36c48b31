"""Slots, visits, risk, lines and releases on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from slotwise.operators import capacity, guessing, lines, loads, risk, visit_plan
from slotwise.plans import bookings
from slotwise.sources import releases
from slotwise.sources.tables import SCHEMAS, Tables

D, DAY = dt.datetime, dt.date


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_capacity_of_overlapping_open_and_empty_periods(spark):
    crews = [(1, 8, 2, DAY(2026, 1, 1), DAY(2026, 1, 3)), (2, 8, 3, DAY(2026, 1, 3), None), (3, 8, None, DAY(2026, 1, 1), None),
             (4, 8, 9, DAY(2026, 1, 5), DAY(2026, 1, 4)), (5, 9, 4, DAY(2026, 1, 2), DAY(2026, 1, 2))]
    slots = [(DAY(2025, 12, 31), 8), *[(DAY(2026, 1, d), 8) for d in (1, 3, 4, 9)], *[(DAY(2026, 1, d), 9) for d in (1, 2, 3)], (DAY(2026, 1, 1), 10)]
    found = capacity.slot_capacity(spark.createDataFrame(slots, "planned_day date, slot_hour int"), frame(spark, "slot_capacity", crews)).collect()
    assert {(r.planned_day, r.slot_hour): r.capacity for r in found} == dict(zip(slots, [0, 2, 5, 3, 3, 0, 4, 0, 0]))


def test_running_values_equal_one_long_line(spark):
    rng = random.Random(2)
    rows = [(rng.choice([None, "a", "b"]), i, rng.randint(0, 60), rng.choice([None, 1, 5])) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, id int, t int, v int")
    for before in (False, True):
        out = lines.last_known(df, ["k"], F.floor(F.col("t") / 7), ["t", "id"], F.col("v"), "last", before)
        out = lines.running_total(out, ["k"], F.floor(F.col("t") / 5), ["t", "id"], F.col("v"), "total", before)
        got = {r.id: (r.last, r.total) for r in out.collect()}
        seen = {None: [], "a": [], "b": []}
        for k, i, t, v in sorted(rows, key=lambda r: (r[2], r[1])):
            known = [x for x in seen[k] + ([] if before else [v]) if x is not None]
            assert got[i] == (known[-1] if known else None, sum(known))
            seen[k].append(v)


def test_sliding_counts_across_midnight(spark):
    rng = random.Random(3)
    start, span = D(2026, 1, 1, 23, 30), dt.timedelta(minutes=10)
    rows = [("x", start + dt.timedelta(seconds=60 * rng.randint(0, 70))) for _ in range(150)] + [("y", start), ("y", start + span), ("y", start + span * 2 - dt.timedelta(microseconds=1))]
    found = guessing.sliding_counts(spark.createDataFrame(rows, "s string, ts timestamp_ntz"), ["s"], span).collect()
    assert sum(r.n for r in found) == len(rows)
    for r in found:
        assert r.tally == sum(s == r.s and r.ts - span < t <= r.ts for s, t in rows)


def test_stops_of_a_load(spark):
    events = [(1, "a", "L", 1, None, D(2026, 1, 2)), (2, "b", "L", 1, None, D(2026, 1, 1, 12)), *[(3 + i, o, "L", 7, None, D(2026, 1, d)) for i, (o, d) in enumerate(
        [("a", 3), ("b", 3), ("c", 5), ("d", 1)])], (9, "a", "M", 7, None, D(2026, 1, 3)), (10, "z", "L", 7, None, None)]
    got = {(r.load_ref, r.order_ref): (r.hours_to_delivery, r.stop_no, r.load_hours) for r in loads.load_route_delay(frame(spark, "tracking_events", events)).collect()}
    assert got == {("L", "a"): (36.0, 2, 84.0), ("L", "b"): (36.0, 2, 84.0), ("L", "c"): (84.0, 4, 84.0), ("L", "d"): (-12.0, 1, 84.0), ("M", "a"): (None, 1, None)}


def test_fewest_visits(spark):
    rng, first = random.Random(6), D(2026, 1, 1)
    orders = [(i, i, rng.randint(1, 12), 1, 1, first + dt.timedelta(days=rng.randint(0, 12)), "L", None, None, 1) for i in range(150)]
    booked = [(o[0], o[5] + dt.timedelta(days=rng.randint(-1, 6)), None, None, None, "CONFIRMADO", first, None) for o in orders if o[0] % 9]
    rows = visit_plan.visit_plan(frame(spark, "schedules", booked + booked[:20] + [(999, first, None, None, None, "x", first, None)]), frame(spark, "sales_orders", orders)).collect()
    left = {}
    for s in booked:
        left.setdefault(orders[s[0]][2], []).append((s[1], min(s[1], orders[s[0]][5] + dt.timedelta(days=1)), s[0]))
    want = {}
    for customer, own in left.items():  # visit after visit, as a planner would
        while own:
            day = min(own)[0]
            taken = [o for o in own if o[1] <= day]
            want |= {o[2]: (customer, o[0].date(), day.date(), len(taken)) for o in taken}
            own = [o for o in own if o[1] > day]
    assert {r.order_id: tuple(r)[1:] for r in rows} == want and len(rows) == len(want)


def test_late_risk_beats_the_constant_guess(spark):
    t, split = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")), DAY(2026, 1, 1)
    chances = risk.late_delivery_risk(t.schedules, t.sales_orders, t.tracking_events, split)
    known = risk.booking_outcomes(t.schedules, t.sales_orders, t.tracking_events)
    past = known.filter("ordered_at < '2026-01-01' and delivered_at < '2026-01-01'").agg(F.avg("late")).first()[0]
    row = chances.join(known.select("order_id", "late"), "order_id").agg(
        F.count("late"), F.avg((F.col("late_risk") - F.col("late")) ** 2), F.avg((F.lit(past) - F.col("late")) ** 2), F.count_if(F.col("late_risk").isNull())).first()
    assert row[0] > 1000 and row[1] <= 0.7 * row[2] and row[3] == 0
    nothing = risk.late_delivery_risk(t.schedules, t.sales_orders, t.tracking_events.limit(0), split)
    assert {r.late_risk for r in nothing.select("late_risk").distinct().collect()} == {0.5}


def test_releases_switch_whole(spark, tmp_path, sf_small):
    root = str(tmp_path / "r")
    with pytest.raises(FileNotFoundError):
        releases.read_release(spark, root)
    releases.publish_release(spark, root, {"a": spark.range(1), "b": spark.range(2)})
    old = releases.read_release(spark, root)
    broken = spark.range(3).select(F.raise_error(F.lit("stopped on purpose")).alias("id"))
    with pytest.raises(Exception, match="stopped on purpose"):
        releases.publish_release(spark, root, {"a": spark.range(9), "b": broken})
    assert {n: df.count() for n, df in releases.read_release(spark, root).items()} == {"a": 1, "b": 2}
    releases.publish_release(spark, root, {"a": spark.range(5), "b": spark.range(6)})
    assert {n: df.count() for n, df in releases.read_release(spark, root).items()} == {"a": 5, "b": 6} and old["b"].count() == 2


def test_nightly_publish_agrees_with_its_listings(spark, tmp_path, sf_small):
    root = str(tmp_path / "n")
    rows = {r.rep_id: r for r in bookings.nightly_publish(spark, sf_small, root).collect()}
    tables = releases.read_release(spark, root)
    assert rows[None].pending_rows == tables["pending_orders"].count() == sum(r.pending_rows for i, r in rows.items() if i)
    assert rows[None].delivery_rows == tables["confirmed_deliveries"].count() > 0
    assert tables["pending_orders"].join(tables["schedules"], "order_id", "left_semi").count() == 0
    assert len(rows) == Tables(spark, sf_small).reps.count() + 1
