"""All booking requests applied in order, against a plain model that takes one request after another.

The requests are made up for the tests: every kind, short lists over a few orders (some repeated or unknown), bad
times and dates, blackout hours, and ties in the time of submission.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from slotwise.operators import listings
from slotwise.plans import bookings
from slotwise.sources.tables import Tables

from conftest import write_tables

D = dt.datetime
N_ORDERS = 9
REPS = [(5, "Ana", None, 0, None)]
EMPLOYEES = [(70, "bia", True, "A")]


def orders():
    return [(i, i + 1000, 120502 if i == 4 else 1, 5, 9120, D(2026, 3, 1 + i % 3), "F" if i % 2 else "L", D(2026, 3, 4) if i % 4 == 1 else None,
             None, 100) for i in range(1, N_ORDERS + 1)]


def start_rows():
    return [(1, D(2026, 3, 5), None, None, "x", "ENTREGUE", D(2026, 3, 2), None), (1, D(2026, 3, 6), None, None, None, "CONFIRMADO", D(2026, 3, 2), None),
            (2, None, None, None, None, "CONFIRMADO", D(2026, 3, 2), None), (99, D(2026, 3, 5), None, None, None, "CONFIRMADO", D(2026, 3, 2), None),
            (3, D(2026, 3, 7), None, None, None, "CONFIRMADO", D(2026, 3, 2), None), (3, D(2026, 3, 7), None, None, None, "CONFIRMADO", D(2026, 3, 2), None)]


def random_requests(rng, n):
    out = []
    for rid in range(1, n + 1):
        kind = rng.choice(["create", "bulk_create", "edit", "bulk_edit"])
        known = [*range(1, N_ORDERS + 1), 99] if rng.random() < 0.9 else [3, 50]
        ids = [rng.choice(known) for _ in range(1 if kind in ("create", "edit") and rng.random() < 0.9 else rng.randint(1, 3))]
        text = rng.choice(["", "1,x"]) if rng.random() < 0.05 else ",".join(map(str, ids))
        day = rng.choice([f"2026-03-{rng.randint(2, 14):02d}"] * 12 + ["2026-02-30", " "])
        at = D(2026, 3, 2 + rng.randint(0, 2), rng.choice([9, 11, 18])) + dt.timedelta(minutes=rng.randint(0, 4))
        out.append((rid, kind, text, day, rng.choice(["08:00"] * 8 + ["31:00"]), "12:00", rng.choice([None, "", " ", "n"]), rng.random() < 0.4,
                    rng.choice(["5", "70", "carla", None]), at, None))
    return out + rng.sample(out, n // 5)


def serial(requests):
    """Schedules and change log after taking the requests one by one."""
    facts = {o[0]: o for o in orders()}
    table, log = [list(r) for r in start_rows()], []
    for rid, kind, text, day, start, end, note, admin, actor, at, _ in sorted({r[0]: r for r in requests}.values(), key=lambda r: (r[9], r[0])):
        tokens = [t.strip() for t in text.split(",") if t.strip()]
        if not tokens or not all(t.isdigit() for t in tokens) or kind == "edit" and len(tokens) > 1 or day == " " or day == "2026-02-30":
            continue
        day, creates = D.fromisoformat(day), "create" in kind
        if creates and at.hour == 18:
            continue

        def allowed(i):
            if i not in facts:
                return False
            _, _, customer, _, _, ordered, state, invoiced, *_ = facts[i]
            base = invoiced if creates and state == "F" and invoiced else ordered
            early = day <= ordered if creates else not admin and day <= ordered
            late = day > base + dt.timedelta(days=6) and not admin and not (creates and customer == 120502)
            return not early and not late

        held = lambda i: [r for r in table if r[0] == i]
        values = [day, day + dt.timedelta(hours=8), day + dt.timedelta(hours=12), note or None]
        name = None if actor is None else "Ana" if actor == "5" and not admin else "bia" if actor == "70" else actor
        if start == "31:00":
            continue
        ids = [int(t) for t in tokens]
        if creates:
            for i in ids:
                if allowed(i) and not held(i):
                    table.append([i, *values, "CONFIRMADO", at, None])
                    log.append((rid, i, "create", at, name, None, day))
        elif all(held(i) and allowed(i) for i in ids):
            for i in sorted(set(ids)):
                log.append((rid, i, "edit", at, name, max((r[1] for r in held(i) if r[1]), default=None), day))
                for r in held(i):
                    r[1:5] = values
    return sorted(map(str, map(tuple, table))), sorted(map(str, log))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_same_as_one_by_one(spark, tmp_path, seed):
    requests = random_requests(random.Random(seed), 120)
    base = write_tables(spark, str(tmp_path / "t"), sales_orders=orders(), customers=[(1, "C"), (120502, "D")], reps=REPS, employees=EMPLOYEES,
                        schedule_requests=requests, schedules=start_rows())
    table, log = serial(requests)
    assert len(log) > 10 and {"create", "edit"} == {x.split("'")[1] for x in log}
    final = bookings.booked_schedules(spark, base, out_dir=str(tmp_path / "o"))
    assert sorted(str(tuple(r)) for r in final.collect()) == table
    assert sorted(str(tuple(r)) for r in bookings.schedule_change_log(spark, base).collect()) == log


def test_listings_read_the_new_table(spark, tmp_path):
    request = (1, "create", "5", "2026-03-06", "08:00", "12:00", None, True, "5", D(2026, 3, 3, 9), None)
    base = write_tables(spark, str(tmp_path / "t"), sales_orders=orders(), customers=[(1, "C"), (120502, "D")], schedule_requests=[request])
    t = Tables(spark, base)
    waiting = lambda schedules: {r.order_id for r in listings.pending_orders(t.sales_orders, t.customers, schedules).collect()}
    assert waiting(t.schedules) - waiting(bookings.booked_schedules(spark, base, out_dir=str(tmp_path / "o"))) == {5}
