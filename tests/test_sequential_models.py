"""Set-based booking rules agree with a plain one-request-at-a-time model on random requests.

The requests are made up for the tests: random id lists over a few orders, some repeated, some
unknown, some with a bad slot time, submitted at random times (ties broken by request id).
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from slotwise.plans import scheduling

from conftest import write_tables

D = dt.datetime
N_ORDERS = 12


def orders():
    return [(i, i + 1000, 1, 1, 9120, D(2026, 3, 2), "L", None, None, 100) for i in range(1, N_ORDERS + 1)]


def random_requests(rng, kind, n):
    out = []
    for rid in range(1, n + 1):
        ids = [rng.randint(1, N_ORDERS + 2) for _ in range(rng.randint(1, 4))]
        start = "08:00" if rng.random() > 0.2 else "31:00"
        at = D(2026, 3, 2, 9) + dt.timedelta(minutes=rng.randint(0, 40))
        out.append((rid, kind, ",".join(map(str, ids)), "2026-03-04", start, "12:00", None, False, "1", at, None))
    return out


def parse(r):
    return [int(x) for x in r[2].split(",")]


def serial_bulk(requests, booked0):
    """Batches one after another; each sees the orders written by earlier accepted batches."""
    booked = set(booked0)
    out = {}
    for r in sorted(requests, key=lambda r: (r[9], r[0])):
        ids = parse(r)
        if any(i > N_ORDERS for i in ids):
            out[r[0]] = ("order_not_found", [])
        elif any(i in booked for i in ids):
            out[r[0]] = ("already_scheduled", [])
        elif r[4] == "31:00":
            out[r[0]] = ("bad_time", [])
        else:
            booked.update(ids)
            out[r[0]] = ("accepted", sorted(set(ids)))
    return out


def serial_items(requests, booked0):
    """Items one after another: an item books its order unless it is already booked."""
    booked = set(booked0)
    out = {}
    items = [(r[9], r[0], pos, oid, r[4]) for r in requests for pos, oid in enumerate(parse(r), start=1)]
    for at, rid, pos, oid, start in sorted(items):
        if oid > N_ORDERS:
            out[(rid, pos)] = "order_not_found"
        elif oid in booked:
            out[(rid, pos)] = "already_scheduled"
        elif start == "31:00":
            out[(rid, pos)] = "bad_time"
        else:
            booked.add(oid)
            out[(rid, pos)] = "accepted"
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_serial_replay_matches_serial_model(spark, tmp_path, seed):
    rng = random.Random(seed)
    requests = random_requests(rng, "bulk_create", 25)
    booked0 = {1, 2}
    schedules = [(i, D(2026, 3, 5), None, None, None, "CONFIRMADO", D(2026, 3, 2), None) for i in booked0]
    base = write_tables(spark, str(tmp_path / "t"), sales_orders=orders(), customers=[(1, "C")],
                        schedule_requests=requests, schedules=schedules)
    got = {r.request_id: (r.reason, r.written_ids) for r in
           scheduling.bulk_create_serial_replay(spark, base, out_dir=str(tmp_path / "o")).collect()}
    assert got == serial_bulk(requests, booked0)


@pytest.mark.parametrize("seed", [4, 5])
def test_best_effort_items_match_serial_model(spark, tmp_path, seed):
    rng = random.Random(seed)
    requests = random_requests(rng, "bulk_create", 25)
    base = write_tables(spark, str(tmp_path / "t"), sales_orders=orders(), customers=[(1, "C")],
                        schedule_requests=requests,
                        schedules=[(3, None, None, None, None, "CONFIRMADO", D(2026, 3, 2), None)])
    got = {(r.request_id, r.position): r.reason for r in
           scheduling.schedule_create_requests(spark, base, out_dir=str(tmp_path / "o")).collect()}
    assert got == serial_items(requests, {3})
