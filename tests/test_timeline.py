"""An order's story from a few rows made up for the test."""

from __future__ import annotations

import datetime as dt

from slotwise.plans import bookings

from conftest import write_tables

D = dt.datetime


def test_story_of_two_orders(spark, tmp_path):
    orders = [(12, 1, 1, 5, 1, D(2026, 3, 1), "F", D(2026, 3, 2), 9, 100), (120, 2, 1, 5, 1, D(2026, 3, 1), "L", None, None, 100)]
    booked = (12, D(2026, 3, 4), None, None, None, "CONFIRMADO", D(2026, 3, 2), None)
    requests = [(1, "edit", "12", "2026-03-05", "8:00", "9:00", None, True, "carla", D(2026, 3, 2, 12), None),
                (2, "create", "120", "2026-03-06", "8:00", "9:00", None, True, None, D(2026, 3, 3, 9), None)]
    events = [(1, "0012 ", "7", 1, "on its way", D(2026, 3, 3)), (1, "0012 ", "7", 1, "on its way", D(2026, 3, 3)), (2, "12", "8", 7, None, None),
              (3, "12x", "7", 1, "other", D(2026, 3, 3)), (4, "999", "7", 1, "other", D(2026, 3, 3))]
    base = write_tables(spark, str(tmp_path / "t"), sales_orders=orders, customers=[(1, "C")], schedules=[booked, booked], schedule_requests=requests + requests[:1],
                        tracking_events=events)
    got = sorted((tuple(r) for r in bookings.order_timeline(spark, base).collect()), key=str)
    assert got == sorted([
        (12, "ordered", D(2026, 3, 1), None, None, 1, None), (12, "invoiced", D(2026, 3, 2), None, None, 2, 24.0),
        (12, "booked", D(2026, 3, 2), None, D(2026, 3, 4), 2, 24.0), (12, "edited", D(2026, 3, 2, 12), "carla", D(2026, 3, 5), 4, 12.0),
        (12, "tracked", D(2026, 3, 3), "on its way", None, 5, 12.0), (12, "tracked", None, None, None, None, None),
        (120, "ordered", D(2026, 3, 1), None, None, 1, None), (120, "booked", D(2026, 3, 3, 9), None, D(2026, 3, 6), 2, 57.0)], key=str)
