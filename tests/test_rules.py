"""Hand-made boundary cases for the booking rules, listings, metrics and text cleaning.

All names, phones and requests below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from slotwise.operators import listings
from slotwise.operators import requests as rq
from slotwise.plans import activity, contacts, dashboard, reports, scheduling, tracking
from slotwise.policy import Policy
from slotwise.sources.tables import SCHEMAS, Tables

from conftest import write_tables

D = dt.datetime
DAY0 = D(2026, 3, 2)


def order(oid, customer=1, rep=1, sup=9120, at=DAY0, state="L", invoiced=None, load=100):
    return (oid, oid + 1000, customer, rep, sup, at, state, invoiced, None, load)


def req(rid, ids, day="2026-03-03", start="08:00", end="12:00", note="n", admin=False, kind="create",
        at=D(2026, 3, 2, 10, 0), actor="1"):
    return (rid, kind, ids, day, start, end, note, admin, actor, at, None)


def sched(oid, delivery=D(2026, 3, 5), start=None, end=None, note=None, status="CONFIRMADO",
          created=D(2026, 3, 2, 9), copy=None):
    return (oid, delivery, start, end, note, status, created, copy)


def create_reasons(spark, tmp_path, orders, requests, schedules=(), customers=((1, "C"),)):
    base = write_tables(spark, str(tmp_path / "t"), sales_orders=list(orders), schedule_requests=list(requests),
                        schedules=list(schedules), customers=list(customers))
    out = scheduling.schedule_create_requests(spark, base, out_dir=str(tmp_path / "out"))
    return {(r.request_id, r.position): r.reason for r in out.collect()}, base


def test_blackout_edges(spark, tmp_path):
    times = [D(2026, 3, 2, 17, 19, 59), D(2026, 3, 2, 17, 20), D(2026, 3, 2, 19, 59, 59), D(2026, 3, 2, 20, 0)]
    got, _ = create_reasons(spark, tmp_path, [order(i) for i in range(1, 5)],
                            [req(i, str(i), at=t) for i, t in enumerate(times, start=1)])
    assert [got[(i, 1)] for i in range(1, 5)] == ["accepted", "blackout", "blackout", "accepted"]


def test_create_date_window(spark, tmp_path):
    days = ["2026-03-02", "2026-03-03", "2026-03-08", "2026-03-09"]
    got, _ = create_reasons(spark, tmp_path, [order(i) for i in range(1, 5)],
                            [req(i, str(i), day=d) for i, d in enumerate(days, start=1)])
    assert [got[(i, 1)] for i in range(1, 5)] == ["too_early", "accepted", "accepted", "too_late"]


def test_admin_and_exempt_customer(spark, tmp_path):
    orders = [order(1), order(2), order(3, customer=120502), order(4, customer=120502)]
    requests = [req(1, "1", day="2026-03-02", admin=True), req(2, "2", day="2026-04-30", admin=True),
                req(3, "3", day="2026-03-02"), req(4, "4", day="2026-04-30")]
    got, _ = create_reasons(spark, tmp_path, orders, requests, customers=[(1, "C"), (120502, "X")])
    assert [got[(i, 1)] for i in range(1, 5)] == ["too_early", "accepted", "too_early", "accepted"]


def test_invoice_day_is_the_base(spark, tmp_path):
    orders = [order(i, state="F", invoiced=D(2026, 3, 5)) for i in range(1, 4)]
    requests = [req(1, "1", day="2026-03-03"), req(2, "2", day="2026-03-11"), req(3, "3", day="2026-03-12")]
    got, _ = create_reasons(spark, tmp_path, orders, requests)
    assert [got[(i, 1)] for i in range(1, 4)] == ["accepted", "accepted", "too_late"]


def test_slot_times(spark, tmp_path):
    requests = [req(1, "1", start="15:00", end="09:00"), req(2, "2", start="25:00"), req(3, "3", start="9h"),
                req(4, "4", start=""), req(5, "5", day="2026-02-30"), req(6, "6", day="2026-3-3", start="7:05")]
    got, _ = create_reasons(spark, tmp_path, [order(i) for i in range(1, 7)], requests)
    assert [got[(i, 1)] for i in range(1, 7)] == ["accepted", "bad_time", "bad_time", "missing_field", "bad_date",
                                                  "accepted"]


def test_best_effort_items_and_bookings(spark, tmp_path):
    got, base = create_reasons(spark, tmp_path, [order(1)], [req(1, "1,1,999", kind="bulk_create", note="")])
    assert [got[(1, p)] for p in (1, 2, 3)] == ["accepted", "already_scheduled", "order_not_found"]
    added = spark.read.parquet(str(tmp_path / "out" / "schedules_added")).collect()
    assert len(added) == 1
    row = added[0]
    assert (row.order_id, row.delivery_at, row.slot_start, row.status, row.note) == (
        1, D(2026, 3, 3), D(2026, 3, 3, 8), "CONFIRMADO", None)


def test_booked_order_leaves_the_pending_list(spark, tmp_path):
    _, base = create_reasons(spark, tmp_path, [order(1), order(2), order(3)], [req(1, "1")], schedules=[sched(3)])
    assert [r.order_id for r in reports.pending_orders(spark, base).collect()] == [2, 1]
    t = Tables(spark, base)
    schedules = spark.read.parquet(str(tmp_path / "out" / "schedules"))
    assert sorted(r.order_id for r in schedules.collect()) == [1, 3]
    assert [r.order_id for r in listings.pending_orders(t.sales_orders, t.customers, schedules).collect()] == [2]


def test_items_do_not_repeat_the_id_list(spark, sf_small):
    t = Tables(spark, sf_small)
    items = rq.request_items(t.schedule_requests, t.sales_orders, t.schedules, ("bulk_create",))
    assert "order_ids" not in items.columns


def event(eid, oid, kind, at=D(2026, 3, 4), load=100, text="ENTREGUE"):
    values = {"event_id": eid, "load_ref": str(load), "order_ref": str(oid), "event_type": kind, "description": text,
              "registered_at": at}
    return tuple(values.get(f.name) for f in SCHEMAS["tracking_events"].fields)


def test_delivery_reports_on_few_orders(spark, tmp_path):
    done = Policy().delivered_event_type
    base = write_tables(
        spark, str(tmp_path / "t"), customers=[(1, "C")], sales_orders=[order(1), order(2), order(3)],
        schedules=[sched(1, D(2026, 3, 4)), sched(2, D(2026, 3, 5)), sched(2, D(2026, 3, 5)), sched(3, None)],
        tracking_events=[event(1, 1, done), event(2, 2, 1, text="SAIU"), event(3, 9, done), event(4, 3, done, load=7)])
    late = tracking.overdue_deliveries(spark, base, Policy(as_of=D(2026, 3, 7, 12))).collect()
    assert [(r.order_id, r.days_overdue, r.latest_description) for r in late] == [(2, 2, "SAIU")] * 2
    orphans = {r.order_ref: (r.load_ref, r.events, r.reason) for r in tracking.tracking_orphans(spark, base).collect()}
    assert orphans == {"9": ("100", 1, "order_unknown"), "3": ("7", 1, "load_mismatch")}
    promise, = tracking.delivery_promise_check(spark, base).collect()
    assert (promise.planned, promise.delivered, promise.on_day, promise.early, promise.late) == (3, 1, 1, 0, 0)
    history, = tracking.customer_delivery_history(spark, base).collect()
    assert (history.orders, history.scheduled_orders, history.delivered_orders) == (3, 2, 1)
    load, = tracking.load_delivery_progress(spark, base).collect()
    assert (load.load_id, load.orders, load.tracked_orders, load.delivered_orders) == (100, 3, 2, 1)
    twice, = tracking.duplicate_schedules(spark, base).collect()
    assert (twice.order_id, twice.rows, twice.distinct_rows, twice.exact_repeats_only) == (2, 2, 1, True)


def test_earlier_request_books_first_and_existing_schedule_blocks(spark, tmp_path):
    requests = [req(2, "1", at=D(2026, 3, 2, 11)), req(1, "1", at=D(2026, 3, 2, 10), start="99:99"),
                req(3, "1", at=D(2026, 3, 2, 12)), req(4, "2")]
    got, _ = create_reasons(spark, tmp_path, [order(1), order(2)], requests, schedules=[sched(2)])
    assert got[(1, 1)] == "bad_time" and got[(2, 1)] == "accepted" and got[(3, 1)] == "already_scheduled"
    assert got[(4, 1)] == "already_scheduled"


def test_id_lists(spark, tmp_path):
    base = write_tables(spark, str(tmp_path / "t"), schedule_requests=[
        req(1, "1, 2,,2"), req(2, "1,x"), req(3, ","), req(4, " 007 ,\t8"), req(5, "+5"), req(6, "１")])
    rows = scheduling.request_order_ids(spark, base).collect()
    by = {}
    for r in rows:
        by.setdefault(r.request_id, []).append((r.position, r.order_id, r.list_ok))
    assert sorted(by[1]) == [(1, 1, True), (2, 2, True), (3, 2, True)]
    for rid in (2, 3, 5, 6):
        assert by[rid] == [(0, None, False)]
    assert sorted(by[4]) == [(1, 7, True), (2, 8, True)]


def test_bulk_create_all_or_nothing_and_serial_replay(spark, tmp_path):
    orders = [order(i) for i in range(1, 5)]
    requests = [req(1, "1,2", kind="bulk_create", at=D(2026, 3, 2, 10)),
                req(2, "2,3", kind="bulk_create", at=D(2026, 3, 2, 11)),
                req(3, "3,4", kind="bulk_create", at=D(2026, 3, 2, 12)),
                req(4, "1,999", kind="bulk_create", at=D(2026, 3, 2, 9))]
    base = write_tables(spark, str(tmp_path / "t"), sales_orders=orders, schedule_requests=requests,
                        customers=[(1, "C")])
    aon = {r.request_id: (r.reason, r.conflict_ids) for r in
           scheduling.bulk_create_all_or_nothing(spark, base, out_dir=str(tmp_path / "a")).collect()}
    assert aon == {1: ("accepted", []), 2: ("batch_conflict", [2]), 3: ("batch_conflict", [3]),
                   4: ("order_not_found", [])}
    written = {r.order_id for r in spark.read.parquet(str(tmp_path / "a" / "schedules_added")).collect()}
    assert written == {1, 2}
    serial = {r.request_id: (r.reason, r.written_ids) for r in
              scheduling.bulk_create_serial_replay(spark, base, out_dir=str(tmp_path / "s")).collect()}
    assert serial == {1: ("accepted", [1, 2]), 2: ("already_scheduled", []), 3: ("accepted", [3, 4]),
                      4: ("order_not_found", [])}


def test_edits(spark, tmp_path):
    orders = [order(1), order(2, customer=120502)]
    schedules = [sched(1, note="keep"), sched(1, note="dup"), sched(2, note="x")]
    requests = [req(1, "1", day="2026-03-01", admin=True, kind="edit", note=" "),
                req(2, "2", day="2026-03-09", kind="edit"),
                req(3, "3", kind="edit"), req(4, "1,2", kind="edit")]
    base = write_tables(spark, str(tmp_path / "t"), sales_orders=orders, schedules=schedules,
                        schedule_requests=requests, customers=[(1, "C"), (120502, "X")])
    out = scheduling.schedule_edit_requests(spark, base, out_dir=str(tmp_path / "e"))
    got = {r.request_id: r.reason for r in out.collect()}
    assert got == {1: "accepted", 2: "too_late", 3: "schedule_not_found", 4: "bad_id_list"}
    snap = spark.read.parquet(str(tmp_path / "e" / "schedules")).filter("order_id = 1").collect()
    assert len(snap) == 2
    assert all(r.delivery_at == D(2026, 3, 1) and r.note is None and r.status == "CONFIRMADO"
               and r.created_at == D(2026, 3, 2, 9) for r in snap)


def test_bulk_edit_missing_schedule_changes_nothing(spark, tmp_path):
    base = write_tables(spark, str(tmp_path / "t"), sales_orders=[order(1), order(2)], schedules=[sched(1)],
                        schedule_requests=[req(1, "1,2,2", kind="bulk_edit", admin=True)], customers=[(1, "C")])
    out = scheduling.bulk_schedule_edit(spark, base, out_dir=str(tmp_path / "e")).collect()
    assert [(r.reason, r.missing_ids) for r in out] == [("schedule_not_found", [2])]
    snap = spark.read.parquet(str(tmp_path / "e" / "schedules")).collect()
    assert [r.delivery_at for r in snap] == [D(2026, 3, 5)]


def test_pending_versus_kpi_pending(spark, tmp_path):
    orders = [order(1, sup=None), order(2, sup=9130), order(3, customer=77), order(4)]
    base = write_tables(spark, str(tmp_path / "t"), sales_orders=orders, customers=[(1, "C")],
                        reps=[(1, "Ana", None, 9120, None)], schedules=[sched(99, created=D(2026, 3, 2))])
    assert [r.order_id for r in reports.pending_orders(spark, base).collect()] == [4]
    kpi = {r.rep_id: r.pending for r in dashboard.kpi_cards(spark, base).collect()}
    assert kpi == {None: 4, 1: 4}


def test_delivery_status_rules(spark, tmp_path):
    orders = [order(1, load=100), order(2, load=100), order(7, load=100), order(4, load=100)]
    events = [(1, "1", "100", 7, "PEDIDO ENTREGUE", D(2026, 3, 3, 10)),
              (2, "1", "100", 5, "EM ROTA", D(2026, 3, 3, 12)),
              (3, "2", "999", 7, "PEDIDO ENTREGUE", D(2026, 3, 3, 10)),
              (4, "007", "100", 7, "PEDIDO ENTREGUE", D(2026, 3, 3, 10)),
              (5, "4", "100", 5, "EM ROTA", D(2026, 3, 3, 12)),
              (6, "4", "100", 6, "NAO ENTREGUE", None)]
    base = write_tables(spark, str(tmp_path / "t"), sales_orders=orders, customers=[(1, "C")],
                        schedules=[sched(i) for i in (1, 2, 7, 4)], tracking_events=events)
    got = {r.order_id: r.delivery_status for r in reports.confirmed_deliveries(spark, base).collect()}
    assert got == {1: "ENTREGUE", 2: None, 7: None, 4: "NAO ENTREGUE"}
    latest = {r.order_ref: r.event_id for r in tracking.latest_event(spark, base).collect()}
    assert latest["4"] == 6


def test_date_to_is_midnight_and_labels(spark, tmp_path):
    schedules = [sched(1, delivery=D(2026, 3, 5)), sched(2, delivery=D(2026, 3, 5, 8), start=D(2026, 3, 5, 8, 0))]
    base = write_tables(spark, str(tmp_path / "t"), sales_orders=[order(1), order(2)], customers=[(1, "C")],
                        schedules=schedules)
    rows = reports.confirmed_deliveries(spark, base, date_to=dt.date(2026, 3, 5)).collect()
    assert [r.order_id for r in rows] == [1]
    labels = {r.order_id: r.slot_start_label for r in reports.confirmed_deliveries(spark, base).collect()}
    assert labels == {1: "h", 2: "08:00h"}


def test_upcoming_window_inclusive_at_midnight(spark, tmp_path):
    today = D(2026, 3, 10)
    schedules = [sched(1, delivery=today), sched(2, delivery=today + dt.timedelta(days=7)),
                 sched(3, delivery=today + dt.timedelta(days=8)),
                 sched(4, delivery=today + dt.timedelta(days=7, hours=8))]
    base = write_tables(spark, str(tmp_path / "t"), sales_orders=[order(i) for i in range(1, 5)],
                        schedules=schedules, reps=[(1, "Ana", None, 9120, None)])
    policy = Policy(as_of=D(2026, 3, 10, 15))
    got = {r.rep_id: (r.scheduled_today, r.scheduled_next_days) for r in
           dashboard.panel_counters(spark, base, policy).collect()}
    assert got == {None: (1, 2), 1: (1, 2)}


def test_lead_time_one_row(spark, tmp_path):
    base = write_tables(spark, str(tmp_path / "t"), sales_orders=[order(1, at=D(2026, 3, 2, 12))],
                        schedules=[sched(1, delivery=D(2026, 3, 4))])
    r = dashboard.lead_time_stats(spark, base).first()
    assert (r.schedules_counted, r.avg_lead_days, r.stddev_lead_days) == (1, 1.5, 0.0)


def test_tracking_share_counts_not_delivered_text_as_delivered(spark, tmp_path):
    base = write_tables(spark, str(tmp_path / "t"), sales_orders=[order(1), order(2)],
                        schedules=[sched(1), sched(2)],
                        tracking_events=[(1, "1", "100", 6, "NAO ENTREGUE", D(2026, 3, 3))])
    got = {r.status_class: (r.schedules, r.percent) for r in dashboard.tracking_status_share(spark, base).collect()}
    assert got == {"Entregue": (1, 50.0), "Aguardando": (1, 50.0)}


def test_namesakes_merge_dayparts_and_weeks(spark, tmp_path):
    orders = [order(1, rep=1), order(2, rep=2), order(3, at=D(2026, 1, 7)), order(4, at=D(2026, 1, 8)),
              order(5, at=D(2027, 1, 1))]
    hours = [5, 6, 11, 12, 17, 18]
    schedules = [sched(1), sched(2)] + [
        sched(10 + i, delivery=D(2026, 3, 5), start=D(2026, 3, 5, h)) for i, h in enumerate(hours)]
    orders += [order(10 + i) for i in range(len(hours))]
    reps = [(1, "ANA", None, 1, None), (2, "ANA", None, 1, D(2025, 1, 1).date())]
    base = write_tables(spark, str(tmp_path / "t"), sales_orders=orders, schedules=schedules, reps=reps)
    per = {r.rep_name: r.schedules for r in dashboard.schedules_per_rep(spark, base).collect()}
    assert per == {"ANA": 2 + len(hours)}
    policy = Policy(as_of=D(2026, 3, 20))
    parts = {r.daypart: r.schedules for r in dashboard.daypart_counts(spark, base, policy).collect()}
    assert parts == {"Madrugada (0h-6h)": 1, "Manhã (6h-12h)": 2, "Tarde (12h-18h)": 2, "Noite (18h-24h)": 1}
    weeks = {r.order_id: r.week_label for r in dashboard.order_calendar_keys(spark, base).collect()}
    assert (weeks[3], weeks[4], weeks[5]) == ("Semana 01", "Semana 02", "Semana 01")


def test_phone_rules(spark, tmp_path):
    phones = ["123456789", "1234567890", "12345678901", "123456789012", "1234567890123", "12345678901234",
              None, "", "n/a", "(11) 90000-0001", "１２３４５６７８９０"]
    reps = [(i, f"R{i}", p, 0, None) for i, p in enumerate(phones, start=1)]
    base = write_tables(spark, str(tmp_path / "t"), reps=reps)
    norm = {r.rep_id: r.phone_normalized for r in contacts.normalize_phones(spark, base).collect()}
    assert [norm[i] for i in range(1, 12)] == ["123456789", "551234567890", "5512345678901", "123456789012",
                                              "1234567890123", "12345678901234", None, "", "", "5511900000001", ""]
    audit = {r.rep_id: (r.strict_ok, r.lenient_ok) for r in contacts.audit_phones(spark, base).collect()}
    assert [audit[i][0] for i in range(1, 7)] == [False, True, True, True, True, False]
    assert audit[1][1] and audit[7] == (False, False) and audit[8] == (False, False) and audit[9] == (False, False)


def test_dash_blanks_in_export(spark, tmp_path):
    schedules = [sched(1, note=None), sched(2, note="\t"), sched(3, note="None"), sched(4, note="0")]
    base = write_tables(spark, str(tmp_path / "t"), sales_orders=[order(i) for i in range(1, 5)],
                        customers=[(1, " ")], schedules=schedules)
    rows = reports.delivery_report_export(spark, base, out_dir=str(tmp_path / "x")).collect()
    assert {r.order_id: r.note for r in rows} == {1: "-", 2: "-", 3: "-", 4: "0"}
    assert {r.customer_name for r in rows} == {"-"}
    assert all(r.delivery_status == "-" for r in rows)


def test_paging_sizes_and_totals(spark, tmp_path):
    for n, pages in ((0, 1), (25, 1), (26, 2)):
        base = write_tables(spark, str(tmp_path / f"t{n}"), sales_orders=[order(i) for i in range(1, n + 1)],
                            customers=[(1, "C")])
        rows = reports.pending_orders_page(spark, base, page=1, size=30).collect()
        assert len(rows) == min(n, 25)
        if rows:
            assert rows[0].total_rows == n and rows[0].total_pages == pages
            assert [r.row_no for r in rows] == list(range(1, len(rows) + 1))
    base = str(tmp_path / "t26")
    second = reports.pending_orders_page(spark, base, page=2, size=25).collect()
    first = reports.pending_orders_page(spark, base, page=0, size=25).collect()
    assert {r.order_id for r in first} | {r.order_id for r in second} == set(range(1, 27))
    assert not {r.order_id for r in first} & {r.order_id for r in second}
    assert [r.row_no for r in second] == [26]


def test_quota_and_login_codes(spark, tmp_path):
    t0 = D(2026, 3, 2, 10, 0)
    log = [(i, t0 + dt.timedelta(seconds=i), "10.0.0.1", "login", None) for i in range(1, 7)]
    base = write_tables(spark, str(tmp_path / "t"), request_log=log, code_events=[
        (1, t0, 1, "issue", "A"), (2, t0 + dt.timedelta(seconds=10), 1, "attempt", "B"),
        (3, t0 + dt.timedelta(seconds=20), 1, "attempt", "A"), (4, t0 + dt.timedelta(seconds=30), 1, "attempt", "A"),
        (5, t0, 2, "issue", "C"), (6, t0 + dt.timedelta(seconds=300), 2, "attempt", "C"),
        (7, t0, 3, "issue", "D"), (8, t0 + dt.timedelta(seconds=301), 3, "attempt", "D"),
        (9, t0 + dt.timedelta(seconds=302), 3, "attempt", "D"), (10, t0, 4, "attempt", "E"),
        (11, t0 - dt.timedelta(days=2), 5, "issue", "F"), (12, t0 - dt.timedelta(days=2, seconds=-5), 5, "attempt", "X"),
        (13, t0 + dt.timedelta(days=1), 5, "attempt", "F")])
    q = activity.quota_breaches(spark, base).collect()
    assert [(r.route, r.window_minutes, r.requests, r.excess, r.window_start) for r in q] == [
        ("login", 15, 6, 1, D(2026, 3, 2, 10, 0))]
    out = {r.event_id: r.outcome for r in activity.login_code_audit(spark, base).collect()}
    assert out == {2: "mismatch", 3: "accepted", 4: "no_code", 6: "accepted", 8: "expired", 9: "no_code",
                   10: "no_code", 12: "mismatch", 13: "expired"}


def test_employee_and_actor_names(spark, tmp_path):
    base = write_tables(
        spark, str(tmp_path / "t"),
        employees=[(10, "Maria", True, "A"), (11, "MARIA", True, "A"), (12, " joao", True, "A"), (13, "PEDRO", True, "I"),
                   (14, None, True, "A")],
        reps=[(1, "Ana", None, 0, None)],
        schedule_requests=[req(1, "1", actor="maria"), req(2, "1", actor="1"), req(3, "1", actor="1", admin=True),
                           req(4, "1", actor="10"), req(5, "1", actor="joao"), req(6, "1", actor=None),
                           req(7, "1", actor="14"), req(8, "1", actor="pedro")])
    emp = {r.login: (r.employee_id, r.nickname) for r in contacts.employee_lookup(spark, base).collect()}
    assert emp == {"maria": (10, "Maria")}
    names = {r.request_id: (r.actor_name, r.source) for r in contacts.audit_actor(spark, base).collect()}
    assert names == {1: ("maria", "login"), 2: ("Ana", "rep"), 3: ("1", "login"), 4: ("Maria", "employee"),
                     5: ("joao", "login"), 6: (None, None), 7: ("14", "login"), 8: ("pedro", "login")}


def test_rep_search_wildcards(spark, tmp_path):
    reps = [(1, "Ana Souza", "", 9120, None), (2, "ANA_B", None, 0, None), (3, "Bia", "1", 9130, None),
            (4, "Ana Old", "1", 9120, D(2025, 1, 1).date()), (12, "Caio\\x", "1", 9120, None)]
    base = write_tables(spark, str(tmp_path / "t"), reps=reps)
    got = sorted(r.rep_id for r in contacts.rep_directory_export(spark, base, name_term="ana",
                                                                 out_dir=str(tmp_path / "a")).collect())
    assert got == [1, 2]
    got = sorted(r.rep_id for r in contacts.rep_directory_export(spark, base, name_term="a_b",
                                                                 out_dir=str(tmp_path / "b")).collect())
    assert got == [2]
    got = sorted(r.rep_id for r in contacts.rep_directory_export(spark, base, name_term="1",
                                                                 out_dir=str(tmp_path / "c")).collect())
    assert got == [1, 12]
    got = sorted(r.rep_id for r in contacts.rep_directory_export(spark, base, name_term="o\\x",
                                                                 out_dir=str(tmp_path / "d")).collect())
    assert got == [12]
    got = sorted(r.rep_id for r in contacts.rep_directory_export(spark, base, supervisor_term="913",
                                                                 out_dir=str(tmp_path / "e")).collect())
    assert got == [3]
    rows = contacts.rep_directory_export(spark, base, out_dir=str(tmp_path / "f")).collect()
    assert {r.rep_id: (r.phone, r.supervisor_id) for r in rows}[2] == ("", None)


def test_phone_update_last_change_wins(spark, tmp_path):
    t = D(2026, 3, 2, 10)
    base = write_tables(spark, str(tmp_path / "t"), reps=[(1, "Ana", "old", 0, None), (2, "Bia", "keep", 0, None)],
                        phone_changes=[(1, 1, "(11) 90000-0001", t), (2, 1, "11 3000-0002", t),
                                       (3, 1, "abc", t + dt.timedelta(hours=1)), (4, 9, "11 3000-0003", t),
                                       (5, 2, None, t)])
    out = {r.request_id: (r.reason, r.stored_phone, r.matched) for r in
           contacts.phone_update(spark, base, out_dir=str(tmp_path / "p")).collect()}
    assert out == {1: ("accepted", "11900000001", True), 2: ("accepted", "1130000002", True),
                   3: ("no_digits", None, True), 4: ("accepted", "1130000003", False), 5: ("missing", None, True)}
    reps = {r.rep_id: r.phone for r in spark.read.parquet(str(tmp_path / "p" / "reps")).collect()}
    assert reps == {1: "1130000002", 2: "keep"}


def test_schedule_snapshot_fills_empty_scopes(spark, tmp_path):
    base = write_tables(spark, str(tmp_path / "t"), sales_orders=[order(1)], schedules=[sched(1)],
                        reps=[(1, "Ana", None, 0, None), (2, "Bia", None, 0, None)])
    rows = dashboard.dashboard_snapshot(spark, base, out_dir=str(tmp_path / "d"), policy=Policy(as_of=D(2026, 3, 10)))
    bia = rows.filter(F.col("scope_rep_id") == 2)
    per_series = {r.series: r["count"] for r in bia.groupBy("series").count().collect()}
    assert per_series["orders_per_day"] == 30 and per_series["top_reps"] == 1 and per_series["daypart"] == 4
    assert bia.filter(F.col("series") != "kpis").agg(F.max("value")).first()[0] == 0.0
    ana = rows.filter(F.col("scope_rep_id") == 1)
    assert ana.filter((F.col("series") == "orders_per_day")).count() == 1


def test_wall_clock_text_ignores_session_zone(spark, tmp_path):
    from slotwise.functions import calendar as cal
    from slotwise.functions.times import slot_label, wall_clock_text

    df = spark.createDataFrame([(D(2026, 3, 8, 2, 30),), (None,)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [tuple(r) for r in df.select(slot_label(F.col("t")), wall_clock_text(F.col("t")),
                                            cal.month_key(F.col("t")), cal.day_label(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [("02:30h", "08/03/2026 02:30:00", "2026-03", "08/03"), ("h", None, None, None)]
