"""Physical plans: no Python in batch jobs, filters reach the scan, small staff tables broadcast, feeds aggregated first."""

from __future__ import annotations

import datetime as dt

import pytest

from slotwise.operators import snapshot
from slotwise.plans import activity, contacts, dashboard, reports, tracking
from slotwise.policy import Policy
from slotwise.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [reports.confirmed_deliveries, reports.pending_orders, dashboard.kpi_cards, dashboard.panel_counters,
              dashboard.monthly_funnel, dashboard.tracking_status_share, tracking.rep_delivery_scorecard,
              tracking.overdue_deliveries, activity.quota_breaches, activity.login_code_audit,
              contacts.audit_actor, contacts.normalize_phones]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_no_python_in_batch_plans(spark, sf_small, job):
    text = plan(job(spark, sf_small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_filters_reach_the_scan(spark, sf_small):
    df = reports.confirmed_deliveries(spark, sf_small, rep_id=7, date_from=dt.date(2026, 1, 1))
    text = plan(df)
    assert "PushedFilters: [IsNotNull(delivery_at), GreaterThanOrEqual(delivery_at," in text
    assert "EqualTo(rep_id,7)" in text


def test_scans_read_only_needed_columns(spark, sf_small):
    text = plan(dashboard.orders_per_day(spark, sf_small))
    assert "ReadSchema: struct<ordered_at:timestamp_ntz>" in text


def test_cutoff_pushed_down(spark, sf_small):
    text = plan(dashboard.monthly_funnel(spark, sf_small, Policy(cutoff=dt.datetime(2026, 2, 1))))
    assert "GreaterThanOrEqual(ordered_at,2026-02-01T00:00)" in text


def test_staff_tables_are_broadcast(spark, sf_small):
    text = plan(contacts.audit_actor(spark, sf_small))
    assert text.count("BroadcastExchange") >= 2


FEED_JOBS = {"overdue": tracking.overdue_deliveries, "share": dashboard.tracking_status_share,
             "report of a rep": lambda spark, base: reports.confirmed_deliveries(spark, base, rep_id=7)}


@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_is_aggregated_before_its_shuffle(spark, sf_small, name):
    text = plan(FEED_JOBS[name](spark, sf_small))
    assert "partial_max_by" in text and "LeftSemi" not in text


def test_snapshot_counts_three_series_in_one_aggregation(spark, sf_small):
    tables = [read_table(spark, sf_small, name) for name in ("sales_orders", "schedules", "reps")]
    text = plan(snapshot.series_rows(*tables, dt.datetime(2026, 6, 30)))
    assert text.count("partial_min(ordered_at") == 1


def test_page_scans_no_more_than_the_report(spark, sf_small):
    page, report = (plan(job(spark, sf_small)).count("FileScan")
                    for job in (reports.confirmed_deliveries_page, reports.confirmed_deliveries))
    assert page <= report


def test_pages_are_top_k(spark, sf_small):
    df = reports.pending_orders_page(spark, sf_small, page=3, size=50)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in text
