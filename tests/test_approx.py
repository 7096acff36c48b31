"""Approximate results stay within their stated error against exact computations."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from slotwise.plans import activity, dashboard
from slotwise.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_addresses_within_five_percent(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    log = read_table(spark, base, "request_log")
    exact = {(r.day, r.route): (r.requests, r.ips) for r in
             log.groupBy(F.to_date("ts").alias("day"), "route")
             .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("ip").alias("ips")).collect()}
    got = {(r.day, r.route): (r.requests, r.approx_ips) for r in activity.distinct_addresses_daily(spark, base).collect()}
    assert got.keys() == exact.keys()
    for k, (n, ips) in exact.items():
        assert got[k][0] == n
        if ips <= 1:
            assert got[k][1] == ips
        else:
            assert abs(got[k][1] - ips) <= 0.05 * ips


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lead_time_quantiles_rank_error(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    values = {}
    for r in dashboard.schedule_lead_days(spark, base).select(
            F.date_format("ordered_at", "yyyy-MM").alias("m"), "lead_days").collect():
        values.setdefault(r.m, []).append(r.lead_days)
    got = {r.month_key: r for r in dashboard.lead_time_quantiles(spark, base).collect()}
    assert got.keys() == values.keys()
    for month, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[month].schedules == n
        for q, v in ((50, got[month].p50), (90, got[month].p90), (99, got[month].p99)):
            target = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{month} p{q} is not a value of the month"
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 0)
