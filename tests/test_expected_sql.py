"""Every job with an expected-result SQL file beside it returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import glob
import os

import pytest

import slotwise
from slotwise.plans import activity, bookings, contacts, dashboard, reports, scheduling, storage, tracking
from slotwise.streaming import login_codes, quotas, request_queue, tracking_status

from conftest import assert_same_rows

# Streams whose SQL states the result for a log that gets no more rows.
CLOSED_LOGS = {"login_code_audit_stream": login_codes.closed_log_outcomes}

MODULES = [reports, bookings, dashboard, contacts, tracking, scheduling, activity, storage, tracking_status, quotas,
           login_codes, request_queue]
ROOT = os.path.dirname(slotwise.__file__)
SQL_FILES = sorted(glob.glob(os.path.join(ROOT, "plans", "*.sql")) + glob.glob(os.path.join(ROOT, "streaming", "*.sql")))


def job(name: str):
    for m in MODULES:
        fn = CLOSED_LOGS.get(name) or getattr(m, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: os.path.basename(p)[:-4])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_expected_sql(spark, folder, sql_file):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    name = os.path.basename(sql_file)[:-4]
    with open(sql_file, encoding="utf-8") as f:
        sql = f.read()
    assert_same_rows(job(name)(spark, base), base, sql)
