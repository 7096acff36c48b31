"""Dates mean the same wall-clock time whatever the time zone of the machine."""

from __future__ import annotations

import datetime as dt
import re
import time
from pathlib import Path

import slotwise
from conftest import spark_rows
from slotwise.functions.ids import id_tokens, list_ok
from slotwise.operators import dashboard
from slotwise.plans import dashboard as jobs
from slotwise.plans import reports
from slotwise.policy import Policy
from pyspark.sql import functions as F


def test_results_do_not_depend_on_the_clock(spark, sf_small, monkeypatch):
    policy = Policy(as_of=dt.datetime(2026, 3, 2, 12))

    def results() -> list:
        return [sorted(spark_rows(df), key=str) for df in (
            jobs.kpi_cards(spark, sf_small, policy), jobs.panel_counters(spark, sf_small, policy),
            reports.pending_orders(spark, sf_small, policy=policy))]

    here = results()
    monkeypatch.setenv("TZ", "America/Sao_Paulo")
    time.tzset()
    try:
        assert results() == here
    finally:
        monkeypatch.undo()
        time.tzset()


def test_no_literal_made_from_a_local_time():
    for path in Path(slotwise.__file__).parent.rglob("*.py"):
        assert not re.search(r"F\.lit\((dt\.datetime|policy\.cutoff|_EPOCH)", path.read_text()), path


def test_ids_end_where_their_digits_end(spark):
    df = spark.createDataFrame([("12,13",), ("12\n",), ("12,x",)], "ids string")
    assert [r[0] for r in df.select(list_ok(id_tokens(F.col("ids")))).collect()] == [True, False, False]


def test_placeholders_use_the_series_own_labels(spark):
    day = dt.datetime(2026, 3, 2)
    from slotwise.functions.calendar import week_label, week_label_of
    from slotwise.functions.times import wall_clock

    assert spark.range(1).select(week_label(wall_clock(day))).first()[0] == week_label_of(day.date())
    assert len(dashboard.STATUS_CLASSES) == 4
