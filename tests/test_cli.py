"""The command line lists every runnable job and runs one."""

from __future__ import annotations

import os

from slotwise.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("confirmed_deliveries", "kpi_cards", "schedule_create_requests", "quota_breaches_stream",
                 "source_ingest", "slot_load_by_day"):
        assert f"{name}:" in out
    assert "stored_items" not in jobs()


def test_runs_a_job(spark, tmp_path):
    out = str(tmp_path / "out")
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert main(["run", "top_reps", base, "--out", out, "--cutoff", "2025-01-01"]) == 0
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 10
