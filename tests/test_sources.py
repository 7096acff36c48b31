"""Sources and sinks: schema checks, request readers, atomic and idempotent writes, JSON export."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from slotwise.plans import storage
from slotwise.sources import requests as req_source
from slotwise.sources.sinks import is_complete, keyed_replace, publish
from slotwise.sources.tables import SchemaMismatch, read_table

from conftest import spark_rows, write_tables


def test_schema_mismatch_fails(spark, tmp_path):
    bad = spark.createDataFrame([(1, "x")], "customer_id string, customer_name string")
    bad.write.parquet(str(tmp_path / "customers.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "customers")


def test_json_requests_round_trip(spark, sf_small, tmp_path):
    src = read_table(spark, sf_small, "schedule_requests")
    path = str(tmp_path / "requests")
    (src.write.option("ignoreNullFields", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path))
    back = req_source.read_request_json(spark, path)
    want = src.withColumn("note", F.coalesce("note", F.lit("")))
    assert collections.Counter(spark_rows(back)) == collections.Counter(spark_rows(want))
    bodies = spark.read.text(path).withColumnRenamed("value", "body")
    parsed = req_source.parse_json_column(bodies)
    assert collections.Counter(spark_rows(parsed)) == collections.Counter(spark_rows(want))


def test_form_bodies(spark):
    # Made-up form submissions.
    rows = [(1, "bulk_create", False, "7", dt.datetime(2026, 3, 2, 10),
             "order_ids=1%2C+2&delivery_date=2026-03-04&slot_start=08%3A00&slot_end=12%3A00"),
            (2, "create", True, "ana", dt.datetime(2026, 3, 2, 11),
             "order_ids=3&delivery_date=2026-3-5&slot_start=9%3A30&slot_end=10%3A00&note=port%C3%A3o+azul")]
    bodies = spark.createDataFrame(rows, "request_id bigint, kind string, is_admin boolean, actor string, "
                                         "submitted_at timestamp_ntz, body string")
    out = {r.request_id: r for r in req_source.parse_form_bodies(bodies).collect()}
    assert out[1].order_ids == "1, 2" and out[1].note == "" and out[1].slot_start == "08:00"
    assert out[2].note == "portão azul" and out[2].delivery_date == "2026-3-5"


def test_publish_writes_new_rows_and_keeps_on_request(spark, tmp_path):
    path = str(tmp_path / "snap")
    publish(spark.range(5), path)
    assert is_complete(spark, path)
    publish(spark.range(100), path, keep=True)
    assert spark.read.parquet(path).count() == 5
    publish(spark.read.parquet(path).union(spark.range(100)), path)
    assert spark.read.parquet(path).count() == 105
    assert not [d for d in os.listdir(tmp_path) if "staging" in d]


def test_keyed_replace_clears_values(spark):
    cur = spark.createDataFrame([(1, "a", "x"), (1, "b", "y"), (2, "c", "z")], "k long, note string, other string")
    changes = spark.createDataFrame([(1, None)], "k long, note string")
    got = sorted(spark_rows(keyed_replace(cur, changes, ["k"], ["note"])))
    assert got == [(1, None, "x"), (1, None, "y"), (2, "c", "z")]


def test_source_ingest_counts_and_restart(spark, tmp_path):
    t = dt.datetime(2026, 3, 2)
    base = write_tables(spark, str(tmp_path / "t"), customers=[(1, "A"), (1, "A"), (1, "a"), (2, None), (2, None)],
                        phone_changes=[(1, 1, None, t), (1, 1, None, t)])
    out = str(tmp_path / "o")
    first = {r.table_name: (r.rows_read, r.rows_written, r.rows_repeated) for r in
             storage.source_ingest(spark, base, out_dir=out).collect()}
    assert first["customers"] == (5, 3, 2) and first["phone_changes"] == (2, 1, 1) and first["reps"] == (0, 0, 0)
    again = {r.table_name: (r.rows_read, r.rows_written, r.rows_repeated) for r in
             storage.source_ingest(spark, base, out_dir=out).collect()}
    assert again == first
    more = spark.createDataFrame([(3, "B"), (4, "C")], read_table(spark, base, "customers").schema)
    more.write.mode("append").parquet(os.path.join(base, "customers.parquet"))
    grown = {r.table_name: (r.rows_read, r.rows_written, r.rows_repeated) for r in
             storage.source_ingest(spark, base, out_dir=out).collect()}
    assert grown["customers"] == (7, 5, 2)
    # A part whose types differ fails the job, and so do zoned times.
    spark.sql("select 5 as customer_id, 'D' as customer_name").write.mode("append").parquet(os.path.join(base, "customers.parquet"))
    with pytest.raises(SchemaMismatch):
        storage.source_ingest(spark, base)


def test_restart_ignores_an_unfinished_staging_folder(spark, tmp_path):
    t = dt.datetime(2026, 3, 2)
    base = write_tables(spark, str(tmp_path / "t"), customers=[(1, "A"), (1, "A")],
                        phone_changes=[(1, 1, None, t)])
    out = tmp_path / "o"
    # An interrupted earlier run left only a staging folder behind.
    (out / "customers.staging-dead").mkdir(parents=True)
    (out / "customers.staging-dead" / "part-0.parquet").write_bytes(b"not parquet")
    got = {r.table_name: r.rows_written for r in storage.source_ingest(spark, base, out_dir=str(out)).collect()}
    assert got["customers"] == 1
    assert spark.read.parquet(str(out / "customers")).count() == 1


def test_publish_refuses_a_foreign_folder(spark, tmp_path):
    target = tmp_path / "snap"
    target.mkdir()
    (target / "other.txt").write_text("x")
    with pytest.raises(IOError):
        publish(spark.range(3), str(target))
