"""Shared fixtures: a local Spark session, the test table folders, and comparison helpers."""

from __future__ import annotations

import collections
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from slotwise.session import build_session
from slotwise.sources.tables import SCHEMAS, TABLE_NAMES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="slotwise-test-")
    session = build_session("slotwise-tests", master="local[4]", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": checkpoint,
                                  "spark.sql.autoBroadcastJoinThreshold": "10485760"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return str(sorted((norm(x) for x in v), key=str))
    return v


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(base_dir, f"{t}.parquet")
        pattern = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{pattern}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(norm(v) for v in r) for r in cur.fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def assert_same_rows(df, base_dir: str, sql: str) -> None:
    cols, expected = duck_rows(base_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = collections.Counter(spark_rows(df))
    want = collections.Counter(expected)
    assert got == want, f"only in Spark: {list((got - want).items())[:3]}; only in SQL: {list((want - got).items())[:3]}"


def write_tables(spark, folder: str, **tables) -> str:
    """Write small hand-made tables (lists of tuples in declared column order); others empty."""
    for name in TABLE_NAMES:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
