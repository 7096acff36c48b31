"""Helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import new_run_dir
from slotwise.sources.sinks import publish
from slotwise.sources.tables import Tables


def resolve_as_of(tables: Tables, policy: Policy = DEFAULT_POLICY) -> dt.datetime:
    """The policy's reference time, or else the newest booking time recorded in schedules."""
    if policy.as_of is not None:
        return policy.as_of
    row = tables.schedules.agg(F.max("created_at").alias("t")).first()
    if row is None or row["t"] is None:
        raise ValueError("schedules is empty; pass Policy(as_of=...)")
    return row["t"]


def materialize(spark: SparkSession, df: DataFrame, job: str, name: str, out_dir: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write a result to the job's output folder and return it read back, cutting its lineage."""
    base = out_dir or new_run_dir(spark, job)
    path = publish(df, f"{base}/{name}", partition_by=partition_by)
    return spark.read.parquet(path)
