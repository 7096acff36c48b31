"""Helpers the operators share: stored intermediate tables, row ids and bounded slices of text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.session import new_run_dir

# Text handled at once inside a task; a longer text forms a slice of its own.
SLICE_BYTES = 2_000_000


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` to the shared work folder and read it back, so that later steps never recompute it."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_id(df: DataFrame, name: str) -> DataFrame:
    """Number the rows of a table as it is read: keys may be null or repeat, these numbers do not."""
    return df.withColumn(name, F.monotonically_increasing_id())


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Store a table with its rows numbered from 0 without gaps: each task counts its own, prefix sums do the rest."""
    placed = stored(with_row_id(df, "place"), "numbered")
    task, within = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    tasks = placed.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    before = tasks.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))
    return (placed.join(F.broadcast(before), task == F.col("task"))  # one row per task of the step that stored the table
            .withColumn(name, F.col("before") + within).drop("place", "task", "before"))


def with_fields(schema: T.StructType, fields: dict[str, str]) -> T.StructType:
    """A new schema: `schema` with further columns of the given types."""
    return T.StructType([*schema.fields, *T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in fields.items())).fields])


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about `limit` bytes of `column`, one row at least."""
    start, held = 0, 0
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    for i, n in enumerate(lengths):
        if i > start and held + n > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < len(lengths):
        yield batch.slice(start)
    # A worker lives on after its task; what its buffers held goes back to the machine.
    pa.default_memory_pool().release_unused()
