"""Shared pieces of the streaming jobs: file sources, versioned state folders and the run loop.

Every stream here uses `foreachBatch` with Structured Streaming's checkpoint for progress. Each
micro-batch writes its outputs to folders named by its batch id and reads earlier state only from
folders with smaller ids, so a batch retried after a failure overwrites its own attempt and the
final state equals that of an uninterrupted run.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from slotwise.sources.sinks import hadoop_fs, is_complete, list_dirs, publish
from slotwise.sources.tables import SCHEMAS, table_path

# So many parts of a stored table become one.
PARTS_MERGED = 8


def stream_source(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """A table read as a stream of its Parquet files, with the declared schema."""
    path = table_path(base_dir, name)
    fs, jpath = hadoop_fs(spark, path)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    # A single-file table: watch its folder, restricted to that file name.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def version_name(batch_id: int) -> str:
    return f"v={batch_id:012d}"


def _span(batch_id: int) -> int:
    """Of how many micro-batches, its own included, the part of this one holds the rows."""
    span = 1
    while (batch_id + 1) % (span * PARTS_MERGED) == 0:
        span *= PARTS_MERGED
    return span


def current_parts(spark: SparkSession, folder: str, before: int | None = None, since: int = 0) -> list[str]:
    """Folders that together hold what the micro-batches from `since` up to `before` (or all) have written."""
    if before is None:
        before = max((int(n[2:]) + 1 for n in list_dirs(spark, folder) if n.startswith("v=") and "." not in n), default=0)
    parts, last = [], before - 1
    while last >= since:
        parts.append(f"{folder}/{version_name(last)}")
        last -= _span(last)
    return parts[::-1]


def add_part(new: DataFrame, folder: str, batch_id: int, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> str:
    """Write what a micro-batch adds to a stored table as a part of its own, and leave most earlier parts alone.

    Every eighth part takes in the seven before it, every 64th also the larger ones before these, and so on. A row is
    thus written again only a few times, and readers meet few parts, however long the stream runs. `merge` combines
    earlier rows with newer ones; readers must combine `current_parts` in the same way.
    """
    spark = new.sparkSession
    earlier = current_parts(spark, folder, batch_id, batch_id + 1 - _span(batch_id))
    rows = merge(spark.read.schema(new.schema).parquet(*earlier), new) if earlier else new
    return publish(rows, f"{folder}/{version_name(batch_id)}", keep=True)


def all_versions(spark: SparkSession, folder: str) -> list[str]:
    return [f"{folder}/{n}" for n in list_dirs(spark, folder)
            if n.startswith("v=") and ".staging-" not in n and is_complete(spark, f"{folder}/{n}")]


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  state_partitions: int | None = None) -> None:
    """Process everything available now in micro-batches, then stop (resumes from `checkpoint`).

    A query with stateful operators fixes its number of state partitions when it first starts
    (later restarts read it from the checkpoint). `state_partitions` sets it for that first start
    only; the session's own shuffle setting is restored as soon as the query has started.
    """
    spark = stream.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        query = (stream.writeStream.foreachBatch(handler)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
    finally:
        spark.conf.set(key, previous)
    query.awaitTermination()
