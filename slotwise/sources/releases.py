"""Several tables published together: readers see all tables of one release, or all of the next.

A release is a folder of tables below a common root. It counts from the moment its name stands in the folder
`complete`, which is the last thing written; a run that stops earlier leaves the release before it in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.sources.sinks import hadoop_fs, list_dirs


def newest(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete release, or None before the first one."""
    names = list_dirs(spark, f"{root}/complete")
    return f"{root}/{max(names)}" if names else None


def publish_release(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write all tables as a new release and then switch readers to it; returns its folder.

    One writer at a time: two that run together would both write the release after the newest.
    """
    done = list_dirs(spark, f"{root}/complete")
    begun = [name for name in list_dirs(spark, root) if name.startswith("release-")]
    name = f"release-{1 + max((int(n.removeprefix('release-')) for n in done + begun), default=0):08d}"
    for table, rows in tables.items():
        rows.write.parquet(f"{root}/{name}/{table}.parquet")
    fs, mark = hadoop_fs(spark, f"{root}/complete/{name}")
    if not fs.mkdirs(mark):
        raise IOError(f"could not complete {root}/{name}")
    return f"{root}/{name}"


def read_release(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the newest complete release; they stay readable after the next one."""
    folder = newest(spark, root)
    if folder is None:
        raise FileNotFoundError(f"{root} has no complete release")
    return {name.removesuffix(".parquet"): spark.read.parquet(f"{folder}/{name}") for name in list_dirs(spark, folder)}
