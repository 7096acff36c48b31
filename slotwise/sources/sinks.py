"""Writing results: snapshots published whole, appends, keyed replacements and JSON exports.

Parquet folders have no transactions, so a snapshot is written to a staging folder first and
renamed into place once Spark has committed every file. Readers therefore see either the old state
or the complete new one, never part of a write. Paths go through Hadoop's FileSystem so the same
code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Zoneless times in JSON exports, to the microsecond.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A folder written by Spark carries a _SUCCESS marker once every task has committed."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def holds_parts(spark: SparkSession, path: str) -> bool:
    """Whether a folder has committed part files, with or without the marker that follows them."""
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath)) and any(s.getPath().getName().startswith("part-") for s in fs.listStatus(jpath))


def qualified(spark: SparkSession, path: str) -> str:
    """The full address of a path, the same from every working directory."""
    fs, jpath = hadoop_fs(spark, path)
    return fs.makeQualified(jpath).toString()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None,
            fmt: str = "parquet", options: dict | None = None, keep: bool = False) -> str:
    """Write `df` as a complete folder at `path`.

    An earlier complete folder there gives way: it is kept beside the new one as `<path>.before-<id>`. With
    `keep` it stays as it is and nothing is written, for retries whose result is known to be the same.
    """
    spark = df.sparkSession
    replaced = is_complete(spark, path)
    if replaced and keep:
        return path
    if not replaced and path_exists(spark, path):
        # Not written by this function (it only ever renames finished folders into place).
        raise IOError(f"{path} exists but is not a complete snapshot; refusing to write over it")
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("overwrite").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    fs, src = hadoop_fs(spark, staging)
    _, dst = hadoop_fs(spark, path)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if replaced and not fs.rename(dst, hadoop_fs(spark, f"{path.rstrip('/')}.before-{uuid.uuid4().hex[:8]}")[1]):
        raise IOError(f"could not set the earlier {path} aside")
    if not fs.rename(src, dst):
        raise IOError(f"could not publish {staging} as {path}")
    return path


def write_batch_output(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite one micro-batch's own folder, so a retried batch replaces its earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(path)


def keyed_replace(current: DataFrame, changes: DataFrame, key: list[str],
                  columns: list[str]) -> DataFrame:
    """Replace `columns` on every row of `current` whose key has a row in `changes`.

    `changes` must hold at most one row per key. Matched rows take the new values even when they
    are null (an edit may clear a note); unmatched rows and other columns stay as they are.
    """
    tagged = changes.select(*key, *[F.col(c).alias(f"__new_{c}") for c in columns],
                            F.lit(True).alias("__matched"))
    joined = current.join(tagged, on=key, how="left")
    out: list[Column] = []
    for c in current.columns:
        if c in columns:
            out.append(F.when(F.col("__matched"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def export_json(df: DataFrame, path: str) -> str:
    """JSON lines, one object per row, with null fields written out instead of dropped."""
    return publish(df, path, fmt="json",
                   options={"ignoreNullFields": "false", "timestampNTZFormat": JSON_TIME_FORMAT})
