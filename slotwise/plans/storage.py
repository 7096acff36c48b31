"""Storage jobs: typed snapshots of the raw tables, and a month-partitioned, key-clustered layout.

`source_ingest` is the first step of a pipeline: it checks every raw table against its declared
schema, removes exact repeated rows and publishes each snapshot whole. A snapshot that is already
complete is set aside for the new one, so a stopped run can simply be started again with the same output folder.

`table_layout` rewrites the three fact tables partitioned by month, so date filters prune whole
folders, and bucketed and sorted by order key, so joins on the order key can skip the shuffle and
an order's rows sit together. Statistics are computed for the cost-based optimizer.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.functions import calendar as cal
from slotwise.session import new_run_dir
from slotwise.sources.sinks import publish
from slotwise.sources.tables import TABLE_NAMES, read_table

INGEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()), T.StructField("rows_repeated", T.LongType()),
])

# Table, time column that picks the month partition, and the key its rows are clustered by.
LAYOUT = (
    ("sales_orders", "ordered_at", "order_id"),
    ("schedules", "delivery_at", "order_id"),
    ("tracking_events", "registered_at", "order_ref"),
)

LAYOUT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("partitions", T.LongType()),
    T.StructField("rows_written", T.LongType()),
])


def source_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                  tables: tuple[str, ...] = TABLE_NAMES, parallel_tables: int = 4) -> DataFrame:
    """Check, de-duplicate and snapshot every raw table; one row of counts per table.

    Snapshots land in `<out_dir>/<table>`; all schemas are checked before anything is written.
    """
    base = out_dir or new_run_dir(spark, "source_ingest")
    frames = {name: read_table(spark, base_dir, name, every_part=True) for name in tables}

    def snapshot(name: str) -> tuple[str, int, int, int]:
        df = frames[name]
        path = publish(df.distinct(), f"{base}/{name}")
        read = df.count()
        written = spark.read.parquet(path).count()
        return name, read, written, read - written

    # Tables are independent: submitting their jobs together keeps the executors busy while the
    # small tables finish, instead of running many short jobs one after another.
    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        rows = list(pool.map(snapshot, frames))
    return spark.createDataFrame(rows, INGEST_SCHEMA)


def table_layout(spark: SparkSession, base_dir: str, out_dir: str | None = None, buckets: int = 16,
                 table_prefix: str | None = None) -> DataFrame:
    """Write orders, schedules and tracking events partitioned by month and bucketed by order key.

    Each table is registered in the session catalog (`<prefix>_<table>`) at a path under
    `out_dir`, and analysed so the optimizer knows sizes and column statistics.
    """
    base = out_dir or new_run_dir(spark, "table_layout")
    prefix = table_prefix or f"layout_{uuid.uuid4().hex[:8]}"
    rows = []
    for name, time_col, key in LAYOUT:
        df = read_table(spark, base_dir, name)
        cols = df.columns
        # Rows meet by month and bucket; adaptive execution splits large groups among tasks and joins small ones.
        laid = (df.withColumn("month", cal.month_key(F.col(time_col)))
                .withColumn("__bucket", F.pmod(F.hash(key), F.lit(buckets)))
                .hint("rebalance", F.col("month"), F.col("__bucket")).drop("__bucket"))
        table = f"{prefix}_{name}"
        (laid.write.mode("overwrite").format("parquet").partitionBy("month")
         .bucketBy(buckets, key).sortBy(key)
         .option("path", f"{base}/{name}").saveAsTable(table))
        spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR COLUMNS {', '.join(cols)}")
        back = spark.table(table)
        stats = back.agg(F.count(F.lit(1)).alias("n"),
                         (F.countDistinct("month") + F.max(F.col("month").isNull().cast("int"))).alias("p")).first()
        rows.append((name, int(stats["p"] or 0), int(stats["n"])))
    return spark.createDataFrame(rows, LAYOUT_SCHEMA)
