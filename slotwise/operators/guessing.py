"""Signs that someone is guessing login codes: many wrong ones within minutes, by rep or by address."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.times import wall_clock
from slotwise.operators import lines

# Width of the time buckets into which a busy subject's attempts are cut.
BUCKET = dt.timedelta(hours=1)


def all_attempts(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Codes typed on the web (whose address is not logged) and in the app."""
    web = events.filter(F.col("kind") == F.lit("attempt")).select("rep_id", "ts", "code_ref", F.lit(None).cast("string").alias("ip"))
    return web.unionByName(entries.select("rep_id", "ts", "code_ref", "ip"))


def wrong_attempts(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Attempts whose code is not the newest one issued to the rep at or before that time, whatever its age."""
    issues = events.filter(F.col("kind") == F.lit("issue")).select(
        "rep_id", "ts", F.lit(None).cast("string").alias("ip"), F.lit(None).cast("string").alias("code_ref"),
        F.lit(0).alias("turn"), "event_id", F.struct("code_ref").alias("issued"))
    tries = all_attempts(events, entries).withColumns({
        "turn": F.lit(1), "event_id": F.lit(0).cast("long"), "issued": F.lit(None).cast(issues.schema["issued"].dataType)})
    known = lines.last_known(issues.unionByName(tries), ["rep_id"], F.date_trunc("HOUR", "ts"), ["ts", "turn", "event_id"],
                             F.col("issued"), "newest")
    right = F.coalesce(F.col("code_ref") == F.col("newest.code_ref"), F.lit(False))
    return known.filter((F.col("turn") == 1) & ~right).select("rep_id", "ip", "ts")


def sliding_counts(rows: DataFrame, keys: list[str], span: dt.timedelta, bucket: dt.timedelta = BUCKET) -> DataFrame:
    """Per key and time its rows (`n`) and `tally`, the key's rows later than `span` before that time and not after it.

    Each time bucket also borrows the last `span` of the one before it, so a busy key is counted by many tasks.
    """
    if span > bucket:
        raise ValueError("a bucket must be at least as long as the span")
    width, reach = (int(t / dt.timedelta(microseconds=1)) for t in (bucket, span))
    at = F.timestamp_diff("MICROSECOND", wall_clock(dt.datetime(1970, 1, 1)), F.col("ts"))
    counts = rows.groupBy(*keys, "ts").agg(F.count(F.lit(1)).alias("n")).withColumn("at", at)
    home = F.floor(F.col("at") / F.lit(width)).cast("long")
    later = F.floor((F.col("at") + F.lit(reach - 1)) / F.lit(width)).cast("long")
    lent = counts.withColumn("home", home).withColumn("bucket", F.explode(F.array_distinct(F.array(home, later))))
    within = Window.partitionBy(*keys, "bucket").orderBy("at").rangeBetween(1 - reach, 0)
    return (lent.withColumn("tally", F.sum("n").over(within)).filter(F.col("bucket") == F.col("home"))
            .select(*keys, "ts", "n", "tally"))


def guessing_alerts(events: DataFrame, entries: DataFrame, limit: int = 3, span: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """One row per subject and day on which more than `limit` wrong codes fell within `span`.

    Each attempt counts for its rep and, if known, for its address. Spans may begin on the day before.
    """
    def subject(kind: str, column: str):
        return F.struct(F.lit(kind).alias("subject_kind"), F.col(column).cast("string").alias("subject"))

    wrong = wrong_attempts(events, entries).select("ts", F.inline(F.array(subject("rep", "rep_id"), subject("address", "ip"))))
    keys = ["subject_kind", "subject"]
    tallies = sliding_counts(wrong.filter(F.col("subject").isNotNull()), keys, span)
    return (tallies.groupBy(*keys, F.to_date("ts").alias("day"))
            .agg(F.sum("n").alias("wrong_attempts"), F.max("tally").alias("peak"),
                 F.min(F.when(F.col("tally") > limit, F.col("ts"))).alias("first_alert_at"))
            .filter(F.col("peak") > limit))
