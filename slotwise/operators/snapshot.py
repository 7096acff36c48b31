"""Every dashboard series for every rep and for the whole company, in one long table.

Each series is aggregated once with grouping sets, giving the per-rep and the overall rows in the
same pass. A scope (a rep, or everything) whose series is wholly empty gets the chart's
placeholder rows with zeros instead, so screens never have to special-case missing data.

Columns: scope_rep_id (null = all reps), series, item_key, item_label, measure, value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions import calendar as cal
from slotwise.functions.numeric import percent
from slotwise.functions.times import wall_clock
from slotwise.operators import dashboard as d
from slotwise.policy import DEFAULT_POLICY, Policy

COLUMNS = ["scope_rep_id", "series", "item_key", "item_label", "measure", "value"]

# Stands in for a name where a ranking is empty.
NO_REP = "-"


def _scoped(df: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Aggregate per (rep, keys) and per keys alone in one pass; scope_rep_id null for the latter."""
    out = df.groupingSets([["rep_id", *keys], keys], "rep_id", *keys).agg(*aggs, F.grouping("rep_id").alias("__g"))
    return out.withColumn("scope_rep_id", F.when(F.col("__g") == 0, F.col("rep_id")).cast("long")).drop("__g", "rep_id")


def _measures(**values: Column) -> Column:
    return F.array(*[F.struct(F.lit(m).alias("measure"), v.cast("double").alias("value")) for m, v in values.items()])


def _long(df: DataFrame, series: str, key: Column, label: Column, measures: list[str]) -> DataFrame:
    return df.select("scope_rep_id", F.lit(series).alias("series"), key.cast("string").alias("item_key"),
                     label.cast("string").alias("item_label"), F.inline(_measures(**{m: F.col(m) for m in measures})))


def series_rows(orders: DataFrame, schedules: DataFrame, reps: DataFrame, as_of: dt.datetime,
                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    o = d.since_cutoff(orders, policy)
    pairs = d.orders_with_schedule(o, schedules)
    dated = d.dated_schedules(o, schedules)
    kpis = d.kpi_counts(orders, schedules, reps, as_of, policy).withColumnRenamed("rep_id", "scope_rep_id")
    parts = [_long(kpis, "kpis", F.lit("kpi"), F.lit("kpi"), ["pending", "confirmed", "active_reps", "delivered_today"])]

    per_day = _scoped(o.withColumn("day", F.to_date("ordered_at")), ["day"], [F.count(F.lit(1)).alias("orders")])
    parts.append(_long(per_day, "orders_per_day", cal.day_key(F.col("day")), cal.day_label(F.col("day")),
                       ["orders"]))

    # Each pair counts once in three series: by scheduling class, by order month and by week. It becomes one item
    # for each, so a single aggregation serves them all.
    keys = {"order_status": d.status_class(policy), "monthly_funnel": cal.month_key(F.col("ordered_at")),
            "weekly_rate": cal.week_label(F.col("ordered_at"))}
    items = pairs.select("rep_id", "ordered_at", "delivery_at", "status", F.inline(F.array(*[
        F.struct(F.lit(series).alias("series"), key.cast("string").alias("item_key")) for series, key in keys.items()])))
    counts = _scoped(items, ["series", "item_key"], [
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("delivery_at").isNotNull()).alias("scheduled"),
        F.count_if(F.col("status") == F.lit(policy.status_delivered)).alias("delivered"),
        F.min("ordered_at").alias("first_at")])
    rate = percent(F.col("scheduled"), F.col("orders"))
    measures = (F.when(F.col("series") == "order_status", _measures(n=F.col("orders")))
                .when(F.col("series") == "monthly_funnel",
                      _measures(orders=F.col("orders"), scheduled=F.col("scheduled"), delivered=F.col("delivered")))
                .otherwise(_measures(orders=F.col("orders"), scheduled=F.col("scheduled"), rate_pct=rate)))
    label = F.when(F.col("series") == "monthly_funnel", cal.month_label(F.col("first_at"))).otherwise(F.col("item_key"))
    parts.append(counts.select("scope_rep_id", "series", "item_key", label.alias("item_label"), F.inline(measures)))

    names = dated.join(reps.select("rep_id", "rep_name"), "rep_id")
    per_name = _scoped(names, ["rep_name"], [F.count(F.lit(1)).alias("schedules")])
    w = Window.partitionBy("scope_rep_id").orderBy(F.desc("schedules"), F.asc("rep_name"))
    top = per_name.withColumn("rank_no", F.row_number().over(w)).filter(F.col("rank_no") <= policy.top_reps)
    parts.append(_long(top, "top_reps", F.col("rank_no"), F.col("rep_name"), ["schedules"]))

    start = as_of - dt.timedelta(days=policy.daypart_days)
    recent = (schedules.filter(F.col("slot_start").isNotNull() & (F.col("delivery_at") >= wall_clock(start)))
              .select("order_id", "slot_start").join(o.select("order_id", "rep_id"), "order_id"))
    parts.append(_long(_scoped(recent.withColumn("daypart", d.daypart(F.hour("slot_start"))), ["daypart"],
                               [F.count(F.lit(1)).alias("schedules")]),
                       "daypart", F.col("daypart"), F.col("daypart"), ["schedules"]))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*COLUMNS)


def placeholders(as_of: dt.datetime, policy: Policy = DEFAULT_POLICY) -> dict[str, list[tuple]]:
    """Zero rows per series: (item_key, item_label, measure) for an empty chart."""
    today = dt.date(as_of.year, as_of.month, as_of.day)
    days = [today - dt.timedelta(days=i) for i in range(29, -1, -1)]
    months = [cal.months_back(dt.datetime(today.year, today.month, 1), i) for i in range(5, -1, -1)]
    weeks = list(dict.fromkeys(cal.week_label_of(today - dt.timedelta(weeks=i)) for i in range(3, -1, -1)))
    return {
        "orders_per_day": [(x.isoformat(), x.strftime("%d/%m"), "orders") for x in days],
        "order_status": [(s, s, "n") for s in d.STATUS_CLASSES],
        "top_reps": [("1", NO_REP, "schedules")],
        "daypart": [(p, p, "schedules") for p in d.DAYPARTS],
        "monthly_funnel": [(m.strftime("%Y-%m"), m.strftime("%b/%Y"), k) for m in months
                           for k in ("orders", "scheduled", "delivered")],
        "weekly_rate": [(w, w, k) for w in weeks for k in ("orders", "scheduled", "rate_pct")],
    }


def empty_series_fill(rows: DataFrame, reps: DataFrame, as_of: dt.datetime, policy: Policy = DEFAULT_POLICY
                      ) -> DataFrame:
    """Placeholder rows for every (scope, series) with no rows at all; scopes are all reps plus overall.

    Scopes are paired with the series names by exploding a literal list (no join), the pairs that
    have rows are removed with one anti join, and the placeholder items come from a small table
    broadcast by series name.
    """
    spark = reps.sparkSession
    names = list(placeholders(as_of, policy))
    scopes = (reps.select(F.col("rep_id").cast("long").alias("scope_rep_id"))
              .unionByName(spark.range(1).select(F.lit(None).cast("long").alias("scope_rep_id")))
              .select("scope_rep_id", F.explode(F.array(*[F.lit(n) for n in names])).alias("series")))
    present = rows.select("scope_rep_id", "series").distinct()
    missing = scopes.join(present, scopes["scope_rep_id"].eqNullSafe(present["scope_rep_id"])
                          & (scopes["series"] == present["series"]), "left_anti")
    template = spark.createDataFrame(
        [(series, k, lbl, m) for series, items in placeholders(as_of, policy).items() for k, lbl, m in items],
        "series string, item_key string, item_label string, measure string")
    return (missing.join(F.broadcast(template), "series")
            .withColumn("value", F.lit(0.0))
            .select(*COLUMNS))
