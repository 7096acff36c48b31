"""Dashboard metrics and chart series.

Most series start from the same base: each order since the cutoff paired with each of its schedule
rows, or once with none (`orders_with_schedule`). Series are conditional counts over that base, so
one scan and one join feed several of them. Every series can be grouped by rep as well, which lets
the snapshot job compute all reps and the overall scope in one pass with `rollup`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions import calendar as cal
from slotwise.functions.numeric import percent, round_half_up
from slotwise.functions.times import lead_days, wall_clock
from slotwise.operators import tracking
from slotwise.operators.listings import allowed_supervisor
from slotwise.policy import DEFAULT_POLICY, Policy

DAYPARTS = ["Manhã (6h-12h)", "Tarde (12h-18h)", "Noite (18h-24h)", "Madrugada (0h-6h)"]


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def _scoped(orders: DataFrame, rep_id) -> DataFrame:
    return orders if rep_id is None else orders.filter(F.col("rep_id") == F.lit(rep_id))


def since_cutoff(orders: DataFrame, policy: Policy, rep_id=None) -> DataFrame:
    return _scoped(orders.filter(F.col("ordered_at") >= wall_clock(policy.cutoff)), rep_id)


def orders_with_schedule(orders: DataFrame, schedules: DataFrame) -> DataFrame:
    """Each order with each of its schedule rows, or once with none; orphan schedules drop out."""
    s = schedules.select("order_id", "delivery_at", "slot_start", "slot_end", "status", "note",
                         F.lit(True).alias("has_schedule"))
    return (orders.select("order_id", "rep_id", "customer_id", "ordered_at", "order_state")
            .join(s, "order_id", "left")
            .select("order_id", "rep_id", "customer_id", "ordered_at", "order_state",
                    F.coalesce(F.col("has_schedule"), F.lit(False)).alias("has_schedule"),
                    "delivery_at", "slot_start", "slot_end", "status", "note"))


def dated_schedules(orders: DataFrame, schedules: DataFrame) -> DataFrame:
    """Schedule rows with a planned date joined to their (already filtered) order."""
    return (schedules.filter(F.col("delivery_at").isNotNull())
            .select("order_id", "delivery_at", "slot_start", "status", "order_date_copy")
            .join(orders.select("order_id", "rep_id", "ordered_at", "load_id"), "order_id", "inner"))


STATUS_CLASSES = ("Pendente", "Entregue", "Agendado", "Outros")


def status_class(policy: Policy = DEFAULT_POLICY) -> Column:
    return (F.when(~F.col("has_schedule"), F.lit(STATUS_CLASSES[0]))
            .when(F.col("status") == F.lit(policy.status_delivered), F.lit(STATUS_CLASSES[1]))
            .when(F.col("delivery_at").isNotNull(), F.lit(STATUS_CLASSES[2]))
            .otherwise(F.lit(STATUS_CLASSES[3])))


def daypart(hour: Column) -> Column:
    return (F.when(hour.between(6, 11), F.lit(DAYPARTS[0]))
            .when(hour.between(12, 17), F.lit(DAYPARTS[1]))
            .when(hour.between(18, 23), F.lit(DAYPARTS[2]))
            .otherwise(F.lit(DAYPARTS[3])))


# ---- headline counts -------------------------------------------------------------------------


def kpi_counts(orders: DataFrame, schedules: DataFrame, reps: DataFrame, as_of: dt.datetime,
               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Pending, confirmed, delivered-today and active reps, overall (rep_id null) and per rep."""
    day0 = dt.datetime(as_of.year, as_of.month, as_of.day)
    day1 = day0 + dt.timedelta(days=1)
    base = orders_with_schedule(since_cutoff(orders, policy), schedules)
    per = (base.rollup("rep_id")
           .agg(_count_if(~F.col("has_schedule")).alias("pending"),
                _count_if(F.col("status") == F.lit(policy.status_confirmed)).alias("confirmed"),
                _count_if((F.col("status") == F.lit(policy.status_delivered))
                          & (F.col("delivery_at") >= wall_clock(day0)) & (F.col("delivery_at") < wall_clock(day1)))
                .alias("delivered_today"),
                F.grouping_id().alias("g")))
    rep_rows = (reps.select("rep_id", "terminated_on")
                .join(per.filter(F.col("g") == 0).drop("g"), "rep_id", "left")
                .select("rep_id",
                        F.coalesce("pending", F.lit(0)).cast("long").alias("pending"),
                        F.coalesce("confirmed", F.lit(0)).cast("long").alias("confirmed"),
                        F.col("terminated_on").isNull().cast("long").alias("active_reps"),
                        F.coalesce("delivered_today", F.lit(0)).cast("long").alias("delivered_today")))
    active = reps.agg(_count_if(F.col("terminated_on").isNull()).alias("active_reps"))
    # `active` is a one-row global aggregate; the outer join keeps it when there are no orders.
    overall = (active.join(per.filter(F.col("g") == 1), F.lit(True), "left")
               .select(F.lit(None).cast("long").alias("rep_id"),
                       F.coalesce("pending", F.lit(0)).cast("long").alias("pending"),
                       F.coalesce("confirmed", F.lit(0)).cast("long").alias("confirmed"),
                       F.col("active_reps"),
                       F.coalesce("delivered_today", F.lit(0)).cast("long").alias("delivered_today")))
    return overall.unionByName(rep_rows)


def panel_counts(orders: DataFrame, schedules: DataFrame, reps: DataFrame, as_of: dt.datetime,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Deliveries planned today and from today to today + N days (inclusive, at midnight)."""
    day0 = dt.datetime(as_of.year, as_of.month, as_of.day)
    day1 = day0 + dt.timedelta(days=1)
    dayn = day0 + dt.timedelta(days=policy.upcoming_days)
    o = orders.filter((F.col("ordered_at") >= wall_clock(policy.cutoff)) & allowed_supervisor(policy))
    s = (schedules.filter((F.col("delivery_at") >= wall_clock(day0)) & (F.col("delivery_at") <= wall_clock(dayn)))
         .select("order_id", "delivery_at")
         .join(o.select("order_id", "rep_id"), "order_id", "inner"))
    per = (s.rollup("rep_id")
           .agg(_count_if(F.col("delivery_at") < wall_clock(day1)).alias("scheduled_today"),
                F.count(F.lit(1)).cast("long").alias("scheduled_next_days"),
                F.grouping_id().alias("g")))
    rep_rows = (reps.select("rep_id")
                .join(per.filter(F.col("g") == 0).drop("g"), "rep_id", "left")
                .select("rep_id", F.coalesce("scheduled_today", F.lit(0)).cast("long").alias("scheduled_today"),
                        F.coalesce("scheduled_next_days", F.lit(0)).cast("long").alias("scheduled_next_days")))
    # A one-row frame outer-joined to the rollup total keeps the overall row when nothing matches.
    one = s.sparkSession.range(1).select(F.lit(1).alias("__one"))
    overall = one.join(per.filter(F.col("g") == 1), F.lit(True), "left").select(
        F.lit(None).cast("long").alias("rep_id"),
        F.coalesce("scheduled_today", F.lit(0)).cast("long").alias("scheduled_today"),
        F.coalesce("scheduled_next_days", F.lit(0)).cast("long").alias("scheduled_next_days"))
    return overall.unionByName(rep_rows)


# ---- chart series ------------------------------------------------------------------------------


def orders_per_day(orders: DataFrame, policy: Policy = DEFAULT_POLICY, rep_id=None,
                   by: list[str] | None = None) -> DataFrame:
    by = by or []
    o = since_cutoff(orders, policy, rep_id)
    return (o.groupBy(*by, F.to_date("ordered_at").alias("day"))
            .agg(F.count(F.lit(1)).cast("long").alias("orders"))
            .select(*by, "day", cal.day_key(F.col("day")).alias("day_key"), "orders"))


def order_status_counts(orders: DataFrame, schedules: DataFrame, policy: Policy = DEFAULT_POLICY, rep_id=None,
                        by: list[str] | None = None) -> DataFrame:
    by = by or []
    base = orders_with_schedule(since_cutoff(orders, policy, rep_id), schedules)
    return (base.groupBy(*by, status_class(policy).alias("status_class"))
            .agg(F.count(F.lit(1)).cast("long").alias("n")))


def with_share(counts: DataFrame, value: str, by: list[str] | None = None, digits: int | None = None,
               share_col: str = "percent", total_col: str | None = "total") -> DataFrame:
    """Each group's percent of its scope's total, computed on the already aggregated rows."""
    by = by or []
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    total = F.sum(value).over(w)
    out = counts.withColumn("__total", total.cast("long"))
    cols = [*counts.columns]
    if total_col:
        out = out.withColumn(total_col, F.col("__total"))
        cols.append(total_col)
    out = out.withColumn(share_col, percent(F.col(value), F.col("__total"), digits))
    return out.select(*cols, share_col)


def order_status_share(orders: DataFrame, schedules: DataFrame, policy: Policy = DEFAULT_POLICY,
                       rep_id=None) -> DataFrame:
    counts = order_status_counts(orders, schedules, policy, rep_id)
    return with_share(counts, "n")


def schedules_per_rep(orders: DataFrame, schedules: DataFrame, reps: DataFrame, policy: Policy = DEFAULT_POLICY,
                      rep_id=None, by: list[str] | None = None) -> DataFrame:
    """Dated schedules per exact rep name; namesakes merge and terminated reps count."""
    by = by or []
    s = dated_schedules(since_cutoff(orders, policy, rep_id), schedules)
    return (s.join(reps.select("rep_id", "rep_name"), "rep_id", "inner")
            .groupBy(*by, "rep_name").agg(F.count(F.lit(1)).cast("long").alias("schedules")))


def top_reps(per_rep: DataFrame, k: int = 10, by: list[str] | None = None) -> DataFrame:
    """The k names with most schedules; ties by name in code-point order.

    Without scopes this is a top-k (each partition keeps its best k rows); with scopes, a ranking
    per scope over at most one row per rep name.
    """
    by = by or []
    if not by:
        best = per_rep.orderBy(F.desc("schedules"), F.asc("rep_name")).limit(k)
        w = Window.orderBy(F.desc("schedules"), F.asc("rep_name"))
        return best.select(F.row_number().over(w).cast("int").alias("rank_no"), "rep_name", "schedules")
    w = Window.partitionBy(*by).orderBy(F.desc("schedules"), F.asc("rep_name"))
    return (per_rep.withColumn("rank_no", F.row_number().over(w).cast("int"))
            .filter(F.col("rank_no") <= k)
            .select(*by, "rank_no", "rep_name", "schedules"))


def monthly_funnel(orders: DataFrame, schedules: DataFrame, policy: Policy = DEFAULT_POLICY, rep_id=None,
                   by: list[str] | None = None) -> DataFrame:
    by = by or []
    base = orders_with_schedule(since_cutoff(orders, policy, rep_id), schedules)
    return (base.groupBy(*by, cal.month_key(F.col("ordered_at")).alias("month_key"))
            .agg(F.min("ordered_at").alias("__any"),
                 F.count(F.lit(1)).cast("long").alias("orders"),
                 _count_if(F.col("delivery_at").isNotNull()).alias("scheduled"),
                 _count_if(F.col("status") == F.lit(policy.status_delivered)).alias("delivered"))
            .select(*by, "month_key", cal.month_label(F.col("__any")).alias("month_label"), "orders", "scheduled",
                    "delivered"))


def daypart_counts(orders: DataFrame, schedules: DataFrame, as_of: dt.datetime, policy: Policy = DEFAULT_POLICY,
                   rep_id=None, by: list[str] | None = None) -> DataFrame:
    by = by or []
    start = as_of - dt.timedelta(days=policy.daypart_days)
    s = (schedules.filter(F.col("slot_start").isNotNull() & (F.col("delivery_at") >= wall_clock(start)))
         .select("order_id", "slot_start"))
    o = since_cutoff(orders, policy, rep_id).select("order_id", "rep_id")
    return (s.join(o, "order_id", "inner")
            .groupBy(*by, daypart(F.hour("slot_start")).alias("daypart"))
            .agg(F.count(F.lit(1)).cast("long").alias("schedules")))


def weekly_scheduling_rate(orders: DataFrame, schedules: DataFrame, policy: Policy = DEFAULT_POLICY, rep_id=None,
                           by: list[str] | None = None) -> DataFrame:
    by = by or []
    base = orders_with_schedule(since_cutoff(orders, policy, rep_id), schedules)
    agg = (base.groupBy(*by, cal.week_label(F.col("ordered_at")).alias("week_label"))
           .agg(F.count(F.lit(1)).cast("long").alias("orders"),
                _count_if(F.col("delivery_at").isNotNull()).alias("scheduled")))
    return agg.withColumn("rate_pct", percent(F.col("scheduled"), F.col("orders")))


def recent_schedule_trend(schedules: DataFrame, as_of: dt.datetime, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    start = cal.months_back(as_of, policy.trend_months)
    s = schedules.filter(F.col("delivery_at").isNotNull() & (F.col("order_date_copy") >= wall_clock(start)))
    return (s.groupBy(cal.month_key(F.col("order_date_copy")).alias("month_key"))
            .agg(F.min("order_date_copy").alias("__any"), F.count(F.lit(1)).cast("long").alias("schedules"))
            .select("month_key", cal.month_label_upper(F.col("__any")).alias("month_label"), "schedules"))


def tracking_class(description: Column) -> Column:
    return (F.when(description.contains("ENTREGUE"), F.lit("Entregue"))
            .when(description.isNotNull(), F.lit("Em Trânsito"))
            .otherwise(F.lit("Aguardando")))


def tracking_status_share(orders: DataFrame, schedules: DataFrame, events: DataFrame,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    s = dated_schedules(since_cutoff(orders, policy), schedules)
    latest = tracking.latest_event(events).select("load_ref", "order_ref", "description")
    joined = tracking.match_orders(s, latest, "left")
    counts = (joined.groupBy(tracking_class(F.col("description")).alias("status_class"))
              .agg(F.count(F.lit(1)).cast("long").alias("schedules")))
    return with_share(counts, "schedules", total_col=None)


def lead_time_stats(orders: DataFrame, schedules: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    s = dated_schedules(since_cutoff(orders, policy), schedules)
    d = lead_days(F.col("ordered_at"), F.col("delivery_at"))
    # Whole microseconds add up to the same average in any order of the rows.
    micros = F.timestamp_diff("MICROSECOND", F.col("ordered_at"), F.col("delivery_at")).cast("decimal(20,0)")
    agg = s.agg(F.count(F.lit(1)).cast("long").alias("schedules_counted"),
                (F.sum(micros).cast("double") / F.count(micros) / F.lit(86_400_000_000.0)).alias("a"),
                F.stddev_samp(d).alias("sd"))
    return agg.select("schedules_counted",
                      F.coalesce(round_half_up(F.col("a")), F.lit(0.0)).alias("avg_lead_days"),
                      F.coalesce(round_half_up(F.col("sd")), F.lit(0.0)).alias("stddev_lead_days"))


def conversion_rate(orders: DataFrame, schedules: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Schedule rows (dated or not) per order since the cutoff, as a percent; 0 without orders."""
    o = since_cutoff(orders, policy).select("order_id")
    n_orders = o.agg(F.count(F.lit(1)).cast("long").alias("orders"))
    n_sched = (schedules.select("order_id").join(o, "order_id", "inner")
               .agg(F.count(F.lit(1)).cast("long").alias("scheduled")))
    # Both sides are single-row global aggregates.
    both = n_orders.crossJoin(n_sched)
    return both.select("orders", "scheduled",
                       F.coalesce(percent(F.col("scheduled"), F.col("orders")), F.lit(0.0)).alias("conversion_pct"))


def schedule_lead_days(orders: DataFrame, schedules: DataFrame) -> DataFrame:
    s = dated_schedules(orders, schedules)
    return s.select("order_id", "ordered_at", "delivery_at",
                    lead_days(F.col("ordered_at"), F.col("delivery_at")).alias("lead_days"))


def lead_time_quantiles(orders: DataFrame, schedules: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile lead days per order month (rank error 1/accuracy)."""
    s = dated_schedules(orders, schedules)
    d = lead_days(F.col("ordered_at"), F.col("delivery_at"))
    q = F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy)
    return (s.groupBy(cal.month_key(F.col("ordered_at")).alias("month_key"))
            .agg(F.count(F.lit(1)).cast("long").alias("schedules"), q.alias("q"))
            .select("month_key", "schedules", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def order_calendar_keys(orders: DataFrame) -> DataFrame:
    ts = F.col("ordered_at")
    return orders.select("order_id", F.to_date(ts).alias("order_day"), cal.day_label(ts).alias("day_label"),
                         cal.month_key(ts).alias("month_key"), cal.week_no(ts).alias("week_no"),
                         cal.week_label(ts).alias("week_label"))


def slot_load(schedules: DataFrame) -> DataFrame:
    """Bookings per planned day and slot start hour, with the distinct orders among them."""
    s = schedules.filter(F.col("delivery_at").isNotNull() & F.col("slot_start").isNotNull())
    return (s.groupBy(F.to_date("delivery_at").alias("day"), F.hour("slot_start").alias("slot_hour"))
            .agg(F.count(F.lit(1)).cast("long").alias("bookings"),
                 F.countDistinct("order_id").cast("long").alias("orders")))
