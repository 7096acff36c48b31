"""Dashboard jobs: headline counts, panel counters and every chart series as its own job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import dashboard as d
from slotwise.operators import snapshot
from slotwise.plans.common import materialize, resolve_as_of
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import new_run_dir
from slotwise.sources.tables import Tables


def kpi_cards(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Pending, confirmed, active-rep and delivered-today counts, overall and for every rep."""
    t = Tables(spark, base_dir)
    return d.kpi_counts(t.sales_orders, t.schedules, t.reps, resolve_as_of(t, policy), policy)


def panel_counters(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Deliveries planned for today and the next seven days, overall and per rep."""
    t = Tables(spark, base_dir)
    return d.panel_counts(t.sales_orders, t.schedules, t.reps, resolve_as_of(t, policy), policy)


def orders_per_day(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY, rep_id=None) -> DataFrame:
    """Orders per calendar day since the cutoff, oldest day first."""
    return d.orders_per_day(Tables(spark, base_dir).sales_orders, policy, rep_id).orderBy("day")


def orders_with_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with each of its schedule rows, or once with none."""
    t = Tables(spark, base_dir)
    return d.orders_with_schedule(t.sales_orders, t.schedules)


def order_status_counts(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY,
                        rep_id=None) -> DataFrame:
    """Orders since the cutoff by scheduling class: pending, delivered, scheduled, other."""
    t = Tables(spark, base_dir)
    return d.order_status_counts(t.sales_orders, t.schedules, policy, rep_id)


def order_status_share(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY,
                       rep_id=None) -> DataFrame:
    """The scheduling classes with each one's share of all order-schedule pairs."""
    t = Tables(spark, base_dir)
    return d.order_status_share(t.sales_orders, t.schedules, policy, rep_id)


def schedules_per_rep(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY,
                      rep_id=None) -> DataFrame:
    """Dated schedules since the cutoff per exact rep name."""
    t = Tables(spark, base_dir)
    return d.schedules_per_rep(t.sales_orders, t.schedules, t.reps, policy, rep_id)


def top_reps(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY, k: int | None = None) -> DataFrame:
    """The rep names with the most dated schedules since the cutoff."""
    t = Tables(spark, base_dir)
    per = d.schedules_per_rep(t.sales_orders, t.schedules, t.reps, policy)
    return d.top_reps(per, k or policy.top_reps)


def monthly_funnel(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY, rep_id=None) -> DataFrame:
    """Per order month: orders, those with a planned date, those marked delivered."""
    t = Tables(spark, base_dir)
    return d.monthly_funnel(t.sales_orders, t.schedules, policy, rep_id)


def daypart_counts(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY, rep_id=None) -> DataFrame:
    """Recent bookings by part of day of their slot start."""
    t = Tables(spark, base_dir)
    return d.daypart_counts(t.sales_orders, t.schedules, resolve_as_of(t, policy), policy, rep_id)


def weekly_scheduling_rate(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY,
                           rep_id=None) -> DataFrame:
    """Per seven-day week label: orders, those with a planned date, and the percent."""
    t = Tables(spark, base_dir)
    return d.weekly_scheduling_rate(t.sales_orders, t.schedules, policy, rep_id)


def recent_schedule_trend(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Dated schedules of the last six months per month of the copied order date."""
    t = Tables(spark, base_dir)
    return d.recent_schedule_trend(t.schedules, resolve_as_of(t, policy), policy)


def tracking_status_share(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Share of dated schedules by the text of their newest tracking event."""
    t = Tables(spark, base_dir)
    return d.tracking_status_share(t.sales_orders, t.schedules, t.tracking_events, policy)


def lead_time_stats(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Mean and sample deviation of order-to-delivery days since the cutoff."""
    t = Tables(spark, base_dir)
    return d.lead_time_stats(t.sales_orders, t.schedules, policy)


def conversion_rate(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Percent of orders since the cutoff that have a schedule row."""
    t = Tables(spark, base_dir)
    return d.conversion_rate(t.sales_orders, t.schedules, policy)


def schedule_lead_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fractional days from order to planned delivery for every dated schedule."""
    t = Tables(spark, base_dir)
    return d.schedule_lead_days(t.sales_orders, t.schedules)


def lead_time_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile lead days per order month."""
    t = Tables(spark, base_dir)
    return d.lead_time_quantiles(t.sales_orders, t.schedules)


def order_calendar_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day, month and week keys of every order."""
    return d.order_calendar_keys(Tables(spark, base_dir).sales_orders)


def dashboard_snapshot(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every chart series for every rep and overall, zero-filled where empty, stamped and stored.

    The long table (scope_rep_id, series, item_key, item_label, measure, value, computed_at)
    replaces a per-request cache: screens read their scope's rows instead of querying the facts.
    """
    t = Tables(spark, base_dir)
    as_of = resolve_as_of(t, policy)
    base = out_dir or new_run_dir(spark, "dashboard_snapshot")
    rows = materialize(spark, snapshot.series_rows(t.sales_orders, t.schedules, t.reps, as_of, policy),
                       "dashboard_snapshot", "series", base)
    full = rows.unionByName(snapshot.empty_series_fill(rows, t.reps, as_of, policy))
    stamped = full.withColumn("computed_at", F.localtimestamp())
    return materialize(spark, stamped, "dashboard_snapshot", "snapshot", base)


def empty_series_fill(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Placeholder zero rows for each rep (and overall) whose dashboard series is wholly empty."""
    t = Tables(spark, base_dir)
    as_of = resolve_as_of(t, policy)
    rows = snapshot.series_rows(t.sales_orders, t.schedules, t.reps, as_of, policy)
    return snapshot.empty_series_fill(rows, t.reps, as_of, policy)


def slot_load_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings per planned day and slot start hour, to see which slots fill up."""
    return d.slot_load(Tables(spark, base_dir).schedules)
