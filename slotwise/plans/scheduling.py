"""Booking jobs: judge create and edit requests and write verdicts and the resulting schedules.

Verdicts are written before anything derived from them, so the bookings appended or the new
schedules snapshot come from exactly the verdicts returned, and a rerun of a lazy plan can never
see its own output as "already scheduled".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import replay
from slotwise.operators import requests as rq
from slotwise.plans.common import materialize
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import new_run_dir
from slotwise.sources.sinks import keyed_replace, publish
from slotwise.sources.tables import Tables

ITEM_COLUMNS = ["request_id", "position", "order_id", "reason"]


def request_order_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's comma-separated id list as one row per id, or one rejected-list row."""
    req = rq.unique_requests(Tables(spark, base_dir).schedule_requests)
    return rq.explode_ids(req).select("request_id", "position", "order_id", "list_ok")


def request_field_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Presence and parsing of each request's date and slot fields."""
    return rq.field_check(rq.unique_requests(Tables(spark, base_dir).schedule_requests))


def blackout_requests(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Create requests submitted inside the evening blackout window, admins included."""
    req = rq.unique_requests(Tables(spark, base_dir).schedule_requests, rq.CREATE_KINDS)
    return (req.filter(rq.in_blackout(F.col("submitted_at"), policy))
            .select("request_id", "kind", "submitted_at", "is_admin"))


def request_queue_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many requests per day and kind came through the offline queue, and how long they waited."""
    return rq.queue_delay(Tables(spark, base_dir).schedule_requests)


def create_items(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every item of every create request with its reason and request fields (not stored)."""
    t = Tables(spark, base_dir)
    return rq.create_items(t.schedule_requests, t.sales_orders, t.schedules, policy)


def add_bookings(spark: SparkSession, base_dir: str, base: str, rows: DataFrame) -> None:
    """Write new bookings as `schedules_added`, and as `schedules` the table that holds them and all earlier ones."""
    added = spark.read.parquet(publish(rows, f"{base}/schedules_added"))
    publish(Tables(spark, base_dir).schedules.unionByName(added), f"{base}/schedules")


def schedule_create_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Judge every create item (best effort per item) and append the accepted bookings.

    Writes `verdicts`, `schedules_added` (the new rows, status CONFIRMADO) and `schedules` under the run folder.
    """
    base = out_dir or new_run_dir(spark, "schedule_create_requests")
    items = create_items(spark, base_dir, policy).select(
        *ITEM_COLUMNS, "kind", "submitted_at", "delivery_day", "slot_start_at", "slot_end_at", "note",
        "order_ordered_at")
    stored = materialize(spark, items, "schedule_create_requests", "verdicts", base)
    accepted = stored.filter(F.col("reason") == F.lit("accepted"))
    add_bookings(spark, base_dir, base, rq.new_bookings(accepted, policy))
    return stored.select(*ITEM_COLUMNS)


def rejection_summary(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per create request and reason: item counts, sorted order ids, request totals and success."""
    return rq.rejection_summary(create_items(spark, base_dir, policy))


def request_outcome_daily(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Create item verdicts counted per submission day, request kind and reason."""
    return rq.outcome_daily(create_items(spark, base_dir, policy))


def schedule_edit_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Judge single edits and write a schedules snapshot with the last accepted edit per order."""
    t = Tables(spark, base_dir)
    base = out_dir or new_run_dir(spark, "schedule_edit_requests")
    v = rq.edit_verdicts(t.schedule_requests, t.sales_orders, t.schedules, policy).select(
        "request_id", "order_id", "reason", "submitted_at", "delivery_day", "slot_start_at", "slot_end_at", "note")
    stored = materialize(spark, v, "schedule_edit_requests", "verdicts", base)
    changes = rq.latest_changes(stored.filter(F.col("reason") == F.lit("accepted")))
    publish(keyed_replace(t.schedules, changes, ["order_id"], ["delivery_at", "slot_start", "slot_end", "note"]),
            f"{base}/schedules")
    return stored.select("request_id", "order_id", "reason")


def stored_items(spark: SparkSession, base_dir: str, kinds: tuple[str, ...], job: str, base: str) -> DataFrame:
    """Items of the unique requests of `kinds`, with order facts, written once and read back."""
    t = Tables(spark, base_dir)
    return materialize(spark, rq.request_items(t.schedule_requests, t.sales_orders, t.schedules, kinds),
                       job, "items", base)


def bulk_schedule_edit(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Judge bulk edits all-or-nothing and apply accepted batches, later batches winning."""
    t = Tables(spark, base_dir)
    base = out_dir or new_run_dir(spark, "bulk_schedule_edit")
    items = stored_items(spark, base_dir, ("bulk_edit",), "bulk_schedule_edit", base)
    stored = materialize(spark, rq.bulk_edit_verdicts(items, policy).select(
        "request_id", "reason", "missing_ids", "submitted_at", "delivery_day", "slot_start_at", "slot_end_at", "note"),
        "bulk_schedule_edit", "verdicts", base)
    ok = stored.filter(F.col("reason") == F.lit("accepted")).drop("reason", "missing_ids")
    listed = items.select("request_id", "order_id").distinct()
    changes = rq.latest_changes(listed.join(ok, "request_id"))
    publish(keyed_replace(t.schedules, changes, ["order_id"], ["delivery_at", "slot_start", "slot_end", "note"]),
            f"{base}/schedules")
    return stored.select("request_id", "reason", "missing_ids")


def bulk_create_all_or_nothing(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                               policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Judge bulk creates as whole batches without double booking, and append accepted batches."""
    base = out_dir or new_run_dir(spark, "bulk_create_all_or_nothing")
    items = stored_items(spark, base_dir, ("bulk_create",), "bulk_create_all_or_nothing", base)
    verdicts, s_items = rq.bulk_create_verdicts(items, policy)
    stored = materialize(spark, verdicts.select("request_id", "reason", "conflict_ids", "delivery_day",
                                                "slot_start_at", "slot_end_at", "note"),
                         "bulk_create_all_or_nothing", "verdicts", base)
    ok = stored.filter(F.col("reason") == F.lit("accepted")).drop("reason", "conflict_ids")
    add_bookings(spark, base_dir, base, rq.new_bookings(s_items.join(ok, "request_id"), policy))
    return stored.select("request_id", "reason", "conflict_ids")


def bulk_create_serial_replay(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Bulk create batches as a serial application would apply them, one after another.

    Each batch sees the starting schedules plus the orders written by earlier accepted batches.
    The greedy order is resolved in rounds (see `slotwise.operators.replay`), each round's state
    stored under the run folder.
    """
    base = out_dir or new_run_dir(spark, "bulk_create_serial_replay")
    items = stored_items(spark, base_dir, ("bulk_create",), "bulk_create_serial_replay", base)
    batch = materialize(spark, rq.bulk_create_checks(items, policy).select(
        "request_id", "submitted_at", "static_reason", "booked_ids", "time_ok", "delivery_day", "slot_start_at",
        "slot_end_at", "note"), "bulk_create_serial_replay", "batches", base)
    listed = items.filter(F.col("list_ok")).select("request_id", "submitted_at", "order_id", "order_ordered_at")
    open_ = F.col("static_reason").isNull() & (F.size("booked_ids") == 0)
    cand = batch.filter(open_ & F.col("time_ok"))
    cand_items = materialize(spark, listed.join(cand.select(*replay.BATCH), replay.BATCH, "left_semi").distinct(),
                             "bulk_create_serial_replay", "candidate_items", base)
    # Only candidates sharing an order with another candidate need the rounds; the rest are accepted.
    c_items = materialize(spark, replay.contested(cand_items), "bulk_create_serial_replay", "contested_items", base)
    state = replay.start_state(c_items.select(*replay.BATCH).distinct())
    rounds = 0
    while state.filter(F.col("state") == F.lit("U")).limit(1).count() > 0:
        rounds += 1
        state = materialize(spark, replay.resolve_round(c_items, state), "bulk_create_serial_replay",
                            f"round-{rounds}", base)
    uncontested = cand.select(*replay.BATCH).join(state.select(*replay.BATCH), replay.BATCH, "left_anti")
    state = state.unionByName(uncontested.withColumn("state", F.lit("A")))
    acc = state.filter(F.col("state") == F.lit("A")).select(*replay.BATCH)
    acc_items = cand_items.join(acc, replay.BATCH, "left_semi")
    late = batch.filter(open_ & ~F.col("time_ok")).select(*replay.BATCH)
    earlier = replay.booked_by_earlier(listed.join(late, replay.BATCH, "left_semi"), acc_items)
    written = acc_items.groupBy("request_id").agg(F.array_sort(F.collect_set("order_id")).alias("written"))
    v = (batch.join(state.select("request_id", "state"), "request_id", "left")
         .join(earlier, "request_id", "left").join(written, "request_id", "left"))
    reason = (F.when(F.col("static_reason").isNotNull(), F.col("static_reason"))
              .when(F.size("booked_ids") > 0, F.lit("already_scheduled"))
              .when(F.col("state") == F.lit("A"), F.lit("accepted"))
              .when(F.col("state") == F.lit("R"), F.lit("already_scheduled"))
              .when(F.col("booked_earlier"), F.lit("already_scheduled"))
              .otherwise(F.lit("bad_time")))
    v = v.select("request_id", reason.alias("reason"),
                 F.coalesce(F.col("written"), F.array().cast("array<bigint>")).alias("written_ids"))
    stored = materialize(spark, v, "bulk_create_serial_replay", "verdicts", base)
    rows = acc_items.join(batch.drop("submitted_at"), "request_id")
    add_bookings(spark, base_dir, base, rq.new_bookings(rows, policy))
    return stored
