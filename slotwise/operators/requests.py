"""Rule checks for booking requests, applied to whole tables of requests at once.

A request names one order or a comma list of orders, a delivery date, a slot and a note. The
checks run in a fixed order and the first failure gives the reason code. Sequential effects
("already booked by an earlier request") are expressed as set operations over requests ordered by
(submitted_at, request_id, position): the earliest acceptable item per order is found with a
grouped minimum and joined back, which partial aggregation keeps cheap even for a hot order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions import ids as idf
from slotwise.functions.text import blank_to_null, empty_to_null, is_blank
from slotwise.functions.times import at_minutes, minute_of_day, parse_day, parse_minutes
from slotwise.policy import DEFAULT_POLICY, Policy

CREATE_KINDS = ("create", "bulk_create")
ITEM_KEY = ["submitted_at", "request_id", "position"]


def unique_requests(requests: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """One row per request_id (re-delivered copies are identical), optionally of some kinds."""
    if kinds:
        requests = requests.filter(F.col("kind").isin(*kinds))
    return requests.dropDuplicates(["request_id"])


def in_blackout(ts: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    m = minute_of_day(ts)
    return (m >= policy.blackout_start_minute) & (m < policy.blackout_end_minute)


def with_fields(requests: DataFrame) -> DataFrame:
    """Adds field_reason, delivery_day, slot minutes and slot timestamps to each request."""
    day = parse_day(F.col("delivery_date"))
    missing = is_blank(F.col("delivery_date")) | is_blank(F.col("slot_start")) | is_blank(F.col("slot_end"))
    reason = F.when(missing, F.lit("missing_field")).when(day.isNull(), F.lit("bad_date"))
    out = (requests.withColumn("field_reason", reason)
           .withColumn("delivery_day", F.when(F.col("field_reason").isNull(), day))
           .withColumn("start_min", parse_minutes(F.col("slot_start")))
           .withColumn("end_min", parse_minutes(F.col("slot_end"))))
    return (out.withColumn("slot_start_at", at_minutes(F.col("delivery_day"), F.col("start_min")))
            .withColumn("slot_end_at", at_minutes(F.col("delivery_day"), F.col("end_min")))
            .withColumn("time_ok", F.col("start_min").isNotNull() & F.col("end_min").isNotNull()))


def field_check(requests: DataFrame) -> DataFrame:
    return with_fields(requests).select("request_id", "field_reason", "delivery_day", "slot_start_at",
                                        "slot_end_at")


def explode_ids(requests: DataFrame) -> DataFrame:
    """One row per listed id (position from 1), or one row at position 0 for a rejected list."""
    tokens = idf.id_tokens(F.col("order_ids"))
    ok = idf.list_ok(tokens)
    ids = F.when(ok, F.transform(tokens, lambda t: t.try_cast("bigint"))).otherwise(
        F.array(F.lit(None).cast("bigint")))
    return (requests.withColumn("list_ok", ok)
            .select("*", F.posexplode(ids).alias("__pos", "order_id"))
            .withColumn("position", F.when(F.col("list_ok"), F.col("__pos") + 1).otherwise(F.lit(0)).cast("int"))
            .drop("__pos"))


def order_facts(orders: DataFrame) -> DataFrame:
    """Per order: customer, order day and the base day for the lead-time limit."""
    order_day = F.to_date("ordered_at")
    invoiced = (F.col("order_state") == F.lit("F")) & F.col("invoiced_at").isNotNull()
    return orders.select("order_id", "customer_id", order_day.alias("order_day"),
                         F.when(invoiced, F.to_date("invoiced_at")).otherwise(order_day).alias("base_day"),
                         F.col("ordered_at").alias("order_ordered_at"), F.lit(True).alias("order_found"))


def booked_orders(schedules: DataFrame) -> DataFrame:
    """Orders holding at least one schedule row, dated or not."""
    return schedules.select("order_id").distinct().withColumn("has_schedule", F.lit(True))


def _attach_orders(items: DataFrame, orders: DataFrame, schedules: DataFrame) -> DataFrame:
    items = items.join(order_facts(orders), "order_id", "left")
    items = items.join(booked_orders(schedules), "order_id", "left")
    return (items.withColumn("order_found", F.coalesce(F.col("order_found"), F.lit(False)))
            .withColumn("has_schedule", F.coalesce(F.col("has_schedule"), F.lit(False))))


def create_item_reason(policy: Policy = DEFAULT_POLICY) -> Column:
    """Reason from the per-order checks of a create: existence, then too early, then too late."""
    day = F.col("delivery_day")
    exempt = F.col("is_admin") | F.col("customer_id").isin(*policy.exempt_customers)
    return (F.when(~F.col("order_found"), F.lit("order_not_found"))
            .when(day <= F.col("order_day"), F.lit("too_early"))
            .when(~exempt & (day > F.date_add(F.col("base_day"), policy.max_lead_days)), F.lit("too_late")))


def edit_item_reason(policy: Policy = DEFAULT_POLICY) -> Column:
    """Reason from the per-order checks of an edit: existence, then the window for non-admins."""
    day = F.col("delivery_day")
    return (F.when(~F.col("order_found"), F.lit("order_not_found"))
            .when(~F.col("is_admin") & (day < F.date_add(F.col("order_day"), 1)), F.lit("too_early"))
            .when(~F.col("is_admin") & (day > F.date_add(F.col("order_day"), policy.max_lead_days)),
                  F.lit("too_late")))


# ---- create, best effort per item ---------------------------------------------------------------


def create_items(requests: DataFrame, orders: DataFrame, schedules: DataFrame,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every item of every create request with its reason, in the order a serial run would judge them."""
    items = request_items(requests, orders, schedules, CREATE_KINDS)
    pre = (F.when(~F.col("list_ok"), F.lit("bad_id_list"))
           .when(F.col("field_reason").isNotNull(), F.col("field_reason"))
           .when(in_blackout(F.col("submitted_at"), policy), F.lit("blackout"))
           .otherwise(create_item_reason(policy)))
    items = items.withColumn("pre_reason", pre)
    # An item would be accepted unless an earlier item already booked its order.
    candidate = F.col("pre_reason").isNull() & ~F.col("has_schedule") & F.col("time_ok")
    key = F.struct(*[F.col(c) for c in ITEM_KEY])
    first = (items.filter(candidate).groupBy("order_id").agg(F.min(key).alias("first_key")))
    items = items.join(first, "order_id", "left")
    taken = F.col("has_schedule") | (F.col("first_key").isNotNull() & (F.col("first_key") < key))
    reason = (F.when(F.col("pre_reason").isNotNull(), F.col("pre_reason"))
              .when(taken, F.lit("already_scheduled"))
              .when(~F.col("time_ok"), F.lit("bad_time"))
              .otherwise(F.lit("accepted")))
    return items.withColumn("reason", reason).drop("first_key")


def new_bookings(accepted: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Schedule rows for accepted items: midnight of the day, slots on that day, empty note as null."""
    return accepted.select(
        "order_id",
        F.col("delivery_day").cast("timestamp_ntz").alias("delivery_at"),
        F.col("slot_start_at").alias("slot_start"),
        F.col("slot_end_at").alias("slot_end"),
        empty_to_null(F.col("note")).alias("note"),
        F.lit(policy.status_confirmed).alias("status"),
        F.col("submitted_at").alias("created_at"),
        F.col("order_ordered_at").alias("order_date_copy"))


def rejection_summary(items: DataFrame) -> DataFrame:
    """Per request and reason: item count and sorted order ids; request totals repeated on each row.

    Lists are per request, so each collected group is bounded by one request's id list.
    """
    per = (items.groupBy("request_id", "reason")
           .agg(F.count(F.lit(1)).cast("long").alias("item_count"),
                F.array_sort(F.collect_list("order_id")).alias("order_ids")))
    tot = (items.groupBy("request_id")
           .agg(F.count_if(F.col("reason") == F.lit("accepted")).cast("long").alias("accepted_total"),
                F.count_if(F.col("reason") != F.lit("accepted")).cast("long").alias("rejected_total")))
    return (per.join(tot, "request_id")
            .select("request_id", "reason", "item_count", "order_ids", "accepted_total", "rejected_total",
                    (F.col("accepted_total") > 0).alias("success")))


def outcome_daily(items: DataFrame) -> DataFrame:
    return (items.groupBy(F.to_date("submitted_at").alias("day"), "kind", "reason")
            .agg(F.count(F.lit(1)).cast("long").alias("items"),
                 F.countDistinct("request_id").cast("long").alias("requests")))


# ---- edits ----------------------------------------------------------------------------------------


def edit_verdicts(requests: DataFrame, orders: DataFrame, schedules: DataFrame,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Single edits, each judged alone against the starting schedules."""
    req = with_fields(unique_requests(requests, ("edit",)))
    req = req.withColumn("order_id", idf.single_id(F.col("order_ids")))
    req = _attach_orders(req, orders, schedules)
    reason = (F.when(F.col("order_id").isNull(), F.lit("bad_id_list"))
              .when(F.col("field_reason").isNotNull(), F.col("field_reason"))
              .when(~F.col("has_schedule"), F.lit("schedule_not_found"))
              .when(edit_item_reason(policy).isNotNull(), edit_item_reason(policy))
              .when(~F.col("time_ok"), F.lit("bad_time"))
              .otherwise(F.lit("accepted")))
    return req.withColumn("reason", reason)


def latest_changes(accepted: DataFrame) -> DataFrame:
    """Per order, the values of its last accepted change by (submitted_at, request_id)."""
    values = F.struct(F.col("delivery_day").cast("timestamp_ntz").alias("delivery_at"),
                      F.col("slot_start_at").alias("slot_start"), F.col("slot_end_at").alias("slot_end"),
                      blank_to_null(F.col("note")).alias("note"))
    return (accepted.groupBy("order_id")
            .agg(F.max_by(values, F.struct("submitted_at", "request_id")).alias("v"))
            .select("order_id", "v.*"))


REQUEST_COLUMNS = ["kind", "submitted_at", "is_admin", "note", "list_ok", "field_reason", "delivery_day",
                   "slot_start_at", "slot_end_at", "time_ok"]


def request_items(requests: DataFrame, orders: DataFrame, schedules: DataFrame, kinds: tuple[str, ...]
                  ) -> DataFrame:
    """Items of the unique requests of some kinds, with request fields, order facts and booking flags.

    Every request has at least one item (a rejected list gives one at position 0), so batch-level
    verdicts can be aggregated from the items alone; storing this table once lets several verdicts
    and writes reuse it. Items don't carry their request's id list, whose length they would multiply.
    """
    req = with_fields(unique_requests(requests, kinds))
    return _attach_orders(explode_ids(req).drop("order_ids"), orders, schedules)


def _per_batch(items: DataFrame, item_reason: Column, flagged: Column) -> DataFrame:
    """One row per request: its fields, flagged ids (sorted, distinct) and first failing item reason."""
    items = items.withColumn("item_reason", F.when(F.col("list_ok"), item_reason))
    return (items.groupBy("request_id")
            .agg(F.any_value(F.struct(*REQUEST_COLUMNS)).alias("request"),
                 F.array_sort(F.array_distinct(F.collect_list(
                     F.when(F.col("list_ok") & flagged, F.col("order_id"))))).alias("flagged_ids"),
                 F.min_by("item_reason", F.when(F.col("item_reason").isNotNull(), F.col("position")))
                 .alias("first_item_reason"))
            .select("request_id", "request.*", "flagged_ids", "first_item_reason"))


def bulk_edit_verdicts(items: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All-or-nothing verdict per bulk edit, from `request_items(..., ("bulk_edit",))`."""
    batch = _per_batch(items, edit_item_reason(policy), ~F.col("has_schedule"))
    reason = (F.when(~F.col("list_ok"), F.lit("bad_id_list"))
              .when(F.col("field_reason").isNotNull(), F.col("field_reason"))
              .when(F.size("flagged_ids") > 0, F.lit("schedule_not_found"))
              .when(F.col("first_item_reason").isNotNull(), F.col("first_item_reason"))
              .when(~F.col("time_ok"), F.lit("bad_time"))
              .otherwise(F.lit("accepted")))
    batch = batch.withColumn("reason", reason)
    return batch.withColumn(
        "missing_ids", F.when(F.col("reason") == F.lit("schedule_not_found"), F.col("flagged_ids"))
        .otherwise(F.array().cast("array<bigint>")))


# ---- bulk create, all or nothing ------------------------------------------------------------------


def bulk_create_checks(items: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Batch-level checks against the starting schedules, from `request_items(..., ("bulk_create",))`.

    `static_reason` is the first failure that does not depend on other batches; `booked_ids` lists
    ids already holding a schedule row.
    """
    batch = _per_batch(items, create_item_reason(policy), F.col("has_schedule"))
    static = (F.when(~F.col("list_ok"), F.lit("bad_id_list"))
              .when(F.col("field_reason").isNotNull(), F.col("field_reason"))
              .when(in_blackout(F.col("submitted_at"), policy), F.lit("blackout"))
              .when(F.col("first_item_reason").isNotNull(), F.col("first_item_reason")))
    return batch.withColumnRenamed("flagged_ids", "booked_ids").withColumn("static_reason", static)


def bulk_create_verdicts(items: DataFrame, policy: Policy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """All batches judged against the starting schedules, then a survivor sharing an order with an
    earlier survivor becomes `batch_conflict`. Returns (verdicts, distinct items of survivors)."""
    batch = bulk_create_checks(items, policy)
    reason = (F.when(F.col("static_reason").isNotNull(), F.col("static_reason"))
              .when(F.size("booked_ids") > 0, F.lit("already_scheduled"))
              .when(~F.col("time_ok"), F.lit("bad_time"))
              .otherwise(F.lit("accepted")))
    batch = batch.withColumn("phase_reason", reason)
    survivors = batch.filter(F.col("phase_reason") == F.lit("accepted")).select("request_id")
    s_items = (items.join(survivors, "request_id", "left_semi")
               .select("request_id", "submitted_at", "order_id", "order_ordered_at").distinct())
    key = F.struct("submitted_at", "request_id")
    first = s_items.groupBy("order_id").agg(F.min(key).alias("first_key"))
    conflicts = (s_items.join(first, "order_id")
                 .filter(F.col("first_key") < key)
                 .groupBy("request_id").agg(F.array_sort(F.collect_set("order_id")).alias("shared")))
    batch = batch.join(conflicts, "request_id", "left")
    final = F.when((F.col("phase_reason") == F.lit("accepted")) & F.col("shared").isNotNull(),
                   F.lit("batch_conflict")).otherwise(F.col("phase_reason"))
    ids = (F.when(final == F.lit("already_scheduled"), F.col("booked_ids"))
           .when(final == F.lit("batch_conflict"), F.col("shared"))
           .otherwise(F.array().cast("array<bigint>")))
    verdicts = batch.withColumn("reason", final).withColumn("conflict_ids", ids)
    return verdicts, s_items


def queue_delay(requests: DataFrame) -> DataFrame:
    """Per submission day and kind: requests that waited in the offline queue and how long they waited."""
    q = unique_requests(requests).filter(F.col("queued_at").isNotNull())
    wait = F.timestamp_diff("MICROSECOND", F.col("queued_at"), F.col("submitted_at")) / F.lit(1_000_000.0)
    return (q.groupBy(F.to_date("submitted_at").alias("day"), "kind")
            .agg(F.count(F.lit(1)).cast("long").alias("queued_requests"),
                 F.round(F.avg(wait), 1).alias("avg_wait_seconds"),
                 F.max(wait).alias("max_wait_seconds")))
