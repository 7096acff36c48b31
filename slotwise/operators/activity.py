"""Request, login and login-code logs: quota breaches, code checks and login history.

The logs are the largest tables and one address or rep can dominate them, so every operator here
aggregates with map-side partial aggregation, and the login-code check splits each rep's history
by day, carrying only a one-row-per-(rep, day) summary across days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.times import wall_clock_text
from slotwise.policy import DEFAULT_POLICY, Policy


# ---- request quotas -------------------------------------------------------------------------------


def quotas_for(route: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Array of (limit_per_window, window_minutes) structs that apply to a route."""
    def q(limit: int, minutes: int) -> Column:
        return F.struct(F.lit(limit).alias("limit_per_window"), F.lit(minutes).alias("window_minutes"))

    expr = None
    for name, limit, minutes in policy.route_quotas:
        arr = F.array(q(limit, minutes))
        expr = F.when(route == F.lit(name), arr) if expr is None else expr.when(route == F.lit(name), arr)
    default = F.array(*[q(limit, minutes) for limit, minutes in policy.default_quotas])
    return default if expr is None else expr.otherwise(default)


def window_start(ts: Column, minutes: Column) -> Column:
    """Start of the clock-aligned window of `minutes` (a divisor of a day) holding `ts`."""
    minute_of_day = F.hour(ts) * 60 + F.minute(ts)
    offset = F.floor(minute_of_day / minutes) * minutes
    return F.date_trunc("DAY", ts) + F.make_dt_interval(F.lit(0), F.lit(0), offset.cast("int"), F.lit(0))


def request_windows(log: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Each log row once per quota of its route, tagged with that quota's window start."""
    return (log.select("ip", "route", "ts", F.inline(quotas_for(F.col("route"), policy)))
            .withColumn("window_start", window_start(F.col("ts"), F.col("window_minutes"))))


def window_counts(tagged: DataFrame) -> DataFrame:
    return (tagged.groupBy("ip", "route", "limit_per_window", "window_minutes", "window_start")
            .agg(F.count(F.lit(1)).cast("long").alias("requests")))


def breaches(counts: DataFrame) -> DataFrame:
    return (counts.filter(F.col("requests") > F.col("limit_per_window"))
            .select("ip", "route", F.col("limit_per_window").cast("int"), F.col("window_minutes").cast("int"),
                    "window_start", "requests",
                    (F.col("requests") - F.col("limit_per_window")).cast("long").alias("excess")))


def quota_breaches(log: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return breaches(window_counts(request_windows(log, policy)))


def distinct_addresses_daily(log: DataFrame) -> DataFrame:
    """Requests and distinct client addresses per day and route.

    Addresses are counted with a HyperLogLog sketch of 2^14 registers: exact or nearly so for small groups and
    within about 2% for large ones, from one shuffle that carries a sketch per group instead of every address.
    """
    return (log.groupBy(F.to_date("ts").alias("day"), "route")
            .agg(F.count(F.lit(1)).cast("long").alias("requests"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("ip", 14)).cast("long").alias("approx_ips")))


# ---- login codes ----------------------------------------------------------------------------------


def _key(ts: str = "ts", eid: str = "event_id") -> Column:
    return F.struct(F.col(ts).alias("ts"), F.col(eid).alias("event_id"))


def code_outcomes(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Outcome of every code attempt against the rep's current code, in (ts, event_id) order.

    An attempt belongs to the segment opened by the rep's last issue before it. Within a segment
    the first attempt that matches or comes after expiry ends the code, and every later attempt
    finds no code. So each attempt needs its segment's issue and the segment's first ending
    attempt, both found with per-(rep, hour) windows, a small per-hour carry table and one
    grouped minimum, instead of one ordered pass over each rep's whole history.
    """
    # Hour buckets split a busy rep's history into many independent window partitions.
    ev = (events.select("event_id", "ts", "rep_id", "kind", "code_ref")
          .withColumn("bucket", F.date_trunc("HOUR", "ts")))
    issue = F.when(F.col("kind") == F.lit("issue"),
                   F.struct(F.col("ts").alias("i_ts"), F.col("event_id").alias("i_id"), F.col("code_ref").alias("i_code")))
    ev = ev.withColumn("issue", issue)
    w_bucket = (Window.partitionBy("rep_id", "bucket").orderBy("ts", "event_id")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ev = ev.withColumn("bucket_issue", F.last("issue", ignorenulls=True).over(w_bucket))
    # Newest issue of each (rep, hour), then the newest one of any earlier hour, per (rep, hour).
    per_bucket = (ev.filter(F.col("issue").isNotNull()).groupBy("rep_id", "bucket")
                  .agg(F.max_by("issue", F.struct("ts", "event_id")).alias("last_issue")))
    buckets = ev.filter(F.col("kind") == F.lit("attempt")).select("rep_id", "bucket").distinct()
    carry_in = (buckets.withColumn("last_issue", F.lit(None).cast(per_bucket.schema["last_issue"].dataType))
                .unionByName(per_bucket).groupBy("rep_id", "bucket").agg(F.max("last_issue").alias("last_issue")))
    w_rep = Window.partitionBy("rep_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = carry_in.select("rep_id", "bucket", F.last("last_issue", ignorenulls=True).over(w_rep).alias("prev_issue"))
    att = (ev.filter(F.col("kind") == F.lit("attempt"))
           .join(carry, ["rep_id", "bucket"], "left")
           .withColumn("cur", F.coalesce(F.col("bucket_issue"), F.col("prev_issue"))))
    age_us = F.timestamp_diff("MICROSECOND", F.col("cur.i_ts"), F.col("ts"))
    att = (att.withColumn("expired", age_us > F.lit(policy.code_ttl_seconds * 1_000_000))
           .withColumn("match", F.col("code_ref") == F.col("cur.i_code"))
           .withColumn("seg", F.col("cur.i_id")))
    ending = (att.filter(F.col("seg").isNotNull() & (F.col("expired") | F.col("match")))
              .groupBy("rep_id", "seg").agg(F.min(_key()).alias("end_key")))
    att = att.join(ending, ["rep_id", "seg"], "left")
    outcome = (F.when(F.col("seg").isNull(), F.lit("no_code"))
               .when(F.col("end_key").isNotNull() & (F.col("end_key") < _key()), F.lit("no_code"))
               .when(F.col("expired"), F.lit("expired"))
               .when(F.col("match"), F.lit("accepted"))
               .otherwise(F.lit("mismatch")))
    return att.select("event_id", "rep_id", "ts", outcome.alias("outcome"))


# ---- login attempts -------------------------------------------------------------------------------


def recent_attempts(attempts: DataFrame, n: int = 50) -> DataFrame:
    """The n newest attempts, numbered from 1 for the oldest of them (a top-n, bounded by n)."""
    newest = attempts.orderBy(F.desc("ts"), F.desc("event_id")).limit(n)
    w = Window.orderBy("ts", "event_id")
    return newest.select(F.row_number().over(w).cast("int").alias("seq"), "event_id", "ts", "rep_id", "rep_name",
                         "phone", "success", "details", "ip")


def login_activity(attempts: DataFrame) -> DataFrame:
    return (attempts.filter(F.col("rep_id").isNotNull()).groupBy("rep_id")
            .agg(F.count(F.lit(1)).cast("long").alias("attempts"),
                 F.count_if(F.col("success")).cast("long").alias("successes"),
                 F.count_if(~F.coalesce(F.col("success"), F.lit(False))).cast("long").alias("failures"),
                 F.min("ts").alias("first_attempt_at"),
                 F.max(F.when(F.col("success"), F.col("ts"))).alias("last_success_at"),
                 F.countDistinct("ip").cast("long").alias("distinct_ips")))


def login_notifications(attempts: DataFrame, admin_numbers: str | None) -> DataFrame:
    """One message per successful login and admin number, given as numbers with white space between them.

    A number listed twice gets one message; without numbers there are none.
    """
    numbers = F.array(*map(F.lit, dict.fromkeys((admin_numbers or "").split()))).cast("array<string>")
    when_ = wall_clock_text(F.col("ts"))
    message = F.concat(F.lit("Login de representante bem-sucedido: "), F.coalesce("rep_name", F.lit("None")), F.lit(", telefone "),
                       F.coalesce("phone", F.lit("None")), F.lit(", em "), when_)
    return (attempts.filter(F.col("success") == F.lit(True))
            .select("event_id", F.explode(numbers).alias("recipient"), "rep_name", "phone", when_.alias("attempt_time"), message.alias("message")))
