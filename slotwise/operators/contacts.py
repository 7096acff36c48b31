"""Reps, employees and phone numbers: lookups, directory search, phone cleaning and updates.

Staff tables are usually small enough for Spark to broadcast them to the larger request and change tables; it
checks their size itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions import phones
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.sources.sinks import keyed_replace


def shown_phone(c: Column) -> Column:
    """Profile display: null or empty becomes ''; anything else, blanks included, is kept."""
    return F.when(c.isNull() | (c == F.lit("")), F.lit("")).otherwise(c)


def shown_supervisor(c: Column) -> Column:
    """Supervisor 0 means none."""
    return F.when(c == F.lit(0), F.lit(None).cast("long")).otherwise(c)


def normalize_phones(reps: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return reps.select("rep_id", "phone",
                       phones.normalize_phone(F.col("phone"), policy.country_code).alias("phone_normalized"))


def audit_phones(reps: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return reps.select("rep_id", phones.digit_count(F.col("phone")).alias("digit_count"),
                       phones.phone_ok(F.col("phone"), policy.min_phone_digits, policy.max_phone_digits)
                       .alias("strict_ok"),
                       phones.phone_ok(F.col("phone"), 1, policy.max_phone_digits).alias("lenient_ok"))


def storable_phones(changes: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return changes.select("request_id", "rep_id", "phone",
                          phones.storable_phone(F.col("phone"), policy.max_phone_digits).alias("stored_phone"))


def rep_lookup(reps: DataFrame, ids: DataFrame) -> DataFrame:
    """Rep records for a set of ids, terminated reps included; unknown ids give no row."""
    return (reps.join(ids.select("rep_id"), "rep_id", "left_semi")
            .select("rep_id", "rep_name", shown_phone(F.col("phone")).alias("phone"),
                    shown_supervisor(F.col("supervisor_id")).alias("supervisor_id")))


def like_term(term: str) -> str:
    """A LIKE pattern that contains `term`, where only % and _ act as wildcards."""
    return "%" + term.replace("\\", "\\\\") + "%"


def rep_search(reps: DataFrame, name_term: str | None = None, supervisor_term: str | None = None) -> DataFrame:
    """Active reps whose name (any case) or id text contains `name_term`, and supervisor text `supervisor_term`."""
    r = reps.filter(F.col("terminated_on").isNull())
    if name_term is not None:
        name_pat = like_term(name_term.upper())
        id_pat = like_term(name_term)
        r = r.filter(F.upper("rep_name").like(name_pat) | F.col("rep_id").cast("string").like(id_pat))
    if supervisor_term is not None:
        r = r.filter(F.coalesce(F.col("supervisor_id").cast("string").like(like_term(supervisor_term)),
                                F.lit(False)))
    return r.select("rep_id", "rep_name", shown_phone(F.col("phone")).alias("phone"),
                    shown_phone(F.col("phone")).alias("phone_copy"),
                    shown_supervisor(F.col("supervisor_id")).alias("supervisor_id"))


def login_names(requests: DataFrame) -> DataFrame:
    """Distinct logins that are names rather than numeric ids."""
    return (requests.select(F.col("actor").alias("login"))
            .filter(F.col("login").isNotNull() & F.col("login").rlike("[^0-9]"))
            .distinct())


def employee_lookup(employees: DataFrame, logins: DataFrame) -> DataFrame:
    """Active, credentialed employees by case-insensitive nickname; the smallest id wins."""
    e = employees.filter((F.col("has_credential") == F.lit(True)) & (F.col("employment_state") == F.lit("A"))
                         & F.col("nickname").isNotNull())
    e = e.select(F.upper("nickname").alias("__key"), "employee_id", "nickname")
    matched = logins.join(e, F.upper(F.col("login")) == F.col("__key"), "inner")
    return (matched.groupBy("login")
            .agg(F.min(F.struct("employee_id", "nickname")).alias("m"))
            .select("login", F.col("m.employee_id").alias("employee_id"), F.col("m.nickname").alias("nickname")))


def audit_actor(requests: DataFrame, reps: DataFrame, employees: DataFrame) -> DataFrame:
    """Who made each request: rep name (non-admins), else employee nickname, else the raw login."""
    r = reps.select(F.col("rep_id").cast("string").alias("__rep_key"), "rep_name")
    e = (employees.filter(F.col("nickname").isNotNull())
         .select(F.col("employee_id").cast("string").alias("__emp_key"), "nickname"))
    q = requests.select("request_id", "actor", "is_admin")
    q = q.join(r, (F.col("actor") == F.col("__rep_key")) & ~F.col("is_admin"), "left")
    q = q.join(e, F.col("actor") == F.col("__emp_key"), "left")
    source = (F.when(F.col("actor").isNull(), F.lit(None).cast("string"))
              .when(F.col("__rep_key").isNotNull(), F.lit("rep"))
              .when(F.col("__emp_key").isNotNull(), F.lit("employee"))
              .otherwise(F.lit("login")))
    name = (F.when(F.col("actor").isNull(), F.lit(None).cast("string"))
            .when(F.col("__rep_key").isNotNull(), F.col("rep_name"))
            .when(F.col("__emp_key").isNotNull(), F.col("nickname"))
            .otherwise(F.col("actor")))
    return q.select("request_id", "actor", name.alias("actor_name"), source.alias("source"))


def phone_verdicts(changes: DataFrame, reps: DataFrame, rule: str = "lenient",
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Reason, stored digits and whether the rep exists, for every phone change request."""
    if rule not in ("lenient", "strict"):
        raise ValueError("rule must be 'lenient' or 'strict'")
    p = F.col("phone")
    n = F.length(phones.ascii_digits(p))
    reason = (F.when(p.isNull() | (p == F.lit("")), F.lit("missing"))
              .when(n == 0, F.lit("no_digits"))
              .when(n > policy.max_phone_digits, F.lit("too_long")))
    if rule == "strict":
        reason = reason.when(n < policy.min_phone_digits, F.lit("too_short"))
    reason = reason.otherwise(F.lit("accepted"))
    known = reps.select("rep_id", F.lit(True).alias("__known"))
    return (changes.join(known, "rep_id", "left")
            .select("request_id", "rep_id", reason.alias("reason"), "submitted_at",
                    F.when(reason == F.lit("accepted"), phones.ascii_digits(p)).alias("stored_phone"),
                    F.coalesce(F.col("__known"), F.lit(False)).alias("matched")))


def apply_phone_changes(reps: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Reps with each matched rep's phone set by its latest accepted request (time, then id)."""
    final = (verdicts.filter((F.col("reason") == F.lit("accepted")) & F.col("matched"))
             .groupBy("rep_id")
             .agg(F.max_by("stored_phone", F.struct("submitted_at", "request_id")).alias("phone")))
    return keyed_replace(reps, final, ["rep_id"], ["phone"])
