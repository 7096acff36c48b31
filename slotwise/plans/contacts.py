"""Contact jobs: rep and employee lookups, the rep directory export and phone cleaning and updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import contacts, phone_history
from slotwise.plans.common import materialize
from slotwise.policy import DEFAULT_POLICY, Policy
from slotwise.session import new_run_dir
from slotwise.sources.sinks import JSON_TIME_FORMAT, export_json, publish
from slotwise.sources.tables import Tables


def normalize_phones(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every rep's phone as digits, with the country code put in front of 10- and 11-digit numbers."""
    return contacts.normalize_phones(Tables(spark, base_dir).reps, policy)


def audit_phones(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Digit count of every rep's phone and whether it passes the strict and the lenient rule."""
    return contacts.audit_phones(Tables(spark, base_dir).reps, policy)


def storable_phones(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The stored form of each requested phone number: its first 13 digits, no prefix."""
    return contacts.storable_phones(Tables(spark, base_dir).phone_changes, policy)


def rep_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile records of the reps that asked for a phone change, terminated reps included."""
    t = Tables(spark, base_dir)
    return contacts.rep_lookup(t.reps, t.phone_changes)


def employee_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff login names used on booking requests, resolved to active employees with a credential."""
    t = Tables(spark, base_dir)
    return contacts.employee_lookup(t.employees, contacts.login_names(t.schedule_requests))


def rep_directory_export(spark: SparkSession, base_dir: str, name_term: str | None = None,
                         supervisor_term: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Search active reps and export the matches, sorted by name, as JSON records."""
    found = contacts.rep_search(Tables(spark, base_dir).reps, name_term, supervisor_term)
    ordered = found.orderBy(F.asc_nulls_last("rep_name"), F.asc("rep_id"))
    path = export_json(ordered, f"{out_dir or new_run_dir(spark, 'rep_directory_export')}/reps")
    return spark.read.schema(found.schema).option("timestampNTZFormat", JSON_TIME_FORMAT).json(path)


def audit_actor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who made each booking request: rep name, else employee nickname, else the raw login."""
    t = Tables(spark, base_dir)
    requests = t.schedule_requests.dropDuplicates(["request_id"])
    return contacts.audit_actor(requests, t.reps, t.employees)


def phone_update(spark: SparkSession, base_dir: str, rule: str = "lenient", out_dir: str | None = None,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Judge phone change requests and write a new reps snapshot holding the accepted numbers.

    Verdicts are stored before the snapshot is derived from them, so the new reps table and the
    returned verdicts come from the same evaluation.
    """
    t = Tables(spark, base_dir)
    base = out_dir or new_run_dir(spark, "phone_update")
    verdicts = materialize(spark, contacts.phone_verdicts(t.phone_changes, t.reps, rule, policy),
                           "phone_update", "verdicts", base)
    publish(contacts.apply_phone_changes(t.reps, verdicts), f"{base}/reps")
    return verdicts.select("request_id", "rep_id", "reason", "stored_phone", "matched")


def rep_phone_history(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per rep the phones stored by accepted changes, each with the time it was valid."""
    t = Tables(spark, base_dir)
    return phone_history.phone_history(contacts.phone_verdicts(t.phone_changes, t.reps, "lenient", policy))
