"""Declared schemas of the delivery tables and a checked Parquet loader.

Every job reads its inputs through `read_table`, which compares the file's own schema with the
declared one and fails fast on any difference instead of coercing values. Reading the footer is
cheap, and selecting the declared columns lets Catalyst prune everything else at the scan.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _TS, _I, _B, _D = (
    T.LongType(),
    T.StringType(),
    T.TimestampNTZType(),
    T.IntegerType(),
    T.BooleanType(),
    T.DateType(),
)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "sales_orders": _schema(
        ("order_id", _L), ("rep_order_id", _L), ("customer_id", _L), ("rep_id", _L),
        ("supervisor_id", _L), ("ordered_at", _TS), ("order_state", _S), ("invoiced_at", _TS),
        ("invoice_no", _L), ("load_id", _L),
    ),
    "customers": _schema(("customer_id", _L), ("customer_name", _S)),
    "reps": _schema(
        ("rep_id", _L), ("rep_name", _S), ("phone", _S), ("supervisor_id", _L), ("terminated_on", _D),
    ),
    "employees": _schema(
        ("employee_id", _L), ("nickname", _S), ("has_credential", _B), ("employment_state", _S),
    ),
    "schedules": _schema(
        ("order_id", _L), ("delivery_at", _TS), ("slot_start", _TS), ("slot_end", _TS), ("note", _S),
        ("status", _S), ("created_at", _TS), ("order_date_copy", _TS),
    ),
    "tracking_events": _schema(
        ("event_id", _L), ("order_ref", _S), ("load_ref", _S), ("event_type", _I),
        ("description", _S), ("registered_at", _TS),
    ),
    "schedule_requests": _schema(
        ("request_id", _L), ("kind", _S), ("order_ids", _S), ("delivery_date", _S), ("slot_start", _S),
        ("slot_end", _S), ("note", _S), ("is_admin", _B), ("actor", _S), ("submitted_at", _TS),
        ("queued_at", _TS),
    ),
    "request_log": _schema(("event_id", _L), ("ts", _TS), ("ip", _S), ("route", _S), ("rep_id", _L)),
    "code_events": _schema(("event_id", _L), ("ts", _TS), ("rep_id", _L), ("kind", _S), ("code_ref", _S)),
    "auth_attempts": _schema(
        ("event_id", _L), ("ts", _TS), ("rep_id", _L), ("rep_name", _S), ("phone", _S), ("success", _B),
        ("details", _S), ("ip", _S),
    ),
    "phone_changes": _schema(("request_id", _L), ("rep_id", _L), ("phone", _S), ("submitted_at", _TS)),
    "slot_capacity": _schema(
        ("capacity_id", _L), ("slot_hour", _I), ("max_orders", _I), ("valid_from", _D), ("valid_to", _D),
    ),
    "code_entries": _schema(("entry_id", _L), ("ts", _TS), ("rep_id", _L), ("ip", _S), ("code_ref", _S)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


class SchemaMismatch(ValueError):
    """A source file's columns or types differ from the declared schema."""


def table_path(base_dir: str, name: str) -> str:
    """Location of a table: `<base_dir>/<name>.parquet` (a file or a folder of part files)."""
    return os.path.join(base_dir, f"{name}.parquet")


def check_schema(name: str, actual: T.StructType) -> None:
    expected = SCHEMAS[name]
    got = [(f.name, f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if sorted(got, key=lambda x: x[0]) != sorted(want, key=lambda x: x[0]):
        missing = [c for c in want if c not in got]
        unexpected = [c for c in got if c not in want]
        raise SchemaMismatch(
            f"table {name}: expected columns {want}; missing or different {missing}; unexpected {unexpected}"
        )


def read_table(spark: SparkSession, base_dir: str, name: str, every_part: bool = False) -> DataFrame:
    """Read one table, fail on a schema difference, and return its columns in declared order.

    With `every_part` the types of all part files are compared, not only those of one.
    """
    path = table_path(base_dir, name)
    try:
        found = spark.read.option("mergeSchema", every_part).parquet(path).schema
    except (PySparkException, Py4JJavaError) as e:
        if "CANNOT_MERGE" not in str(e):
            raise
        raise SchemaMismatch(f"table {name}: its part files differ in their types") from e
    if spark.conf.get("spark.sql.parquet.inferTimestampNTZ.enabled") == "false":
        # Such a session shows zoneless times as zoned ones, so the two can't be told apart.
        found = T.StructType([T.StructField(f.name, T.TimestampNTZType() if isinstance(f.dataType, T.TimestampType)
                                            else f.dataType) for f in found])
    check_schema(name, found)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy accessor for the tables of one folder: `Tables(spark, d).schedules`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
