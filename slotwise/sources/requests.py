"""Booking requests as they arrive from clients: JSON objects or form-encoded bodies.

Clients send one request per body with the fields of the booking form; bulk requests carry their order ids as one
comma-separated string. A body that can't be read is marked and leaves the others alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.sources.tables import SCHEMAS

REQUEST_SCHEMA = SCHEMAS["schedule_requests"]
COLUMNS = [f.name for f in REQUEST_SCHEMA.fields]
FORM_FIELDS = ("order_ids", "delivery_date", "slot_start", "slot_end", "note")
# What the decoder puts where escaped bytes are no UTF-8 text.
_NOT_TEXT = "�"


def _shaped(df: DataFrame) -> DataFrame:
    return df.withColumn("note", F.coalesce(F.col("note"), F.lit(""))).select(*COLUMNS)


def read_request_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines request records with the declared schema (no inference); missing note becomes ''."""
    df = (spark.read.schema(REQUEST_SCHEMA).option("mode", "PERMISSIVE")
          .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(path))
    return _shaped(df)


def parse_json_column(bodies: DataFrame, column: str = "body") -> DataFrame:
    """Request records held as JSON text in one column (for example a message queue payload)."""
    parsed = bodies.select(F.from_json(F.col(column), REQUEST_SCHEMA,
                                       {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}).alias("r"))
    return _shaped(parsed.select("r.*"))


def _fields(value) -> Column:
    return F.struct(*[value(name).alias(name) for name in FORM_FIELDS])


def json_fields(body: Column) -> Column:
    """The form fields of a JSON object as text; null if the body is no complete object or anything follows it."""
    # The parser stops after the first value; what follows it breaks one of these two enclosing values.
    inside = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
    is_object = F.schema_of_variant(F.try_variant_get(inside, "$.body", "variant")).startswith("OBJECT")
    return F.when(alone & is_object, _fields(lambda name: F.try_variant_get(inside, f"$.body.{name}", "string")))


def form_fields(body: Column) -> Column:
    """The form fields of `a=1&b=x%20y`, decoded; null if an escape is broken or stands for no text.

    A field given twice keeps its first value.
    """
    def decoded(text: Column) -> Column:
        plain = F.try_url_decode(text)
        return F.when(~plain.contains(_NOT_TEXT) | F.upper(text).contains("%EF%BF%BD") | text.contains(_NOT_TEXT), plain)

    def pair(text: Column) -> Column:
        name = F.substring_index(text, "=", 1)
        return F.struct(decoded(name).alias("name"), decoded(F.substring(text, F.length(name) + 2, F.length(text))).alias("value"))

    pairs = F.transform(F.filter(F.split(body, "&"), lambda t: t != F.lit("")), pair)
    whole = F.forall(pairs, lambda p: p["name"].isNotNull() & p["value"].isNotNull())
    return F.when(whole, _fields(lambda name: F.get(F.filter(pairs, lambda p: p["name"] == F.lit(name)), F.lit(0))["value"]))


def parse_bodies(bodies: DataFrame) -> DataFrame:
    """Form fields of bodies in either format, exactly as sent, from columns request_id, body_format and body.

    `readable` is false where a body is broken, null or of an unknown format; its fields are then null. A field that
    was left out is null, but a missing note is an empty one.
    """
    read = F.when(F.col("body_format") == F.lit("json"), json_fields(F.col("body"))).when(
        F.col("body_format") == F.lit("form"), form_fields(F.col("body")))
    note = F.when(F.col("readable"), F.coalesce(F.col("read.note"), F.lit("")))
    return (bodies.withColumn("read", read).withColumn("readable", F.col("read").isNotNull())
            .select("request_id", "body_format", "readable", *[f"read.{name}" for name in FORM_FIELDS[:-1]], note.alias("note")))


def parse_form_bodies(bodies: DataFrame, column: str = "body") -> DataFrame:
    """Form-encoded bodies plus request_id, kind, is_admin, actor and submitted_at columns, as request records.

    The fields of an unreadable body are null.
    """
    out = bodies.withColumn("__read", form_fields(F.col(column)))
    for name in FORM_FIELDS:
        out = out.withColumn(name, F.col("__read")[name])
    if "queued_at" not in out.columns:
        out = out.withColumn("queued_at", F.lit(None).cast(T.TimestampNTZType()))
    return _shaped(out.drop("__read"))
