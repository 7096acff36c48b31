"""Comma-separated order id lists, as typed into the bulk forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_tokens(c: Column) -> Column:
    """Tokens of a comma list, trimmed of spaces and tabs, empty ones skipped, order and repeats kept."""
    parts = F.transform(F.split(F.coalesce(c, F.lit("")), ","),
                        lambda t: F.regexp_replace(t, r"^[ \t]+|[ \t]+$", ""))
    return F.filter(parts, lambda t: t != F.lit(""))


def list_ok(tokens: Column) -> Column:
    """At least one token, and every token made only of ASCII digits that fit a bigint."""
    return (F.size(tokens) > 0) & F.forall(
        tokens, lambda t: t.rlike(r"\A[0-9]+\z") & t.try_cast("bigint").isNotNull())


def single_id(c: Column) -> Column:
    """The one decimal id of a single-order request (blanks around it allowed), else null."""
    s = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(s.rlike(r"\A[0-9]+\z"), s.try_cast("bigint"))
