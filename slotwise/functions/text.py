"""Text cleaning for display and storage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spaces, tabs and line breaks only, or nothing at all.
_BLANK = r"^\s*$"


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return c.isNull() | c.rlike(_BLANK)


def dash_blank(c: Column) -> Column:
    """Display form: null, blank or the literal text 'None' becomes '-'; anything else is kept."""
    return F.when(is_blank(c) | (c == F.lit("None")), F.lit("-")).otherwise(c)


def empty_to_null(c: Column) -> Column:
    """Storage form of a note on create: the empty string is stored as null."""
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def blank_to_null(c: Column) -> Column:
    """Storage form of a note on edit: null, empty or blank becomes null."""
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(c)
