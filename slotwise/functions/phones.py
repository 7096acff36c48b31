"""Phone number cleaning: ASCII digits only, country prefix, validity by digit count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_digits(c: Column) -> Column:
    """Keep only the characters 0-9 (full-width and other-script digits are dropped)."""
    return F.regexp_replace(c, "[^0-9]", "")


def digit_count(c: Column) -> Column:
    return F.coalesce(F.length(ascii_digits(c)), F.lit(0)).cast("int")


def normalize_phone(c: Column, country_code: str = "55") -> Column:
    """Digits with the country code put in front of 10- and 11-digit numbers; null and '' pass through."""
    d = ascii_digits(c)
    return (F.when(c.isNull() | (c == F.lit("")), c)
            .when(F.length(d).isin(10, 11), F.concat(F.lit(country_code), d))
            .otherwise(d))


def phone_ok(c: Column, min_digits: int, max_digits: int = 13) -> Column:
    """Digit count within [min_digits, max_digits]; null or empty text is never valid."""
    n = digit_count(c)
    return (c.isNotNull() & (c != F.lit("")) & n.between(min_digits, max_digits))


def storable_phone(c: Column, max_digits: int = 13) -> Column:
    """Stored form: the first `max_digits` ASCII digits, no prefix; null when there are none."""
    d = ascii_digits(c)
    return F.when(c.isNull() | (d == F.lit("")), F.lit(None).cast("string")).otherwise(
        F.substring(d, 1, max_digits))
