"""Percentages rounded half up, computed on decimals so ties round the way people expect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, whole: Column, digits: int | None = 1) -> Column:
    """100 * part / whole; null when whole is 0; rounded half up to `digits` unless None."""
    num = part.cast("decimal(20,0)") * F.lit(100)
    den = F.when(whole != 0, whole.cast("decimal(20,0)"))
    ratio = num / den
    if digits is None:
        return (part.cast("double") * F.lit(100.0) / F.when(whole != 0, whole.cast("double")))
    return F.round(ratio, digits).cast("double")


def round_half_up(c: Column, digits: int = 1) -> Column:
    return F.round(c.cast("decimal(38,18)"), digits).cast("double")
