"""Parsing request dates and slot times, slot labels and lead times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(t: dt.date) -> Column:
    """A date (at midnight) or zoneless time as a literal that no machine's or session's time zone can shift."""
    return F.lit(t.isoformat()).cast("timestamp_ntz")


# Four-digit year, one- or two-digit month and day.
_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# H:MM or HH:MM.
_TIME = r"^([0-9]{1,2}):([0-9]{2})$"


def trim_blanks(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_day(c: Column) -> Column:
    """A real calendar date written year-month-day (unpadded allowed), else null."""
    s = trim_blanks(c)
    return F.when(s.rlike(_DATE), F.try_to_date(s, "yyyy-M-d"))


def parse_minutes(c: Column) -> Column:
    """Minutes after midnight of an H:MM or HH:MM time within 00:00-23:59, else null."""
    s = trim_blanks(c)
    h = F.regexp_extract(s, _TIME, 1)
    m = F.regexp_extract(s, _TIME, 2)
    hour, minute = h.try_cast("int"), m.try_cast("int")
    ok = s.rlike(_TIME) & (hour <= 23) & (minute <= 59)
    return F.when(ok, hour * 60 + minute)


def at_minutes(day: Column, minutes: Column) -> Column:
    """The wall-clock time `minutes` after midnight of `day`."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), minutes, F.lit(0))


def minute_of_day(ts: Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def hh_mm(ts: Column) -> Column:
    """'HH:mm' read straight from the wall clock (no time-zone conversion)."""
    return F.format_string("%02d:%02d", F.hour(ts), F.minute(ts))


def slot_label(ts: Column) -> Column:
    """'08:00h' for a slot time, just 'h' when it is null."""
    return F.concat_ws("", F.when(ts.isNotNull(), hh_mm(ts)), F.lit("h"))


def wall_clock_text(ts: Column) -> Column:
    """'dd/MM/yyyy HH:mm:ss' read straight from the wall clock; null stays null."""
    return F.when(ts.isNotNull(), F.format_string("%02d/%02d/%04d %02d:%02d:%02d", F.dayofmonth(ts), F.month(ts),
                                                  F.year(ts), F.hour(ts), F.minute(ts), F.second(ts)))


def lead_days(start: Column, end: Column) -> Column:
    """Fractional days from `start` to `end` (negative when `end` comes first)."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(86_400_000_000.0)
