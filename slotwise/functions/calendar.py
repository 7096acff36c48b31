"""Calendar keys the reports group by."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


# Keys are built from calendar fields read off the value itself, so a session time zone with
# daylight-saving gaps never shifts a zoneless time.


def day_key(ts: Column) -> Column:
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d-%02d", F.year(ts), F.month(ts), F.dayofmonth(ts)))


def day_label(ts: Column) -> Column:
    return F.when(ts.isNotNull(), F.format_string("%02d/%02d", F.dayofmonth(ts), F.month(ts)))


def month_key(ts: Column) -> Column:
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def month_label(ts: Column) -> Column:
    """Abbreviated month and year, such as 'Jan/2026'."""
    return F.date_format(F.to_date(ts), "MMM/yyyy")


def month_label_upper(ts: Column) -> Column:
    return F.upper(month_label(ts))


def week_no(ts: Column) -> Column:
    """Seven-day blocks counted from 1 January (1 to 53), not ISO weeks."""
    return (F.floor((F.dayofyear(ts) - 1) / 7) + 1).cast("int")


def week_label(ts: Column) -> Column:
    return F.concat(F.lit("Semana "), F.lpad(week_no(ts).cast("string"), 2, "0"))


def week_label_of(day: dt.date) -> str:
    """The week label of one known day."""
    return f"Semana {(day.timetuple().tm_yday - 1) // 7 + 1:02d}"


def months_back(t: dt.datetime, months: int) -> dt.datetime:
    """`t` moved back whole calendar months, time kept; month ends map to month ends."""
    y, m = divmod(t.year * 12 + (t.month - 1) - months, 12)
    m += 1
    last_src = calendar.monthrange(t.year, t.month)[1]
    last_dst = calendar.monthrange(y, m)[1]
    day = last_dst if t.day == last_src else min(t.day, last_dst)
    return t.replace(year=y, month=m, day=day)
