"""Pages of a listing sorted by a time and then an id, both falling.

A page near the top is a top-k. For a deep page that would bring all rows before it together in one task, so its place
is found by counting instead: rows per day lead to the day in which the page starts, and where a day is crowded, rows
per time and per ever narrower ranges of ids lead further. What is left is a range on bare columns, which reaches the
scan, and a bounded number of rows to skip at its start.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from slotwise.functions.times import wall_clock
from slotwise.policy import DEFAULT_POLICY, Policy

# Rows that a top-k may hold in one task.
TOP_ROWS = 100_000
# Ids are counted in ranges of 2^45, 2^30, 2^15 and one id, so that a count never has more than some 2^18 groups.
_ID_BITS = (45, 30, 15, 0)


class Place(NamedTuple):
    """Where a page starts: the rows from there on, how many of them to skip, and the row count of the whole listing."""

    rows: DataFrame
    skip: int
    total: int


def _ranges_at(rows: DataFrame, ranges: Column, first: int, last: int) -> Row:
    """Count `rows` per range, the largest first, and find places `first` and `last` (from 0) among them.

    `start` is the range of the first place (`at`), its rows (`n`) and the rows `before` it; `end` is the range of the
    last place, or the last range if the rows end sooner. Both are null without rows.
    """
    counts = rows.groupBy(ranges.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy(F.desc("at"))) - F.col("n")
    return counts.withColumn("before", before).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
        F.min(F.when(F.col("before") <= first, F.struct("at", "n", "before"))).alias("start"),
        F.min(F.when(F.col("before") <= last, F.col("at"))).alias("end")).first()


def find_place(listing: DataFrame, time: str, key: str, offset: int, size: int, most: int = TOP_ROWS) -> Place:
    """Find the row at `offset` (from 0) by counts; at most `most` rows are to be skipped from where it says.

    Neither column may be null. Only rows that repeat both the time and the id can exceed `most`, since nothing tells
    them apart.
    """
    days = _ranges_at(listing, F.to_date(time), offset, offset + size - 1)
    if offset >= days.total:
        return Place(listing.filter(F.lit(False)), 0, days.total)
    day, n, skip = days.start["at"], days.start["n"], offset - days.start["before"]
    rows = listing.filter((F.col(time) >= wall_clock(days.end)) & (F.col(time) < wall_clock(day + dt.timedelta(days=1))))
    if n > most:
        start = _ranges_at(rows.filter(F.col(time) >= wall_clock(day)), F.col(time), skip, skip).start
        moment, n, skip = wall_clock(start["at"]), start["n"], skip - start["before"]
        rows = rows.filter(F.col(time) <= moment)
        tied = rows.filter(F.col(time) == moment)
        for bits in _ID_BITS:
            if n <= most:
                break
            start = _ranges_at(tied, F.shiftright(F.col(key).cast("long"), bits), skip, skip).start
            n, skip = start["n"], skip - start["before"]
            low, high = start["at"] << bits, ((start["at"] + 1) << bits) - 1
            tied = tied.filter(F.col(key).between(low, high))
            rows = rows.filter((F.col(time) < moment) | (F.col(key) <= high))
    return Place(rows, skip, days.total)


def page_size(size: int | None, policy: Policy = DEFAULT_POLICY) -> int:
    return size if size in policy.page_sizes else policy.page_sizes[0]


def paginate(listing: DataFrame, time: str, key: str, page: int = 1, size: int = 25,
             policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One page of a listing, sorted by `time` and `key` falling, with its rank, total rows and page count.

    Pages that end within the first TOP_ROWS rows are a top-k (each partition keeps only its best `page * size`
    rows), with the total counted beside it. Deeper ones are found by counts, which also give the total; these run at
    once, when the page is asked for. A page past the end is empty.
    """
    size = page_size(size, policy)
    offset = (max(1, int(page or 1)) - 1) * size
    order = [F.desc(time), F.desc(key)]
    if offset + size > TOP_ROWS:
        rows, skip, total = find_place(listing, time, key, offset, size, TOP_ROWS)
        totals = listing.sparkSession.range(1).select(F.lit(total).cast("long").alias("total_rows"))
    else:
        rows, skip = listing, offset
        totals = listing.agg(F.count(F.lit(1)).alias("total_rows"))
    rows = rows.orderBy(*order).offset(skip).limit(size)
    ranked = rows.withColumn("row_no", (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("long"))
    totals = totals.select("total_rows", F.greatest(F.lit(1), F.ceil(F.col("total_rows") / F.lit(size))).cast("long")
                           .alias("total_pages"))
    # `totals` is a single row, so this attaches one value to at most `size` rows.
    return ranked.crossJoin(F.broadcast(totals))
