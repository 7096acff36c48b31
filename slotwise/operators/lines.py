"""Running values over long lines of rows, such as all requests of one busy address.

A window function puts each line into a single task. Here a line is cut into buckets (an hour, a day): windows run
within buckets, and what earlier buckets add comes from a second window over one row per bucket. The result is the
same as that of one window over the whole line. Null keys form a line of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_carry(rows: DataFrame, keys: list[str], summary: Column, carry: Callable[[Column, Window], Column]) -> DataFrame:
    """Add `__carry`, made from the summaries of all earlier buckets of the line."""
    earlier = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    names = [*keys, "__bucket"]
    buckets = rows.groupBy(*names).agg(summary.alias("__summary"))
    carried = buckets.select(*[F.col(k).alias(f"__line_{k}") for k in names], carry(F.col("__summary"), earlier).alias("__carry"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__line_{k}")) for k in names])
    return rows.join(carried, same, "left").drop(*[f"__line_{k}" for k in names])


def _within(keys: list[str], order: list[str], before: bool) -> Window:
    return Window.partitionBy(*keys, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)


def last_known(rows: DataFrame, keys: list[str], bucket: Column, order: list[str], value: Column, name: str,
               before: bool = False) -> DataFrame:
    """Add `name`: the newest value that is not null, up to each row of its line or, with `before`, ahead of it.

    Lines are the rows with equal `keys`, sorted by `order`. `bucket` must grow with the first column of `order`.
    """
    rows = rows.withColumn("__bucket", bucket).withColumn("__value", value)
    newest = F.max_by("__value", F.when(F.col("__value").isNotNull(), F.struct(*order)))
    rows = _with_carry(rows, keys, newest, lambda s, w: F.last(s, ignorenulls=True).over(w))
    own = F.last("__value", ignorenulls=True).over(_within(keys, order, before))
    return rows.withColumn(name, F.coalesce(own, F.col("__carry"))).drop("__bucket", "__value", "__carry")


def running_total(rows: DataFrame, keys: list[str], bucket: Column, order: list[str], amount: Column, name: str,
                  before: bool = False) -> DataFrame:
    """Add `name`: the sum of `amount` up to each row of its line or, with `before`, ahead of it; lines as in `last_known`."""
    rows = rows.withColumn("__bucket", bucket).withColumn("__amount", amount)
    rows = _with_carry(rows, keys, F.sum("__amount"), lambda s, w: F.sum(s).over(w))
    own = F.sum("__amount").over(_within(keys, order, before))
    total = F.coalesce(own, F.lit(0)) + F.coalesce(F.col("__carry"), F.lit(0))
    return rows.withColumn(name, total.cast("long")).drop("__bucket", "__amount", "__carry")
