"""Serial replay of bulk create batches, computed in rounds instead of one batch at a time.

A batch that passes every check that does not depend on other batches is accepted exactly when no
earlier accepted batch booked one of its orders. That is a greedy choice in submission order,
resolved here in rounds over the batches that share an order with another one (all others are
accepted at once): per order, the earliest batch that is not yet rejected "owns" it; an
undecided batch owning all its orders is accepted, and one with an order owned by an accepted
batch is rejected. The earliest undecided batch is always decided, so the rounds end, and in
practice after as many rounds as the longest chain of overlapping batches. Each round is a grouped
aggregate and a join over the (small) set of contested items, with its state written out so the
lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH = ["request_id", "submitted_at"]


def contested(items: DataFrame) -> DataFrame:
    """Items of candidate batches that share at least one order with another candidate batch."""
    shared = (items.groupBy("order_id").agg(F.count(F.lit(1)).alias("__n"))
              .filter(F.col("__n") > 1).select("order_id"))
    batches = items.join(shared, "order_id", "left_semi").select(*BATCH).distinct()
    return items.join(batches, BATCH, "left_semi")


def start_state(candidates: DataFrame) -> DataFrame:
    return candidates.select(*BATCH, F.lit("U").alias("state"))


def resolve_round(items: DataFrame, state: DataFrame) -> DataFrame:
    """One round: decide every undecided batch whose fate no earlier undecided batch can change."""
    live = items.join(state.filter(F.col("state") != F.lit("R")), BATCH)
    owner = (live.groupBy("order_id")
             .agg(F.min(F.struct("submitted_at", "request_id", (F.col("state") == F.lit("A")).alias("acc")))
                  .alias("o")))
    mine = (live.filter(F.col("state") == F.lit("U")).join(owner, "order_id")
            .withColumn("owned", (F.col("o.submitted_at") == F.col("submitted_at"))
                        & (F.col("o.request_id") == F.col("request_id")))
            .withColumn("blocked", F.col("o.acc") & ~F.col("owned")))
    per = (mine.groupBy("request_id")
           .agg(F.bool_and("owned").alias("all_owned"), F.bool_or("blocked").alias("any_blocked")))
    nxt = (F.when((F.col("state") == F.lit("U")) & F.col("all_owned"), F.lit("A"))
           .when((F.col("state") == F.lit("U")) & F.col("any_blocked"), F.lit("R"))
           .otherwise(F.col("state")))
    return state.join(per, "request_id", "left").select(*BATCH, nxt.alias("state"))


def booked_by_earlier(items: DataFrame, accepted_items: DataFrame) -> DataFrame:
    """Batches (request_id) with an order booked by an earlier accepted batch."""
    a = accepted_items.select("order_id", F.struct("submitted_at", "request_id").alias("a_key"))
    return (items.join(a, "order_id")
            .filter(F.col("a_key") < F.struct("submitted_at", "request_id"))
            .select("request_id").distinct().withColumn("booked_earlier", F.lit(True)))
