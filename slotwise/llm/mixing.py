"""Mixing sources to target weights by entropy balancing.

Of all ways to repeat or leave out documents that give every source its target number of words, the one
closest to the corpus as it stands (in relative entropy, with a cap on repeats) takes a document of size
x at rate min(cap, exp(tilt * x / mean size)), with one tilt per source. Newton steps over the distinct
sizes of all sources solve the convex dual. Rates then become whole copies: what a rate has beyond a
whole number counts as a copy for the documents that come first in a hashed order, as many as the source
still needs, and a few single documents are exchanged for a closer fit. All that is decided is a handful
of numbers per source, so documents themselves are never shuffled. Those numbers are written after each
step: Spark then knows their size and sends them to the documents as long as they are few.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 40
EXCHANGES = 4
# The hashed order has 2^30 places, found ten bits at a time.
_DIGIT, _DIGITS = 10, 3


def _keyed(docs: DataFrame) -> DataFrame:
    """`source_key` stands for the source, null included, in joins."""
    return docs.withColumn("source_key", F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("")))


def _numbered(sources: DataFrame) -> DataFrame:
    """Rank sources in code-point order, null last, without bringing them together in one task."""
    order = F.col("source").asc_nulls_last()
    placed = stored(sources.repartitionByRange(order).sortWithinPartitions(order)
                    .withColumn("place", F.monotonically_increasing_id()), "sources")
    part = F.shiftright("place", 33)
    before = (placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n")).drop("n"))
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(before, part == F.col("part")).withColumn("rank", F.col("before") + within).drop("place", "part", "before")


def source_targets(sizes: DataFrame, weights: list[float], share: float, cap: float) -> DataFrame:
    """Per source its words (`source_size`) and `target`.

    Sources have the given weights in order, repeating, and share `share` times all words. No target
    exceeds `cap` times its source; what is over goes to the other sources by weight.
    """
    sources = sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least"),
        F.avg(F.when(F.col("size") > 0, F.col("size"))).alias("mean"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = stored(_numbered(sources).withColumn("weight", weight).drop("rank"), "sources")
    limit, level = F.lit(cap) * F.col("source_size"), 0.0
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    while True:  # the words that a weight of 1 is worth only grow as sources reach their cap
        over = limit <= F.lit(level) * F.col("weight")
        capped, free = sources.agg(F.sum(F.when(over, limit).otherwise(0.0)),
                                   F.sum(F.when(over, 0.0).otherwise(F.col("weight")))).first()
        if not free or (total - capped) / free <= level:
            break
        level = (total - capped) / free
    return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight"))).drop("weight")


def _rate(cap: float) -> Column:
    """How often a document is to be taken; once if it has no words."""
    tilted = F.least(F.lit(float(cap)), F.exp(F.col("tilt") * F.col("size") / F.col("mean")))
    return F.when(F.col("size") > 0, tilted).otherwise(1.0)


def _solve_tilts(sizes: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """Newton steps on all sources at once; a step that leaves the known bracket is replaced by halving it."""
    counts = stored(sizes.filter("size > 0").groupBy("source_key", "size").agg(F.count("*").alias("n")), "sizes")
    top = F.coalesce(F.log(F.lit(float(cap))) * F.col("mean") / F.col("least"), F.lit(0.0))
    state = stored(targets.withColumn("tilt", F.when(F.col("target") >= cap * F.col("source_size"), top).otherwise(0.0))
             .withColumn("low", F.lit(-700.0) * F.coalesce(F.col("mean") / F.col("least"), F.lit(1.0))).withColumn("high", top)
             .withColumn("gap", F.lit(math.inf)), "tilts")
    words, rate = F.col("n") * F.col("size"), _rate(cap)
    for _ in range(NEWTON_STEPS):
        moments = (counts.join(state.select("source_key", "tilt", "mean"), "source_key").groupBy("source_key").agg(
            F.sum(words * rate).alias("taken"),
            F.sum(F.when(rate < cap, words * rate * F.col("size") / F.col("mean")).otherwise(0.0)).alias("slope")))
        gap = F.coalesce(F.col("taken") - F.col("target"), F.lit(0.0))
        settled = (F.abs(gap) <= 0.5) | (F.col("target") >= cap * F.col("source_size"))
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - gap / F.when(F.col("slope") > 0, F.col("slope"))
        inside = F.when((step > low) & (step < high), step).otherwise((low + high) / 2)
        state = stored(state.join(moments, "source_key", "left").select(
            *targets.columns, F.when(settled, F.col("tilt")).otherwise(inside).alias("tilt"),
            low.alias("low"), high.alias("high"), F.when(settled, 0.0).otherwise(F.abs(gap)).alias("gap")), "tilts")
        if not state.agg(F.max("gap")).first()[0]:
            break
    # Rounded, so that the order in which tasks add up does not show in later decisions.
    return state.withColumn("tilt", F.round("tilt", 7)).drop("low", "high", "gap")


def _place() -> Column:
    """Where a document stands in line for a further copy: by hash, the earlier the larger its remainder.

    The size is hashed too, or else all documents without an id would share one place.
    """
    rest = F.col("rate") - F.floor("rate")
    lot = (F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 40)) + 1) / float(1 << 40)
    return F.when(rest > 0, F.floor(lot / (lot + rest) * F.lit(float(1 << _DIGIT * _DIGITS))))


def _copies(docs: DataFrame, sources: DataFrame, cap: float) -> DataFrame:
    """Add the source's columns and `copies` to documents with source_key, doc_id and size."""
    swapped = lambda name: F.coalesce(F.array_contains(name, F.col("doc_id")).cast("int"), F.lit(0))
    return (docs.join(sources.drop("source"), "source_key").withColumn("rate", _rate(cap))
            .withColumn("copies", (F.floor("rate") + F.coalesce((_place() < F.col("turn")).cast("int"), F.lit(0))
                                   + swapped("added") - swapped("dropped")).cast("int")).drop("rate"))


def _fill(sizes: DataFrame, sources: DataFrame, cap: float) -> DataFrame:
    """Find for each source the place in line (`turn`) up to which documents get a further copy."""
    rated = sizes.join(sources.select("source_key", "tilt", "mean"), "source_key").withColumn("rate", _rate(cap))
    whole = rated.groupBy("source_key").agg(F.sum(F.floor("rate") * F.col("size")).alias("whole"))
    line = rated.select("source_key", "size", _place().alias("place")).filter("place is not null")
    state = stored(sources.join(whole, "source_key", "left")
             .withColumn("need", F.col("target") - F.coalesce("whole", F.lit(0))).drop("whole")
             .withColumn("turn", F.lit(0).cast("long")), "turns")
    for digit in reversed(range(_DIGITS)):
        low = digit * _DIGIT
        sums = (line.join(state.select("source_key", "turn"), "source_key")
                .filter(F.shiftright("place", low + _DIGIT) == F.shiftright("turn", low + _DIGIT))
                .groupBy("source_key", F.shiftright("place", low).alias("at")).agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("source_key").orderBy("at"))
        passed = (sums.withColumn("upto", upto).join(state.select("source_key", "need"), "source_key").filter("upto <= need")
                  .groupBy("source_key").agg(F.max("upto").alias("used"), F.max("at").alias("last")))
        state = stored(state.join(passed, "source_key", "left")
                 .withColumn("turn", F.coalesce(F.shiftleft(F.col("last") + 1, low), F.col("turn")))
                 .withColumn("need", F.col("need") - F.coalesce("used", F.lit(0))).drop("used", "last"), "turns")
    return state.drop("need")


def balance_sources(sizes: DataFrame, weights: list[float], share: float, cap: int = 2) -> DataFrame:
    """Decide the mix for documents given as (doc_id, source, size); one row of numbers per source.

    `apply_mix` turns them into copies. Sources with equal names are one source, null is a source of its
    own, and sources without words have target 0. Rows that repeat a doc_id and size, null ids included, get equal
    numbers of copies.
    """
    sizes = stored(_keyed(sizes), "sizes")
    sources = _fill(sizes, _solve_tilts(sizes, source_targets(sizes, weights, share, cap), cap), cap)
    none = F.array().cast("array<long>")
    sources = sources.withColumn("added", none).withColumn("dropped", none)
    for _ in range(EXCHANGES):
        mixed = _copies(sizes, sources, cap)
        gaps = stored(mixed.groupBy("source_key").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap")), "gaps")
        room = F.when(F.col("gap") > 0, F.col("copies") < cap).otherwise(F.col("copies") > 0)
        off = F.abs(F.abs("gap") - F.col("size"))
        best = (mixed.join(gaps, "source_key").filter(room & (F.col("size") > 0) & (off < F.abs("gap")) & F.col("doc_id").isNotNull())
                .groupBy("source_key").agg(F.min(F.struct(off.alias("off"), "doc_id", "gap")).alias("best")))
        put = lambda name, sign: F.when(sign, F.array_append(name, F.col("best.doc_id"))).otherwise(F.col(name))
        sources = stored(sources.join(best, "source_key", "left")
                   .withColumns({"added": put("added", F.col("best.gap") > 0), "dropped": put("dropped", F.col("best.gap") < 0)})
                   .drop("best"), "turns")
    return sources


def apply_mix(docs: DataFrame, sources: DataFrame, cap: int = 2) -> DataFrame:
    """Add source_size, target and copies (0 to `cap`) to documents with doc_id, source and size.

    Other columns pass through; those named like a result are replaced.
    """
    results = ["source_size", "target", "copies"]
    docs = docs.drop(*results)
    names = {c: f"column {i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "source", "size")}
    mixed = _copies(_keyed(docs.withColumnsRenamed(names)), sources, cap)
    return mixed.select(*[F.col(f"`{names.get(c, c)}`").alias(c) for c in docs.columns], *results)


def counted(docs: DataFrame) -> DataFrame:
    """Add `size`, the number of words in the text (null: 0)."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
