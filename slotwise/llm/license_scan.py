"""Finding licence notices in texts by diagonal voting.

Every pair of consecutive words in a text is joined with the places where the same pair stands in a
template. Pairs of one occurrence share the offset between text and template: they lie on one diagonal
and vote for it. A diagonal counts if the text that begins there holds the template's words in order,
within about the template's length; of neighbouring diagonals the best is taken. Only DataFrame
functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.llm.common import with_row_id

# Words are runs of digits, letters a-z and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Names of licences; each counts wherever its words stand consecutively.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Notices by which a licence is declared or opened; they may be found with small changes.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "this work is licensed under the gnu general public license version": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution": "cc-by",
}

# Words that tell one licence from another: a notice in which they are changed is not found.
NAMES = {"apache", "gnu", "mozilla"}

# Notices of up to so many words have to stand word for word, since a changed word makes another licence of them.
SHORT = 7
# Words that may be inserted into a longer notice.
DRIFT = 2


def templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str], least_share: float) -> DataFrame:
    """One row per pair of consecutive words in a template; short and fixed, so joins broadcast it.

    An occurrence has `least` of the template's words, all of `names` among them, within `room` words.
    """
    rows = []
    for n, (text, label, exact) in enumerate([(*x, True) for x in phrases.items()] + [(*x, False) for x in notices.items()]):
        words = text.split()
        whole = exact or len(words) <= SHORT
        least, room = (len(words), len(words)) if whole else (math.ceil(least_share * len(words)), len(words) + DRIFT)
        names = sorted(NAMES.intersection(words))
        rows += [(n, label, exact, words, names, least, room, i, *pair) for i, pair in enumerate(zip(words, words[1:]))]
    return spark.createDataFrame(rows, "template int, label string, exact boolean, wanted array<string>, names array<string>, least int, "
                                       "room int, place int, t1 string, t2 string").withColumn("pair", F.xxhash64("t1", "t2"))


def _words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, BREAK), lambda w: w != "")


def _in_order(text: Column, wanted: Column) -> Column:
    """How many of the wanted words stand in the text in their order (longest common subsequence)."""
    def further(before: Column, word: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.size(wanted)), F.array(F.lit(0)), lambda now, i: F.concat(now, F.array(F.greatest(
            F.get(before, i), F.element_at(now, -1), F.when(F.get(wanted, i - 1) == word, F.get(before, i - 1) + 1)))))

    return F.element_at(F.aggregate(text, F.array_repeat(F.lit(0), F.size(wanted) + 1), further), -1)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  least_share: float = 0.815) -> DataFrame:
    """One row per document (doc_id) with the licences its whole text (null: empty) names.

    `n_words`; `spans`, the places found (label, exact, first_word, score), in text order, where score is
    the share of the template's words found in order; exact spans are phrases and always complete. Notices
    count from `least_share` on, which by default lets one word of eight or two of eleven to sixteen differ;
    short ones have to be complete. Rows with equal or null ids are scanned each by itself; documents
    without a licence have an empty list.
    """
    spark = docs.sparkSession
    pairs = (with_row_id(docs.select("doc_id", _words(F.col("text")).alias("words")), "row")
             .withColumn("n_words", F.size("words").cast("long"))
             .select("row", "doc_id", "n_words", "words", F.posexplode_outer(F.arrays_zip(
                 F.col("words").alias("w1"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("w2"))).alias("at", "w"))
             .select("row", "doc_id", "n_words", "words", F.coalesce("at", F.lit(0)).alias("at"), "w.w1", "w.w2")
             .withColumn("pair", F.xxhash64("w1", "w2")))
    same = (F.col("w1") == F.col("t1")) & (F.col("w2") == F.col("t2"))
    diagonal = F.col("at") - F.col("place")
    begin = F.greatest(diagonal, F.lit(0))
    text = F.slice("words", begin + 1, diagonal + F.col("room") - begin)
    # Comparing words without their order is cheap and leaves few places. It must stay free of lambda functions:
    # with them Spark would copy a text's whole word list for each of its words.
    likely = ((F.size(F.array_except("wanted", text)) <= F.size("wanted") - F.col("least"))
              & (F.size(F.array_except("names", text)) == 0))
    hit = F.coalesce(same & likely, F.lit(False))
    votes = (pairs.join(F.broadcast(templates(spark, phrases, notices, least_share)), "pair", "left").filter(hit | (F.col("at") == 0))
             .select("row", "doc_id", "n_words", "label", "exact", "wanted", "least", F.when(hit, F.col("template")).alias("template"),
                     F.when(hit, diagonal).alias("diagonal"), F.when(hit, text).alias("text"))
             .groupBy("row", "template", "diagonal").agg(
                 *(F.first(c).alias(c) for c in ("doc_id", "n_words", "label", "exact", "wanted", "least", "text")),
                 F.count("*").alias("votes"))
             .withColumn("found", F.when(F.col("template").isNotNull(), _in_order(F.col("text"), F.col("wanted"))))
             .select("row", "doc_id", "n_words", "label", "exact", F.size("wanted").alias("length"), "diagonal", "votes", "found",
                     F.when(F.col("found") >= F.col("least"), F.col("template")).alias("template")))
    # Diagonals less than half a template apart belong to one occurrence.
    line = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = 2 * (F.col("diagonal") - F.lag("diagonal").over(line)) >= F.col("length")
    best = F.max(F.struct("found", "votes", (-F.col("diagonal")).alias("before")))
    spans = (votes.withColumn("run", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(line))
             .groupBy("row", "template", "run").agg(
                 F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.first("label").alias("label"),
                 F.first("exact").alias("exact"), F.first("length").alias("length"), best.alias("best"))
             .withColumn("first_word", F.greatest(-F.col("best.before"), F.lit(0)).cast("long"))
             .withColumn("score", F.col("best.found") / F.col("length")))
    return (spans.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_sort(F.collect_list(F.when(F.col("template").isNotNull(), F.struct("first_word", "label", "exact", "score")))).alias("spans"))
        .drop("row"))
