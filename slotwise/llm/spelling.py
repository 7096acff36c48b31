"""Spelling variants: words one edit apart, found by probing Bloom filters before any row is shuffled.

The vocabulary is entered into blocked Bloom filters, one for each word length. Every word then generates
its neighbourhood (all deletions, all replacements; an insertion is another word's deletion) as rolling hashes,
without building the strings. Only what a filter may hold is built and joined with the vocabulary, which removes
false positives. Filters have a fixed size limit: beyond it the lengths are worked through in several rounds.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.common import slices, stored

WORD = "[A-Za-zÀ-ÿ]+"
# Bits of a filter for each word, and the size of all filters that one round sends to the executors.
WORD_BITS = 16
ROUND_BYTES = 1 << 24
# Edits hashed at once inside a task.
_PROBES = 1 << 20
# Odd multipliers of the rolling hash and of the scrambling after it.
_BASE, _SCRAMBLE = 0x9E3779B97F4A7C15, (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(docs: DataFrame, text_column: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """How often (`n`) each word stands in all texts: runs of Latin letters, with A-Z lower-cased.

    Words of fewer than `least_length` letters and rarer ones than `least_count` are left out. Null and empty
    texts hold no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(WORD).findall
        for batch in batches:
            found = Counter()
            for part in slices(batch, "text"):
                for text in part.column("text").to_pylist():
                    found.update(find(text or ""))
            lower = [(word.translate(_LOWER), n) for word, n in found.items() if len(word) >= least_length]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in lower], pa.string()), pa.array([n for _, n in lower], pa.int64())],
                                             names=["word", "n"])

    counts = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _powers(length: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(length, _BASE, np.uint64))])


def _scrambled(hashes: np.ndarray) -> np.ndarray:
    for factor in _SCRAMBLE:
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(factor)
    return hashes ^ (hashes >> np.uint64(32))


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in the list of words of one length, and their code points as a matrix."""
    places = defaultdict(list)
    for i, word in enumerate(words):
        places[len(word)].append(i)
    for length, own in places.items():
        codes = np.frombuffer("".join(words[i] for i in own).encode("utf-32-le"), "<u4")
        yield np.array(own), codes.reshape(-1, length).astype(np.uint64)


class Filters:
    """Blocked Bloom filters for some word lengths in one array; a block is eight 64-bit lanes.

    A word sets four bits in each of two lanes of one block.
    """

    def __init__(self, counts: dict[int, int]):
        self.first, self.blocks, at = {}, {}, 0
        for length, n in sorted(counts.items()):
            self.first[length] = at
            self.blocks[length] = max(1, min(n * WORD_BITS // 512 + 1, ROUND_BYTES // 64))
            at += self.blocks[length]
        self.lanes = np.zeros(at * 8, np.uint64)

    def places(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First lane, second lane and the scrambled hashes that give the bits."""
        mixed = _scrambled(hashes)
        block = (mixed >> np.uint64(32)) * np.uint64(self.blocks[length]) >> np.uint64(32)
        lane = mixed & np.uint64(7)
        other = lane ^ (np.uint64(1) + ((mixed >> np.uint64(3)) & np.uint64(3)))
        start = (block + np.uint64(self.first[length])) * np.uint64(8)
        return (start + lane).astype(np.int64), (start + other).astype(np.int64), _scrambled(mixed)

    @staticmethod
    def bits(mixed: np.ndarray, second: bool) -> np.ndarray:
        mask = np.zeros(len(mixed), np.uint64)
        for i in range(4):
            mask |= np.uint64(1) << ((mixed >> np.uint64(6 * i + 24 * second)) & np.uint64(63))
        return mask

    def may_hold(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Places of the hashes whose words may be in the filter."""
        lane, other, mixed = self.places(hashes, length)
        mask = self.bits(mixed, False)
        hit = np.flatnonzero(self.lanes[lane] & mask == mask)
        mask = self.bits(mixed[hit], True)
        return hit[self.lanes[other[hit]] & mask == mask]


def _filled(words: DataFrame, counts: dict[int, int]) -> Filters:
    """Filters that hold all words of the given lengths. Tasks set the bits; what comes back is as large as the filters."""
    filters = Filters(counts)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, codes in by_length(batch.column("word").to_pylist()):
                length = codes.shape[1]
                lane, other, mixed = filters.places((codes * _powers(length)[:-1]).sum(axis=1, dtype=np.uint64), length)
                bits = np.concatenate([filters.bits(mixed, False), filters.bits(mixed, True)])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([lane, other])), pa.array(bits.view(np.int64))], names=["lane", "bits"])

    entered = words.filter(F.col("length").isin(list(counts))).select("word").mapInArrow(enter, "lane long, bits long")
    found = entered.groupBy("lane").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.lanes[found["lane"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return filters


def _edits(codes: np.ndarray, letters: np.ndarray, filters: Filters) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Edits of equally long words that the filters may hold: word, place, and the new letter (0: deleted)."""
    length = codes.shape[1]
    powers = _powers(length)
    terms = codes * powers[:-1]
    whole = terms.sum(axis=1, dtype=np.uint64)
    if length in filters.blocks:  # a letter gives way to a later one only: the other way round, the other word finds the pair
        step = max(1, _PROBES // (len(codes) * len(letters)))
        for at in range(0, length, step):
            own = codes[:, at:at + step, None]
            hashes = whole[:, None, None] + (letters - own) * powers[at:min(at + step, length), None]
            hit = np.unravel_index(filters.may_hold(hashes.ravel(), length), hashes.shape)
            later = letters[hit[2]] > own[hit[0], hit[1], 0]
            yield hit[0][later], hit[1][later] + at, letters[hit[2]][later]
    if length - 1 in filters.blocks:
        before = np.cumsum(terms, axis=1, dtype=np.uint64)
        shorter = before - terms + (whole[:, None] - before) * np.uint64(pow(_BASE, -1, 1 << 64))
        hit = np.unravel_index(filters.may_hold(shorter.ravel(), length - 1), shorter.shape)
        first = (hit[1] == 0) | (codes[hit[0], hit[1]] != codes[hit[0], hit[1] - 1])  # of equal letters side by side
        yield hit[0][first], hit[1][first], np.zeros(int(first.sum()), np.uint64)


def _rounds(counts: dict[int, int]) -> Iterator[dict[int, int]]:
    """Lengths whose filters together stay within the size limit."""
    held, size = {}, 0
    for length, n in sorted(counts.items()):
        own = min(n * WORD_BITS // 8 + 64, ROUND_BYTES)
        if held and size + own > ROUND_BYTES:
            yield held
            held, size = {}, 0
        held[length], size = n, size + own
    if held:
        yield held


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words (`word`, `other`, each pair once) that differ by one inserted, deleted or replaced letter.

    `words` has a column `word` without nulls and repeats.
    """
    spark = words.sparkSession
    words = stored(words.select("word", F.length("word").alias("length")), "vocabulary")
    counts = {r["length"]: r["count"] for r in words.groupBy("length").count().collect()}
    letters = np.array(sorted(ord(r[0]) for r in words.select(F.explode(F.split("word", "")).alias("letter"))
                              .filter("letter != ''").distinct().collect()), np.uint64)
    schema, pairs = "word string, other string", None
    for held in _rounds(counts):
        filters = spark.sparkContext.broadcast(_filled(words, held))

        def probe(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("word").to_pylist()
                for own, codes in by_length(texts):
                    rows = max(1, _PROBES // (codes.shape[1] * len(letters)))
                    for start in range(0, len(own), rows):
                        for which, at, letter in _edits(codes[start:start + rows], letters, filters.value):
                            found = [(texts[own[start + w]], i, chr(c) if c else "") for w, i, c in zip(which.tolist(), at.tolist(), letter.tolist())]
                            yield pa.RecordBatch.from_arrays([
                                pa.array([w for w, _, _ in found], pa.string()),
                                pa.array([w[:i] + c + w[i + 1:] for w, i, c in found], pa.string())], names=["word", "other"])

        asking = words.filter(F.col("length").isin([*held, *(n + 1 for n in held)])).select("word")
        likely = stored(asking.mapInArrow(probe, schema), "likely-pairs")
        pairs = likely if pairs is None else pairs.union(likely)
    if pairs is None:
        return spark.createDataFrame([], schema)
    return pairs.join(words.select(F.col("word").alias("other")), "other", "left_semi").select("word", "other")


def group_variants(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """Per word its near words (`n_near`), its usual `form` and the `root` that forms lead to.

    `counts` has each word once, with its count `n`; null words take no part. The form is the most frequent near
    word (of equals, the first in code-point order) if it is at least `ratio` times as frequent, else null. A word
    without a form is its own root. An empty table gives no rows.
    """
    counts = stored(counts.filter("word is not null").select("word", "n"), "word-counts")
    pairs = near_words(counts)
    both = F.explode(F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other"))))
    linked = pairs.select(both.alias("pair")).select("pair.*").join(counts.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = linked.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    common = -F.col("best.rank") >= ratio * F.col("n")
    forms = stored(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.other")).alias("form"),
        F.when(common, -F.col("best.rank")).alias("form_n")), "forms")
    # Each step doubles how far a root has been followed; counts grow by `ratio` each time, so few steps are needed.
    roots, moved = forms.filter("form is not null").select("word", F.col("form").alias("root")), True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "roots")
        moved = step.filter("moved").limit(1).count() > 0
        roots = step.select("word", "root")
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
