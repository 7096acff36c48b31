"""Quality rules: plain text statistics, then a log-likelihood ratio between trusted and raw text.

Words and pairs of consecutive words are hashed into buckets. Their frequencies in trusted documents and in
the whole corpus give each bucket a log ratio; a document's score is the mean over its own words and pairs.
A fixed threshold decides on every document alike.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.common import slices, with_fields
from slotwise.llm.words import Texts, window_hashes

BUCKETS = 1 << 16
# Trusted documents from which the target's frequencies are counted, the first by hashed id.
TRUSTED = 20_000
# Sightings by which a bucket's ratio is drawn towards 1, so that rare words say little.
PRIOR = 30
SYMBOLS = "#*$%&|<>"
WINDOW = 8


@dataclasses.dataclass(frozen=True)
class Rules:
    """Limits below or beyond which a document fails whatever its score."""

    least_words: int = 20
    most_repeated_percent: int = 30
    least_score: float = -0.08


def text_statistics(t: Texts, words: np.ndarray) -> dict[str, np.ndarray]:
    """Per text: words, characters in words, symbols, repeated lines, and words in repeated windows."""
    solid = ~t.space
    starts = t.data & 0xC0 != 0x80
    # Lines end at line feeds and at the end of their text.
    feeds = np.flatnonzero(t.data == 10)
    begins = np.unique(np.concatenate([t.ends[:-1], feeds + 1]))
    begins = begins[begins < len(t.data)]
    stops = np.minimum(np.append(feeds, len(t.data))[np.searchsorted(feeds, begins)],
                       t.ends[np.searchsorted(t.ends, begins, "right")] if len(begins) else 0)
    held = np.concatenate([[0], np.cumsum(solid)])
    filled = held[stops] > held[begins]
    begins, stops = begins[filled], stops[filled]
    owner = np.searchsorted(t.ends, begins, "right") - 1
    lines = np.unique(np.stack([owner.astype(np.uint64), t.hashes(begins, stops)], 1), axis=0)
    n = len(t.ends) - 1
    same_lines = np.bincount(owner, minlength=n) - np.bincount(lines[:, 0].astype(np.int64), minlength=n)
    return {"n_words": np.diff(t.word_ends), "word_chars": t.per_text(solid & starts),
            "n_symbols": t.per_text(np.isin(t.data, np.frombuffer(SYMBOLS.encode(), np.uint8))),
            "n_dup_lines": same_lines, "n_repeat_words": _repeated(t, words)}


def _repeated(t: Texts, words: np.ndarray) -> np.ndarray:
    """Words that lie in a window of consecutive words found twice or more in its text."""
    at = window_hashes(words, WINDOW)
    owner = t.owners(t.word_ends)
    inside = np.flatnonzero(owner[:len(at)] == owner[WINDOW - 1:][:len(at)])
    keys = at[inside] + owner[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = inside[order[np.append(same, False)[:len(order)] | np.append(False, same)[:len(order)]]]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + WINDOW, -1)
    covered = np.cumsum(change)[:len(words)] > 0
    return np.bincount(owner[covered], minlength=len(t.ends) - 1)


def _features(t: Texts, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and pairs, and the text each belongs to."""
    owner = t.owners(t.word_ends)
    pairs, same = window_hashes(words, 2), owner[:-1] == owner[1:]
    buckets = np.concatenate([words, pairs[same]]) & np.uint64(BUCKETS - 1)
    return buckets.astype(np.int64), np.concatenate([owner, owner[:-1][same]])


def fit_ratio(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's frequency in trusted documents to that in the whole corpus.

    `trusted` holds doc_ids; at most TRUSTED of them are used. Corpus counts cover every document.
    """
    chosen = (trusted.select("doc_id").filter("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED).withColumn("trusted", F.lit(True)))
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left").select("text", "trusted")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                t = Texts(part.column("text"))
                buckets, owner = _features(t, t.word_hashes())
                good = np.asarray(part.column("trusted").is_valid())[owner]
                counts[0] += np.bincount(buckets[good], minlength=BUCKETS)
                counts[1] += np.bincount(buckets, minlength=BUCKETS)
        seen = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])],
                                         names=["bucket", "good", "total"])

    counts = np.zeros((2, BUCKETS))
    for r in (marked.mapInArrow(count, "bucket long, good long, total long").groupBy("bucket")
              .agg(F.sum("good").alias("good"), F.sum("total").alias("total")).collect()):
        counts[:, r.bucket] = r.good, r.total
    expected = counts[1] * (counts[0].sum() / max(counts[1].sum(), 1))
    return np.log((counts[0] + PRIOR) / (expected + PRIOR))


def judge_documents(docs: DataFrame, trusted: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """All columns of `docs`, then its text statistics, `score`, `base_failed` and `kept`.

    Null and empty texts have no words and fail. Rows with equal or null ids are judged each by itself.
    Without trusted documents every score is 0 and only the plain limits decide.
    """
    ratio = fit_ratio(docs, trusted)
    numbers = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    added = [*numbers, "score", "base_failed", "kept"]
    docs = docs.drop(*added)
    schema = with_fields(docs.schema, dict.fromkeys(numbers, "long") | {"score": "double", "base_failed": "boolean", "kept": "boolean"})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                t = Texts(part.column("text"))
                words = t.word_hashes()
                found = text_statistics(t, words)
                buckets, owner = _features(t, words)
                n = part.num_rows
                score = np.bincount(owner, ratio[buckets], n) / np.maximum(np.bincount(owner, minlength=n), 1)
                failed = ((found["n_words"] < rules.least_words)
                          | (100 * found["n_repeat_words"] > rules.most_repeated_percent * found["n_words"]))
                kept = ~failed & (score >= rules.least_score)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(found[c]) for c in numbers), pa.array(score), pa.array(failed), pa.array(kept)],
                    names=schema.names)

    return docs.mapInArrow(run, schema)
