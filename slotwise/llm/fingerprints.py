"""SimHash fingerprints of documents, and a search for all fingerprints near a given one.

The terms of a document are its pairs of consecutive words, weighted by how often they occur (damped). Their
hashes vote on 128 signed bits. Fingerprints are stored in tables permuted by block: two fingerprints
within the radius agree on at least one block, so an equi-join on blocks finds every candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.bits import bit_votes, pack_bits
from slotwise.llm.common import slices, with_fields
from slotwise.llm.words import Texts, mixed, window_hashes

BITS = 128
_MAX_WEIGHT = 7


def text_fingerprints(texts: pa.Array) -> list[str]:
    """Fingerprints as 32 hex digits; equal texts have equal ones, a text without words has all zeros."""
    t = Texts(texts)
    words = t.word_hashes()
    sizes = np.diff(t.word_ends)
    owner = t.owners(t.word_ends)
    # A text of n words has n - 1 pairs, and a single word stands for itself.
    pairs = np.append(window_hashes(words, 2), mixed(words[-1:]))
    last = t.word_ends[1:][sizes > 0] - 1
    keep = np.ones(len(words), bool)
    keep[last[sizes[sizes > 0] > 1]] = False
    single = last[sizes[sizes > 0] == 1]
    pairs[single] = mixed(words[single])
    terms, owner = pairs[keep], owner[keep]
    order = np.lexsort((terms, owner))
    terms, owner = terms[order], owner[order]
    new = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1]))[:len(terms)])
    often = np.diff(np.append(new, len(terms)))
    weight = np.minimum(1 + np.log2(often).astype(np.int64), _MAX_WEIGHT)
    terms, owner = terms[new], owner[new]
    ends = np.searchsorted(owner, np.arange(len(texts) + 1))
    total = np.bincount(owner, weight, len(texts))[:, None]
    halves = [pack_bits(2 * bit_votes(h, ends, weight) > total) for h in (terms, mixed(terms + np.uint64(1)))]
    return [f"{a:016x}{b:016x}" for a, b in zip(*(h.tolist() for h in halves))]


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the fingerprint of each text column (null counts as empty) under the given name.

    The texts are dropped, and columns that have a given name already are replaced.
    """
    kept = df.drop(*columns, *columns.values()).columns
    schema = with_fields(df.select(*kept).schema, dict.fromkeys(columns.values(), "string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, next(iter(columns))):
                prints = [pa.array(text_fingerprints(part.column(c)), pa.string()) for c in columns]
                yield pa.RecordBatch.from_arrays([part.column(n) for n in kept] + prints, names=schema.names)

    return df.select(*kept, *columns).mapInArrow(run, schema)


def _bits(fingerprint: Column) -> list[Column]:
    """The fingerprint as four 32-bit numbers."""
    return [F.conv(F.substring(fingerprint, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(BITS // 32)]


def differing_bits(a: Column, b: Column) -> Column:
    """Bits in which two fingerprints differ; null if either is null."""
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_bits(a), _bits(b))), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, about one half for unrelated texts, 0 if every bit differs."""
    return 1 - differing_bits(a, b) / BITS


def _blocks(fingerprint: Column, radius: int) -> Column:
    """Hex digits of the fingerprint cut into more blocks than bits may differ, each with its table's number."""
    n, digits = radius + 1, BITS // 4
    cuts = [digits * i // n for i in range(n + 1)]
    return F.array(*[F.concat(F.lit(f"{i}:"), F.substring(fingerprint, a + 1, b - a))
                     for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])


def find_near(queries: DataFrame, prints: DataFrame, radius: int = 6) -> DataFrame:
    """All pairs (query, fingerprint) at most `radius` bits apart, with the number of `documents` that have it.

    `queries` and `prints` have a `fingerprint` column; equal fingerprints are searched and stored once.
    Null fingerprints match nothing.
    """
    stored = prints.filter("fingerprint is not null").groupBy("fingerprint").agg(F.count("*").alias("documents"))
    table = stored.select("fingerprint", "documents", F.explode(_blocks(F.col("fingerprint"), radius)).alias("block"))
    asked = (queries.filter("fingerprint is not null").select(F.col("fingerprint").alias("query")).distinct()
             .select("query", F.explode(_blocks(F.col("query"), radius)).alias("block")))
    return (table.join(asked, "block").filter(differing_bits(F.col("query"), F.col("fingerprint")) <= radius)
            .select("query", "fingerprint", "documents").distinct())
