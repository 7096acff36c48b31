"""Groups of nearly equal documents: SimHash fingerprints linked through sharded BK-trees.

Two 64-bit fingerprints within `radius` bits agree on at least some of the blocks they are cut into, so
the fingerprints that share a choice of blocks form a shard, and every link lies inside a shard. In a
BK-tree the children of a node are keyed by their distance to it; a search at distance d from a node
only follows edges from d - radius to d + radius. Each shard returns links that connect what it found,
at most one per member, and the links of all shards are joined into components.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.bits import bit_votes, pack_bits
from slotwise.llm.common import slices, stored, with_fields
from slotwise.llm.components import components

SEED = 42
# Blocks that a fingerprint is cut into, besides one for each bit that may differ.
EXTRA_BLOCKS = 2
# Fingerprints in one BK-tree, and rows that a task links at once.
TREE_MEMBERS = 20_000
BLOCK_ROWS = 200_000
_PAIRS = 2_000_000


def shingle_fingerprints(texts: list[str | None], words: int) -> np.ndarray:
    """SimHash of each text's `words`-word shingles, repeats included, A-Z lower-cased.

    A text with fewer words is one shingle; one without words (or null) has fingerprint zero.
    """
    hashes, ends = [], [0]
    digest = xxhash.xxh64_intdigest
    for text in texts:
        own = (text or "").encode().lower().split()  # both treat ASCII alone
        if own:
            line = b" ".join(own)
            stops = list(itertools.accumulate(len(w) + 1 for w in own))
            begins = [0, *stops[:max(0, len(own) - words)]]
            hashes.extend([digest(line[a:b - 1], SEED) for a, b in zip(begins, stops[min(words, len(own)) - 1:])])
        ends.append(len(hashes))
    ends = np.array(ends)
    votes = bit_votes(np.array(hashes, np.uint64), ends)
    return pack_bits(2 * votes > np.diff(ends)[:, None])


def fingerprinted(docs: DataFrame, shingle_words: int) -> DataFrame:
    """All columns of `docs` but its text, and `fingerprint` (64 bits in a long)."""
    kept = docs.drop("text").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                prints = shingle_fingerprints(part.column("text").to_pylist(), shingle_words)
                columns = [part.column(n) for n in kept.names] + [pa.array(prints.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept.names, "fingerprint"])

    return docs.select(*kept.names, "text").mapInArrow(run, with_fields(kept, {"fingerprint": "long"}))


def _shard_keys(radius: int) -> Column:
    """For each choice of blocks that two fingerprints within `radius` bits must share, a hash of them."""
    n = radius + EXTRA_BLOCKS
    cuts = [64 * i // n for i in range(n + 1)]
    keys = []
    for number, chosen in enumerate(itertools.combinations(range(n), n - radius)):
        mask = sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in chosen)
        mask -= (mask >> 63) << 64
        keys.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long"))))
    return F.array(*keys)


class BKForest:
    """BK-trees of many shards side by side in arrays; all members of a level are placed at once."""

    def __init__(self, prints: np.ndarray, shard: np.ndarray):
        self.prints = prints
        self.shards, self.roots, shard = np.unique(shard, return_index=True, return_inverse=True)
        at = self.roots[shard]
        waiting = np.flatnonzero(at != np.arange(len(prints)))
        at, keys, nodes = at[waiting], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(waiting):
            edge = np.bitwise_count(prints[waiting] ^ prints[at]).astype(np.int64)
            key, first, group = np.unique(at * 65 + edge, return_index=True, return_inverse=True)
            keys.append(key)
            nodes.append(waiting[first])
            child = waiting[first][group]
            below = child != waiting
            waiting, at = waiting[below], child[below]
        order = np.argsort(np.concatenate(keys))
        self.keys, self.nodes = np.concatenate(keys)[order], np.concatenate(nodes)[order]

    def search(self, queries: np.ndarray, shard: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, node) at most `radius` bits apart, each query in the tree of its shard."""
        at = np.minimum(np.searchsorted(self.shards, shard), len(self.shards) - 1)
        own = np.flatnonzero(self.shards[at] == shard)
        pending = [(own, self.roots[at[own]])]
        while pending:
            query, node = pending.pop()
            if len(query) > _PAIRS:
                half = len(query) // 2
                pending += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(queries[query] ^ self.prints[node]).astype(np.int64)
            yield query[distance <= radius], node[distance <= radius]
            low = np.searchsorted(self.keys, node * 65 + np.maximum(distance - radius, 0))
            n = np.searchsorted(self.keys, node * 65 + np.minimum(distance + radius, 64), "right") - low
            if n.any():
                child = np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)
                pending.append((np.repeat(query, n), self.nodes[child]))


def _spanning(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n members, the smallest member it is connected to through the pairs."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            ra, rb = root[a], root[b]
            apart = ra != rb
            if not apart.any():
                break
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root != root[root]).any():
                root = root[root]
    return root


def _link_block(rows: pa.Table, radius: int) -> pa.RecordBatch:
    prints, shard = np.asarray(rows["fingerprint"]), np.asarray(rows["shard"])
    member = np.asarray(rows["member"])
    forest = BKForest(prints[member].view(np.uint64), shard[member])
    values, index = np.unique(prints, return_inverse=True)
    node = index[member]
    found = forest.search(prints.view(np.uint64), shard, radius)
    root = values[_spanning(len(values), ((index[q], node[n]) for q, n in found))]
    linked = root != values
    return pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(root[linked])], names=["a", "b"])


def _dealt(prints: DataFrame, radius: int) -> DataFrame:
    """The fingerprints of each shard (fingerprint, shard, member); all search the tree of its members.

    A crowded shard is cut into parts of about TREE_MEMBERS fingerprints, and each two parts, or a part
    alone, form a shard of their own: the first part is the tree. So every two fingerprints still meet.
    """
    keyed = prints.select("fingerprint", F.explode(_shard_keys(radius)).alias("shard"))
    crowded = keyed.groupBy("shard").agg(F.count("*").alias("n")).filter(F.col("n") > TREE_MEMBERS)
    parts = F.coalesce(F.ceil(F.col("n") / TREE_MEMBERS), F.lit(1)).cast("int")
    return (keyed.join(crowded, "shard", "left")
            .withColumn("own", F.pmod(F.xxhash64("fingerprint"), parts).cast("int"))
            .select("fingerprint", "shard", "own", F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
            .select("fingerprint", F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("shard"),
                    F.expr("own <= other").alias("member")))


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all `fingerprint` values within `radius` bits of each other.

    The values must be distinct.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            if held.num_rows >= BLOCK_ROWS:  # the last shard may go on in the next batch
                shard = np.asarray(held["shard"])
                whole = int(np.searchsorted(shard, shard[-1]))
                if whole:
                    yield _link_block(held.slice(0, whole), radius)
                    held = held.slice(whole)
        if held is not None and held.num_rows:
            yield _link_block(held, radius)

    return _dealt(prints, radius).repartition("shard").sortWithinPartitions("shard").mapInArrow(link, "a long, b long")


def near_copy_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Add `fingerprint` (16 hex digits) and `component_id` to documents (doc_id, text and any others).

    Documents whose fingerprints differ in at most `radius` bits are linked; `component_id` is the
    smallest doc_id reachable over links, the document's own included. Documents without words share
    fingerprint zero. Null ids are linked but never name a group unless all its ids are null (then the
    component is null). The text itself is not returned, and columns of the two names are replaced. An empty
    table gives no rows.
    """
    rows = stored(fingerprinted(docs.drop("fingerprint", "component_id"), shingle_words), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    groups = components(near_links(prints.select("fingerprint"), radius))
    named = (prints.join(groups, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "low", F.coalesce("component", "fingerprint").alias("component")))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    labels = named.join(lowest, "component").select("fingerprint", "component_id")
    return (rows.join(labels, "fingerprint")
            .withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))))
