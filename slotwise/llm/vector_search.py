"""Exact search for the rows with the highest inner products, with a table of distances to pivots.

For any pivot p, the distance of a query q and a candidate c is at least |d(q, p) - d(c, p)|. The greatest such
bound over all pivots limits their inner product, (|q|^2 + |c|^2 - d(q, c)^2) / 2, from above. Queries first meet a
bounded sample, whose scores are a start to beat. They are then sent only to the cells (candidates that share a
nearest pivot) whose bound reaches that score. There, candidates are evaluated in the order of their own bounds
until no bound left can reach the scores found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.common import stored, with_row_id
from slotwise.llm.vectors import as_matrix, comparable, is_finite

# Rows of the sample that gives pivots and first scores; both have a fixed size, whatever the table's.
SAMPLE_ROWS = 4096
PIVOTS = 24
# Candidates and queries that meet in one task at once.
TILE_ROWS, QUERY_ROWS = 16384, 4096
_CHUNK = 256


def choose_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Rows far from each other: each further pivot is the row farthest from all before it."""
    chosen = [int(np.argmax(((sample - sample.mean(axis=0)) ** 2).sum(axis=1)))]
    far = np.full(len(sample), np.inf)
    while len(chosen) < min(n, len(sample)):
        far = np.minimum(far, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        if not far.max():
            break
        chosen.append(int(np.argmax(far)))
    return sample[chosen]


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([((rows - p) ** 2).sum(axis=1) for p in pivots], axis=1))


def _slack(norms: np.ndarray) -> np.ndarray:
    """More than the rounding of a bound can be, so that rounding never rules out a candidate."""
    return 1e-9 * (1.0 + norms)


def _scores(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact for integers: in floating point as far as it has all digits, else in 64-bit integers."""
    if rows.dtype.kind == "f" or len(rows) == 0:
        return rows @ query
    top = float(np.abs(rows).max()) * float(np.abs(query).max()) * rows.shape[1]
    return (rows.astype(float) @ query.astype(float)).astype(np.int64) if top < 2 ** 53 else rows @ query


def best_in_tile(query: np.ndarray, reach: np.ndarray, start: float, own: int, rows: np.ndarray, norms: np.ndarray,
                 reaches: np.ndarray, numbers: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the query's best `k` candidates of a tile, those below `start` left out.

    `reach` and `reaches` are distances to the pivots; `own` is the query's row number.
    """
    norm = float((query.astype(float) ** 2).sum())
    gap = np.zeros(len(rows))
    for p in range(len(reach)):
        np.maximum(gap, np.abs(reaches[p] - reach[p]), out=gap)
    bound = (norms + norm - gap * gap) / 2 + _slack(norms + norm)
    order = np.flatnonzero((bound >= start) & (numbers != own))
    order = order[np.argsort(-bound[order])]
    best, found, at, size = np.empty(0, np.int64), np.empty(0, rows.dtype), 0, _CHUNK
    while at < len(order) and (len(best) < k or bound[order[at]] >= found[-1]):
        chunk = order[at:at + size]
        best, found = np.concatenate([best, chunk]), np.concatenate([found, _scores(rows[chunk], query)])
        first = np.lexsort((numbers[best], ids[best], -found))[:k]
        best, found, at, size = best[first], found[first], at + size, 2 * size
    return best[found >= start]


def top_matches(vectors: DataFrame, asked: Column, k: int, id_column: str, vector_column: str) -> DataFrame:
    """For each row for which `asked` holds, the `k` other rows with the highest inner products (all, if fewer).

    Returns query_id, rank (from 1), the candidate's `id_column` and `score`; ties go to the smaller id. Integer
    vectors give exact scores. Rows with a null id take no part, nor do vectors that are null, empty, of another
    length than most or have null or non-finite entries. Rows that repeat an id are told apart: each is a query or
    candidate of its own.
    """
    usable, size = comparable(vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), asked.alias("asked")), "vector")
    usable = stored(with_row_id(usable.filter("id is not null"), "row"), "vectors")
    kind = usable.schema["vector"].dataType.elementType
    result = f"query long, query_id long, id long, row long, score {kind.simpleString()}"
    sample = usable.select("row", "vector").orderBy(F.xxhash64("row"), "row").limit(SAMPLE_ROWS).toArrow()
    if not len(sample):
        empty = usable.sparkSession.createDataFrame([], result)
        return empty.select("query_id", F.lit(1).alias("rank"), F.col("id").alias(id_column), "score")
    sampled, sampled_rows = as_matrix(sample["vector"], size), sample["row"].to_numpy()
    pivots = choose_pivots(sampled.astype(float), PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = as_matrix(batch.column("vector"), size).astype(float)
            far = _distances(rows, pivots)
            columns = [pa.array(np.argmin(far, axis=1).astype(np.int32)), pa.array((rows ** 2).sum(axis=1)),
                       pa.FixedSizeListArray.from_arrays(pa.array(far.ravel()), len(pivots)).cast(pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "cell", "norm", "reach"])

    table = stored(usable.mapInArrow(measure, f"id {usable.schema['id'].dataType.simpleString()}, vector array<{kind.simpleString()}>, asked boolean, row long, "
                                     "cell int, norm double, reach array<double>"), "pivot-table")
    reach = [F.col("reach")[p] for p in range(len(pivots))]
    cells = table.groupBy("cell").agg(F.count("*").alias("n"), F.max("norm").alias("norm"), F.array(*map(F.min, reach)).alias("low"),
                                      F.array(*map(F.max, reach)).alias("high")).collect()
    tiles = np.array([-(-c["n"] // TILE_ROWS) for c in cells])
    norms, low, high = (np.array([c[name] for c in cells]) for name in ("norm", "low", "high"))
    names = np.array([c["cell"] for c in cells], np.int32)
    queries = table.filter("asked")
    blocks = max(1, -(-queries.count() // QUERY_ROWS))

    def aim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every tile of the cells that may hold one of its best."""
        for batch in batches:
            rows, far = as_matrix(batch.column("vector"), size), as_matrix(batch.column("reach"), len(pivots))
            numbers, norm = batch.column("row").to_numpy(), batch.column("norm").to_numpy()
            which, cell, tile, starts = [], [], [], []
            for i in range(len(rows)):
                known = _scores(sampled, rows[i])[sampled_rows != numbers[i]]
                start = float(np.partition(known, -k)[-k]) if len(known) >= k else -np.inf
                gap = np.maximum(np.maximum(low - far[i], far[i] - high), 0.0).max(axis=1)
                hit = np.flatnonzero((norms + norm[i] - gap * gap) / 2 + _slack(norms + norm[i]) >= start)
                each = np.repeat(hit, tiles[hit])
                which.append(np.full(len(each), i))
                cell.append(names[each])
                tile.append(np.concatenate([np.arange(tiles[h]) for h in hit] or [np.empty(0, np.int64)]))
                starts.append(np.full(len(each), start))
            if which:
                sent = batch.select(["row", "id", "vector", "reach"]).take(pa.array(np.concatenate(which)))
                yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(np.concatenate(cell)), pa.array(np.concatenate(tile).astype(np.int32)),
                                                  pa.array(np.concatenate(starts))], names=[*sent.schema.names, "cell", "tile", "start"])

    def meet(candidates: pa.Table, asking: pa.Table) -> pa.Table:
        rows, numbers, ids = as_matrix(candidates["vector"], size), candidates["row"].to_numpy(), candidates["id"].to_numpy()
        reaches = np.ascontiguousarray(as_matrix(candidates["reach"], len(pivots)).T)
        norm = candidates["norm"].to_numpy()
        found: list[tuple] = []
        for i in range(len(asking) if len(rows) else 0):
            query, own = asked_rows(asking, i), asking["row"][i].as_py()
            best = best_in_tile(query[0], query[1], asking["start"][i].as_py(), own, rows, norm, reaches, numbers, ids, k)
            found.append((np.full(len(best), own), np.full(len(best), asking["id"][i].as_py()), ids[best], numbers[best], _scores(rows[best], query[0])))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 4 + [np.empty(0, rows.dtype)]
        return pa.table(dict(zip(("query", "query_id", "id", "row", "score"), columns)))

    def asked_rows(asking: pa.Table, i: int) -> tuple[np.ndarray, np.ndarray]:
        return (np.array(asking["vector"][i].values), np.array(asking["reach"][i].values))

    sent = queries.mapInArrow(aim, f"row long, id long, vector array<{kind.simpleString()}>, reach array<double>, cell int, tile int, start double")
    sent = sent.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))
    parts = F.element_at(F.create_map(*[F.lit(int(x)) for pair in zip(names, tiles) for x in pair]), F.col("cell"))
    dealt = (table.select("row", "id", "vector", "reach", "norm", "cell", F.pmod(F.xxhash64("row"), parts).cast("int").alias("tile"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    key = ["cell", "tile", "block"]
    found = dealt.groupBy(key).cogroup(sent.groupBy(key)).applyInArrow(meet, result)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
