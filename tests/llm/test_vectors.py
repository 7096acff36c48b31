"""Whitening and exact vector search against plain numpy on whole tables, with odd rows among them."""

from __future__ import annotations

import math

import numpy as np
import pytest

from slotwise.llm import vector_search, whitening

SCHEMA = "vec_id long, vector array<double>, whitened string, score int"


def made_rows(n, size=6, seed=3, base=0.0):
    """Made-up vectors in a few clusters, with repeated, null, broken and shorter ones."""
    rng = np.random.default_rng(seed)
    rows = (rng.normal(size=(5, size)) * 4)[rng.integers(0, 5, n)] + rng.normal(size=(n, size)) * np.arange(1, size + 1) + base
    rows[n // 2:n // 2 + n // 4] = rows[0]
    good = [(i, [float(x) for x in r]) for i, r in enumerate(rows)]
    odd = [(n, None), (n + 1, []), (n + 2, [1.0] * (size - 1) + [None]), (n + 3, [math.nan] * size), (n + 4, [1.0] * (size - 1) + [-math.inf]), (n + 5, [1.0, 2.0])]
    return good, odd


def table(spark, rows):
    return spark.createDataFrame([(*r, "old", 1) for r in rows], SCHEMA)


def test_whitening_far_from_zero(spark):
    good, odd = made_rows(3000, base=1e6)
    rows, model = whitening.whiten(table(spark, good + odd), "vector", 4)
    got = {r.vec_id: r for r in rows.collect()}
    assert set(got) == {i for i, _ in good} and got[5].score == 1
    x = np.array([v for _, v in good])
    white = np.array([got[i].whitened for i, _ in good])
    centred = x - x.mean(axis=0)
    values = np.linalg.eigvalsh(centred.T @ centred / len(x))[::-1]
    assert np.allclose(model.variances, values[:4], rtol=1e-9) and np.allclose(model.explained, values[:4] / values.sum(), rtol=1e-9)
    assert np.allclose(white.T @ white / len(x), np.eye(4), atol=1e-8)
    axes = model.matrix * np.sqrt(model.variances)
    assert np.allclose(centred.T @ centred / len(x) @ axes, axes * model.variances, atol=1e-6 * values[0])
    assert np.allclose(white, centred @ model.matrix, atol=1e-8)
    assert whitening.identity_error(rows, 4) < 1e-8


def test_whitening_of_few_directions(spark):
    line = [(i, [float(i), 2.0 * i, 5.0]) for i in range(9)]
    rows, model = whitening.whiten(table(spark, line), "vector", 3)
    assert len(model.variances) == 1 and all(len(r.whitened) == 1 for r in rows.collect())
    rows, _ = whitening.whiten(table(spark, [(1, [3.0, 4.0])] * 4), "vector", 3)
    assert [r.whitened for r in rows.collect()] == [[]] * 4
    rows, model = whitening.whiten(table(spark, [(1, None)]), "vector", 3)
    assert model is None and rows.count() == 0


def slow_matches(rows, asks, k):
    found = {}
    for place, (i, q) in enumerate(rows):
        if asks(i):
            scores = sorted((-int(np.dot(q, c)), j) for at, (j, c) in enumerate(rows) if at != place)
            found.setdefault(i, []).append([(j, -s) for s, j in scores[:k]])
    return {i: sorted(v) for i, v in found.items()}


@pytest.mark.parametrize("k", [1, 7])
def test_matches_equal_brute_force(spark, monkeypatch, k):
    # Small limits, so that a small table has several tiles and query blocks.
    for name, value in (("SAMPLE_ROWS", 50), ("PIVOTS", 6), ("TILE_ROWS", 64), ("QUERY_ROWS", 30), ("_CHUNK", 4)):
        monkeypatch.setattr(vector_search, name, value)
    good, odd = made_rows(700)
    rows = [(i, [int(x) for x in v]) for i, v in good]
    rows += [(7, [9] * 6), (7, [-9] * 6)]  # repeated ids
    broken = [(i, None if v is None else [1] * len(v) if len(v) < 6 else [1, None, 1, 1, 1, 1]) for i, v in odd] + [(None, [5] * 6)]
    df = spark.createDataFrame(rows + broken, "id long, vector array<long>")
    found = vector_search.top_matches(df, df["id"] % 7 == 0, k, "id", "vector").collect()
    want = slow_matches(rows, lambda i: i % 7 == 0, k)
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    assert set(got) == set(want)
    for i, lists in want.items():
        if len(lists) == 1:
            assert got[i] == [(n + 1, *pair) for n, pair in enumerate(lists[0])]
        else:  # several rows with this id: each has its own list
            assert sorted(got[i]) == sorted((n + 1, *pair) for own in lists for n, pair in enumerate(own))


def test_matches_of_few_rows(spark):
    df = spark.createDataFrame([(1, [2, 3]), (2, [4, 5]), (3, None)], "id long, vector array<long>")
    rows = vector_search.top_matches(df, df["id"] > 0, 20, "id", "vector").collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 2, 23), (2, 1, 1, 23)]
    assert vector_search.top_matches(df.limit(0), df["id"] > 0, 20, "id", "vector").count() == 0
    far = spark.createDataFrame([(i, [3_000_000_000 + i, 1]) for i in range(4)], "id long, vector array<long>")  # beyond a double's digits
    rows = vector_search.top_matches(far, far["id"] == 1, 2, "id", "vector").collect()
    assert sorted(r.score for r in rows) == [3_000_000_001 * 3_000_000_002 + 1, 3_000_000_001 * 3_000_000_003 + 1]
