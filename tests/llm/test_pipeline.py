"""Stages of the corpus pipeline on documents whose ids are missing or repeat, on odd texts and on empty tables."""

from __future__ import annotations

import collections
import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

rng = random.Random(9)
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def prose() -> str:
    return " ".join("".join(rng.choices(LETTERS, k=6)) for _ in range(200))


def table(spark, rows):
    """Documents (doc_id, text, source) with a column that the stages do not know."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 1.5) for i, t, s in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, target double").repartition(3)


def test_one_document_of_each_group(spark):
    a, b, c, d, e, f = (prose() for _ in range(6))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, c), (7, d), (3, d), (None, d), (7, e), (8, e), (9, f), (None, None), (None, "")]
    docs = table(spark, [(i, t, "web") for i, t in rows])
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == corpus_pipeline.COLUMNS
    found = collections.Counter((r.doc_id, r.text or "") for r in kept.collect())
    assert found == collections.Counter([(None, a), (None, b), (7, c), (3, d), (7, e), (9, f), (None, "")])
    assert corpus_pipeline.distinct_documents(spark, docs.limit(0), "").count() == 0


@pytest.mark.parametrize("labelled", [True, False])
def test_rejected_documents_go(spark, tmp_path, labelled):
    """Rows are judged each by itself: short, empty and repetitive texts go, whatever their ids."""
    good = [prose() for _ in range(4)]
    spark.createDataFrame([(i, 1) for i in (1, 2)][:2 * labelled], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = [(1, good[0]), (2, good[1]), (2, good[1]), (None, good[0]), (2, "too short"), (3, None), (None, ""), (4, "buy it now " * 100)]
    docs = table(spark, [(i, t, None) for i, t in rows])
    kept = corpus_pipeline.good_documents(spark, docs, str(tmp_path))
    assert kept.columns == corpus_pipeline.COLUMNS
    assert collections.Counter((r.doc_id, r.text) for r in kept.collect()) == collections.Counter(rows[:4])
    assert corpus_pipeline.good_documents(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_sources_reach_their_shares(spark):
    """A source's words come near its target; documents without words stay once, and none is taken more than twice."""
    rows = [(i if i % 5 else None, "w " * rng.randint(1, 90), s) for i, s in enumerate(["a", "b", None] * 200)]
    rows += [(i, t, s) for i, t, s in ((9001, None, "a"), (9002, "", None), (9003, " \n", "no words"))]
    docs = table(spark, rows)
    mixed = corpus_pipeline.mixed_documents(spark, docs, "")
    assert mixed.columns == corpus_pipeline.COLUMNS
    taken = mixed.collect()
    words = lambda found: collections.Counter({s: sum(t.count("w") for _, t, x in found if x == s and t) for s in ("a", "b", None)})
    had, got = words(rows), words([(r.doc_id, r.text, r.source) for r in taken])
    # In order the sources weigh 5, 2, 1 and again 5; the third has no words, so the others share 150% of all words.
    share = 1.5 * sum(had.values()) / 12
    want = {"a": 5 * share, "b": 2 * share, None: 5 * share}
    assert all(want[s] < 2 * had[s] for s in want)
    assert all(abs(got[s] - want[s]) <= 90 for s in want), (got, want)
    times = collections.Counter((r.doc_id, r.text, r.source) for r in taken)
    repeats = collections.Counter(rows)
    assert all(n <= 2 * repeats[row] for row, n in times.items())
    assert [times[row] for row in rows[-3:]] == [1, 1, 1]
    assert corpus_pipeline.mixed_documents(spark, docs.limit(0), "").count() == 0


def test_every_token_is_packed_once(spark):
    rows = [(1, prose()), (1, "again"), (None, prose() * 9), (None, None), (2, ""), (3, "é\n\n" * 700)]
    docs = table(spark, [(i, t, "web") for i, t in rows])
    pieces = corpus_pipeline.packed_documents(spark, docs, "").collect()
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sizes = collections.Counter((i, len(vocabulary.encode(t or "", add_special_tokens=False).ids) + 1) for i, t in rows)
    assert collections.Counter((p.doc_id, p.doc_tokens) for p in pieces if p.start == 0) == sizes
    assert sum(len(p.token_ids) // 4 for p in pieces) == sum(n * k for (_, n), k in sizes.items())
    assert corpus_pipeline.packed_documents(spark, docs.limit(0), "").count() == 0
