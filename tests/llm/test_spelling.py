"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import collections
import random
import re

import pytest

from slotwise.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def slow_variants(counts, ratio=10):
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for a, others in near.items():
        best = min(others, key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best and counts[best] >= ratio * counts[a] else None

    def root(a):
        return root(form[a]) if form[a] else a

    return {a: (counts[a], len(near[a]), form[a], counts.get(form[a]), root(a)) for a in counts}


@pytest.mark.parametrize("limit", [1 << 24, 256])  # the small one takes several rounds and gives more false positives
def test_variants_equal_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(spelling, "ROUND_BYTES", limit)
    monkeypatch.setattr(spelling, "_PROBES", 5000)
    rng = random.Random(4)
    counts = {}
    for stem in ["deliver", "ordering", "aaaaaa", "straßen", "êtreaux", "mississippi"]:
        words = {stem}
        for _ in range(60):  # a few edits away from the stem
            w, i = rng.choice(sorted(words)), rng.randrange(6)
            words.add(rng.choice([w[:i] + w[i + 1:], w[:i] + rng.choice("aeßé") + w[i:], w[:i] + rng.choice("sxÿÀ") + w[i + 1:]]))
        counts |= {w: rng.choice([1, 2, 3, 20, 35, 400, 5000]) for w in words}
    counts["x"], counts["q" * 4000], counts["q" * 3999] = 4, 7, 70
    df = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.group_variants(df.withColumnRenamed("x", "y")).collect()}
    assert got == slow_variants(counts)


def test_counts_of_whole_texts(spark):
    texts = [None, "", "Delivery deliverY, DELIVERY-delivery; Écoliers", "écoliers xx", "×÷abcdef ABCDEFGĀ", "abcdefg " * 30000, "abcdefg"]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    want = collections.Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    got = {r.word: r.n for r in spelling.count_words(df).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}
    assert spelling.group_variants(spelling.count_words(df.limit(0))).count() == 0
