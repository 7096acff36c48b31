"""Quality rules, near copies, fingerprints, licences and source mixes against brute-force versions."""

from __future__ import annotations

import collections
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from slotwise.llm import fingerprints, license_scan, mixing, near_copies, quality
from slotwise.llm.words import Texts

rng = random.Random(5)
WORDS = ["the", "of", "And", "straße", "año", "x1", "tree.", "a#b", "|"]
MADE = [" ".join(rng.choices(WORDS, k=rng.randint(0, 60))) + rng.choice(["", "\n", " \n the of\n the of"]) for _ in range(60)]
ODD = [None, "", " \n\t ", "one", "a\x0bb\x85c\u00a0d", "the of " * 40, "z" * 90_000, "a\n\na\n a\na", "\u3000", "é" * 9]
TEXTS = MADE + ODD + MADE[:5]


def words_of(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def slow_statistics(text) -> tuple:
    words = words_of(text)
    lines = [x for x in (text or "").split("\n") if words_of(x)]
    windows = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    again = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))


def test_text_statistics():
    for texts in (TEXTS, ODD[:3], [], ["x"], TEXTS[::-1]):
        t = Texts(pa.array(texts, pa.string()))
        found = quality.text_statistics(t, t.word_hashes())
        assert [tuple(int(v) for v in r) for r in zip(*found.values())] == [slow_statistics(x) for x in texts]


def test_quality_on_held_out_labels(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{base}/{n}.parquet") for n in ("documents", "labels"))
    judged = quality.judge_documents(docs.withColumnRenamed("lang", "score"), labels.filter("quality = 1 and doc_id % 2 = 0"))
    rows = judged.join(labels.filter("doc_id % 2 = 1"), "doc_id").filter("not base_failed").select("quality", "kept").collect()
    good = [r.kept for r in rows if r.quality]
    poor = [r.kept for r in rows if not r.quality]
    assert np.mean(good) >= 0.995 and np.mean(poor) <= 0.2


def test_quality_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, t, 1) for t in ODD], "doc_id long, text string, kept int")
    nobody = spark.createDataFrame([], "doc_id long")
    assert [r.kept for r in quality.judge_documents(docs, nobody).collect()].count(True) == 0
    assert quality.judge_documents(docs.limit(0), nobody).count() == 0


def slow_fingerprint(text) -> int:
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = words_of(words)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints: list[int], radius: int) -> list[int]:
    group = list(range(len(prints)))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return group


def test_near_copies(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TREE_MEMBERS", 7)  # crowded shards are cut
    base = [" ".join(rng.choices(WORDS, k=300)) for _ in range(4)]
    texts = TEXTS + [t.replace("of", "or", rng.randint(1, 6)) for t in base for _ in range(15)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(near_copies.near_copy_groups(docs).collect(), key=lambda r: r.doc_id)
    prints = [slow_fingerprint(t) for t in texts]
    assert [int(r.fingerprint, 16) for r in rows] == prints
    assert [r.component_id for r in rows] == slow_groups(prints, 3)
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_crowded_shards_are_cut(spark, monkeypatch):
    """Fingerprints that agree in most blocks share shards; none may come to hold them all, and every two still meet."""
    monkeypatch.setattr(near_copies, "TREE_MEMBERS", 100)
    prints = spark.range(1000).withColumnRenamed("id", "fingerprint")
    dealt = near_copies._dealt(prints, 3).toPandas()
    assert dealt.groupby("shard").size().max() < 300
    met = set()
    for _, shard in dealt.groupby("shard"):
        met.update((min(a, b), max(a, b)) for a in shard.fingerprint[shard.member] for b in shard.fingerprint)
    assert len(met) == 1000 * 1001 // 2
    linked = near_copies.components(near_copies.near_links(prints, 3))
    assert linked.count() == 1000 and linked.select("component").distinct().count() == 1


def test_links_of_random_neighbours(spark):
    """A chain of single changes is one group although its ends are far apart."""
    chain = [rng.getrandbits(64)]
    for _ in range(200):
        chain.append(chain[-1] ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))))
    values = [v - (v >> 63 << 64) for v in {*chain, *(rng.getrandbits(64) for _ in range(300))}]
    links = near_copies.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3)
    found = {r.node: r.component for r in near_copies.components(links).collect()}
    slow = slow_groups([v % (1 << 64) for v in values], 3)
    for a, b in itertools.combinations(range(len(values)), 2):
        same = found.get(values[a], values[a]) == found.get(values[b], values[b])
        assert same == (slow[a] == slow[b])


def test_fingerprint_search(spark):
    prints = fingerprints.text_fingerprints(pa.array(TEXTS, pa.string()))
    assert prints[60] == "0" * 32 and prints[-5:] == prints[:5]
    flipped = [f"{int(prints[i], 16) ^ sum(1 << b for b in rng.sample(range(128), i % 9)):032x}" for i in range(50)]
    table = spark.createDataFrame([(p,) for p in prints + flipped + [None]], "fingerprint string")
    found = {(r.query, r.fingerprint): r.documents for r in fingerprints.find_near(table.limit(30), table, 6).collect()}
    counts = collections.Counter(prints + flipped)
    asked = {r.fingerprint for r in table.limit(30).collect()}
    assert found == {(a, b): n for a in asked for b, n in counts.items() if (int(a, 16) ^ int(b, 16)).bit_count() <= 6}


def test_licenses(spark):
    notice = next(iter(license_scan.NOTICES))
    texts = {1: "The MIT License. mit-license and Apache\nLICENSE", 2: "general public  license", 3: "general license public", 4: None, 5: "mit",
             6: f"Foo. {notice.title()} bar", 7: notice.replace("hereby", "now hereby"), 8: notice[:40], 9: "mit license " * 500, 10: "ümit license"}
    docs = spark.createDataFrame([*texts.items(), (None, "mit license"), (None, "x")], "doc_id long, text string")
    rows = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect() if r.doc_id}
    got = {k: [(s.first_word, s.label) for s in r.spans if s.exact] for k, r in rows.items()}
    assert got == {1: [(1, "mit"), (3, "mit"), (6, "apache")], 2: [(0, "gpl")], 3: [], 4: [], 5: [], 6: [], 7: [], 8: [],
                   9: [(2 * i, "mit") for i in range(500)], 10: []}
    assert rows[4].n_words == 0 and rows[1].n_words == 8
    assert [[s.label for s in rows[k].spans] for k in (6, 7, 8)] == [["mit"], ["mit"], []]
    assert license_scan.scan_licenses(docs).count() == 12
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def labels_of(spark, texts: list[str]) -> list[list[str]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [[s.label for s in r.spans] for r in sorted(license_scan.scan_licenses(docs).collect(), key=lambda r: r.doc_id)]


def test_repeated_words_are_no_license(spark):
    """Columns of numbers repeat a pair of a notice without being one."""
    assert labels_of(spark, ["4.0 " * n for n in (5, 40)] + ["2.0 " * n for n in (6, 40)] + ["free of charge to any " * 9]) == [[]] * 5


def test_notices_with_changed_words(spark):
    texts, expected = [], []
    for notice, label in license_scan.NOTICES.items():
        words = notice.split()
        may_differ = 0 if len(words) < 8 else 1 if len(words) == 8 else 2
        for n in range(4):
            for changed in itertools.combinations(range(len(words)), n):
                if n < 2 or rng.random() < 0.1:
                    texts.append("see " + " ".join("zzz" if i in changed else w for i, w in enumerate(words)) + " and so on")
                    named = not any(words[i] in license_scan.NAMES for i in changed)
                    expected.append([label] if n <= may_differ and named else [])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.label for s in r.spans if not s.exact] for r in license_scan.scan_licenses(docs).collect()}
    assert [t for i, t in enumerate(texts) if found[i] != expected[i]] == []
    bsd = "Redistribution and use in source and binary forms, with or without modifications, are permitted. "
    assert labels_of(spark, [bsd, bsd * 3, "licensed under CC BY-SA 4.0"]) == [["bsd"], ["bsd"] * 3, ["cc-by-sa"]]


@pytest.fixture(scope="module")
def sizes(spark):
    names = ["b", "a", None, "é", "Z", "empty"]
    rows = [(i, names[min(int(rng.expovariate(0.7)), 4)], int(rng.lognormvariate(5, 1))) for i in range(3000)]
    return spark.createDataFrame(rows + [(9000, "empty", 0), (None, "b", 70)], "doc_id long, source string, size long")


def test_source_targets_and_mix(spark, sizes):
    sources = mixing.balance_sources(sizes, [5, 2, 1], 1.5)
    mixed = mixing.apply_mix(sizes, sources).toPandas()
    mixed["source"] = mixed.source.fillna("~~")
    own = mixed.groupby("source").agg(size=("size", "sum"), target=("target", "first"))
    taken = (mixed["size"] * mixed.copies).groupby(mixed.source).sum()
    order = sorted(own.index, key=lambda s: (s == "~~", s))
    weight = dict(zip(order, itertools.cycle([5, 2, 1])))
    target, free = {}, set(order)
    while True:
        left = 1.5 * own["size"].sum() - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 2 * own["size"][s]}
        if not over:
            break
        target |= {s: 2.0 * own["size"][s] for s in over}
        free -= over
    target |= share
    assert mixed.copies.between(0, 2).all() and len(mixed) == sizes.count()
    for s in order:
        assert own.target[s] == pytest.approx(target[s])
        assert abs(taken[s] - target[s]) <= 5
    again = mixing.apply_mix(sizes.repartition(7), mixing.balance_sources(sizes.repartition(7), [5, 2, 1], 1.5)).toPandas()
    assert dict(zip(again.doc_id.fillna(-1), again.copies)) == dict(zip(mixed.doc_id.fillna(-1), mixed.copies))


def test_mix_of_nothing(spark, sizes):
    none = sizes.limit(0)
    assert mixing.apply_mix(none, mixing.balance_sources(none, [1], 1.5)).count() == 0


def test_clashing_columns(spark, sizes):
    """Columns that share a name with a result are replaced; those that share one with a step in between pass through."""
    sources = mixing.balance_sources(sizes, [5, 2, 1], 1.5)
    named = sizes.selectExpr("*", "'x' as target", "'y' as mean", "'z' as least", "'k' as source_key", "'a.b' as `turn.1`")
    mixed = mixing.apply_mix(named, sources)
    assert mixed.columns == ["doc_id", "source", "size", "mean", "least", "source_key", "turn.1", "source_size", "target", "copies"]
    plain = mixing.apply_mix(sizes, sources)
    assert mixed.select(plain.columns).exceptAll(plain).count() == 0 and mixed.filter("mean = 'y' and source_key = 'k'").count() == sizes.count()
    docs = spark.createDataFrame([(1, "a b c d", "f", "c"), (2, "a b c d", "f", "c")], "doc_id long, text string, fingerprint string, component_id string")
    assert [r.component_id for r in near_copies.near_copy_groups(docs).collect()] == [1, 1]
    prints = fingerprints.with_fingerprints(docs, {"text": "fingerprint"}).collect()
    assert len(prints[0]) == 3 and len(prints[0].fingerprint) == 32
