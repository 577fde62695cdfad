"""Weighted fingerprints against the exact similarity; shards against their law."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from shoplens.llm import sharding, weighted_fingerprint as wf

DOCS = "doc_id long, text string, range string, closing string"


def jaccard(a: str, b: str) -> float:
    x, y = Counter(a.split()), Counter(b.split())
    return (x & y).total() / (x | y).total()


def test_likeness_estimates_the_weighted_jaccard(spark):
    rng = random.Random(3)
    pairs = []
    for i in range(60):
        a = rng.choices([f"w{n}" for n in range(40)], [1 / (n + 1) for n in range(40)], k=120)
        b = a[:rng.randint(0, 120)] + rng.choices([f"w{n}" for n in range(60)], k=rng.randint(1, 60))
        pairs.append((i, " ".join(a), " ".join(b)))
    prints = wf.fingerprints(spark.createDataFrame(pairs, "i int, a string, b string"), ["i"], ["a", "b"], 64)
    found = {r.i: r.near for r in prints.select("i", wf.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    errors = [found[i] - jaccard(a, b) for i, a, b in pairs]
    assert abs(sum(errors) / len(errors)) < 0.03 and max(map(abs, errors)) < 0.3


def edited(texts: list) -> list[str]:
    texts = [t or "" for t in texts]
    return [t[:len(t) - len(t) // 4] + texts[(i + 1) % len(texts)][:len(t) // 4] for i, t in enumerate(texts)]


def test_edits_and_neighbours_for_any_number_of_ranges(spark):
    texts = [f"Text {i} " + "wörd 😀 " * (i % 7) + str(i) * 9 for i in range(50)]
    texts[3], texts[4], texts[9], texts[10], texts[49] = None, "", texts[8], texts[8], "same " * 30_000
    docs = spark.createDataFrame([(i * i - 5, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    for ranges in (1, 7, 90):
        rows = sorted(wf.compare_with_edits(docs, ranges=ranges).collect())
        assert [r.doc_id for r in rows] == [i * i - 5 for i in range(50)]
        assert [r.n_chars for r in rows] == [len(t or "") for t in texts]
        assert [r.edited_sha256 for r in rows] == [hashlib.sha256(t.encode()).hexdigest() for t in edited(texts)]
        assert rows[8].fingerprint == rows[9].fingerprint and rows[8].near_next == rows[9].near_next == 1.0
        assert rows[3].fingerprint == rows[4].fingerprint != rows[5].fingerprint
        assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    assert len(wf.compare_with_edits(docs.limit(1)).collect()) == 1
    assert len(wf.compare_with_edits(docs.union(docs)).collect()) == 100
    assert wf.compare_with_edits(docs.limit(0)).count() == 0


def test_no_python_in_the_fingerprint_plan(spark):
    docs = spark.createDataFrame([(1, "a b", "", "")], DOCS)
    plan = wf.compare_with_edits(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan


def shards_of(df):
    shards = {}
    for r in df.collect():
        shards.setdefault(r.shard, []).append(r)
    for rows in shards.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    return shards


def test_shards_are_even_with_hot_keys_and_large_rows(spark):
    rng = random.Random(4)
    rows = [(i, rng.randint(1, 400), 77 if i % 3 == 0 else rng.getrandbits(40), "s") for i in range(3000)]
    rows[5] = (5, 20_000, 12, "s")
    docs = spark.createDataFrame(rows, "doc_id long, size long, key long, shard string")
    shards = shards_of(sharding.shard(docs, 16, F.col("size"), F.col("key"), F.col("doc_id"), ranges=40))
    assert sorted(r.doc_id for s in shards.values() for r in s) == list(range(3000))
    sizes = [sum(r.size for r in s) for s in shards.values()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 20_400
    regular = {k for _, _, k, _ in rows if k != 77}
    assert sum(len({s for s, rs in shards.items() for r in rs if r.key == k}) > 1 for k in regular) == 0


def test_shards_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, None)] * 20 + [(1, 5, 5)] * 20, "doc_id long, size long, key long")
    shards = shards_of(sharding.shard(docs, 4, F.col("size"), F.col("key"), F.col("doc_id")))
    assert sum(map(len, shards.values())) == 40
    assert sharding.shard(docs.limit(0), 4, F.col("size"), F.col("key"), F.col("doc_id")).count() == 0
