"""The weighted draw towards a target corpus, against plain Python over all rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from shoplens.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def plain_sample(docs, target, percent):
    """Ids with their features, weight, score and rank, by sorting all of them."""
    rows = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for _, _, f in rows for b in f), Counter(b for x in target for b in features(x)[1])
    all_s, all_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    scored = []
    for i, words, found in rows:
        gains = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((i, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    able = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    ranks = Counter()
    drawn = {}
    for rank, r in enumerate(able[:percent * len(able) // 100], 1):
        drawn.setdefault(r[0], []).append(rank)
    out = []
    for r in scored:
        mine = drawn.get(r[0], []) if r[1] >= 20 else []
        out.append((r[0], *r[2:], mine.pop(0) if mine else None))
    return out


def order(rows):
    return sorted(rows, key=repr)


def test_equals_sorting_all_documents(spark, monkeypatch):
    monkeypatch.setattr(importance, "FEW_KEYS", 5)
    draw = random.Random(1)
    vocabulary = ["Haus", "été", "x1", "o'clock", "naïve", "THE", "the", "end.", "日本", "a-b", "7"]
    docs = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(0, 60)))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "-- !"), (1003, "word " * 50_000), (None, "same words " * 20)]
    docs += [(2000, "one text for many rows " * 6)] * 40
    target = ["the end the end x1 " * 3, None, "日本 été"]
    found = importance.resample(spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, rank string").repartition(7),
                                spark.createDataFrame([(t,) for t in target], "text string"), percent=25)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert order(tuple(r) for r in found.collect()) == order(plain_sample(docs, target, 25))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words " * 20), (2, "a")], "doc_id long, text string")
    none = docs.limit(0)
    assert importance.resample(none, docs, percent=25).count() == 0
    assert {(r.doc_id, r.rank) for r in importance.resample(docs, none, percent=100).collect()} == {(1, 1), (2, None)}


@pytest.mark.parametrize("nth", [1, 2, 777, 1500, 2999, 3000])
def test_selection_finds_the_exact_key(spark, monkeypatch, nth):
    monkeypatch.setattr(importance, "FEW_KEYS", 50)
    draw = random.Random(nth)
    keys = [(draw.choice([-5, 0, 0, 0, 9, draw.randint(-100, 100)]), draw.randint(0, 20), row) for row in range(3000)]
    frame = spark.createDataFrame(keys, "a long, b long, c long").repartition(6, "a")
    assert importance.nth_key(frame, nth) == sorted(keys)[nth - 1]


def test_each_round_discards_a_quarter():
    keys = np.array([(x, x, x) for x in range(1000)])
    parts = []
    for own in np.array_split(keys, 9):
        parts += [tuple(x) for x in pd.concat(importance._medians((-1, -1, -1))(iter([pd.DataFrame(own)]))).itertuples(index=False)]
    middles = sorted((m[0], n) for _, n, m in parts)
    pivot = middles[int(np.searchsorted(np.cumsum([n for _, n in middles]), 500))][0]
    assert 250 <= pivot <= 750
