"""Packing against the tokenizer's own ids; budgets and prefixes of the mix against plain sums."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import mixing, packing

DOCS = "doc_id long, text string, piece string, sequence_id string"


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_pieces_have_the_tokenizers_ids_and_fill_sequences(spark, folder):
    rng = random.Random(6)
    texts = [None, "", " ", "a  b", "a \n b\t c ", "tab\t \nline", "it's 12,5 % — don't", "日本 語 😀 é", " lead", "x" * 3000,
             "many words here " * 900]
    texts += [" ".join(rng.choices(["alpha", "Beta,", "gamma\n", "über", "x1"], k=rng.randint(1, 300))) for _ in range(60)] * 2
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    parts = packing.pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), 256, 2, with_ids=True)
    rows = packing.pack(parts, 256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids, got = tokenizer.encode(text or "", add_special_tokens=False).ids + [2], sorted(by_doc[i], key=lambda r: r.piece)
        assert [x for r in got for x in r.ids] == ids
        assert [r.start for r in got] == [sum(g.length for g in got[:n]) for n in range(len(got))]
        assert [r.piece for r in got] == list(range(-(-len(ids) // 256))) and all(r.length == 256 for r in got[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got)
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 256) + 1
    assert packing.pack(parts.limit(0), 256).count() == 0


def fewest(sizes: list[int], capacity: int) -> int:
    """Least number of bins, by trying every partition."""
    best = len(sizes)

    def place(i: int, bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(sizes):
            best = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] + sizes[i] <= capacity and bins[b] not in bins[:b]:
                bins[b] += sizes[i]
                place(i + 1, bins)
                bins[b] -= sizes[i]
        place(i + 1, [*bins, sizes[i]])

    place(0, [])
    return best


def test_plans_are_as_short_as_the_best_partition():
    rng = random.Random(7)
    for _ in range(150):
        capacity = rng.choice([10, 24, 50])
        sizes = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 9))), reverse=True)
        counts = np.bincount(sizes, minlength=capacity + 1)
        plan = packing.plan_bins(counts)
        held = [n for times, lengths in plan for n in lengths * times]
        assert sorted(held, reverse=True) == sizes and all(sum(lengths) <= capacity for _, lengths in plan)
        best = fewest(sizes, capacity)
        assert packing.least_bins(counts) <= best == sum(times for times, _ in plan)


def water_fill(total: float, rooms: list[float], weights: list[float]) -> list[float]:
    """Raise a common level until the total is given out."""
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(r, level * w) for r, w in zip(rooms, weights)) < total else (low, level)
    return [min(r, low * w) for r, w in zip(rooms, weights)]


def test_shortages_go_to_siblings_first(spark):
    leaves = [("a", "x", 100), ("a", "y", 5), ("a", None, 400), ("b", "x", 50), ("b", "y", 10), ("c", "x", 1000)]
    frame = spark.createDataFrame(leaves, "top string, leaf string, tokens long")
    weights = {"top": {"a": 3, "b": 2}, "leaf": {"x": 2}}
    got = {(r.top, r.leaf): r.budget for r in mixing.budgets(frame, ["top", "leaf"], weights, 900, 1).collect()}
    top = dict(zip("abc", water_fill(900, [505, 60, 1000], [3, 2, 1])))
    for name in top:
        mine = [(leaf, tokens) for t, leaf, tokens in leaves if t == name]
        for (leaf, _), want in zip(mine, water_fill(top[name], [t for _, t in mine], [2 if l == "x" else 1 for l, _ in mine])):
            assert got[name, leaf] == pytest.approx(want, abs=1e-3)
    assert sum(got.values()) == pytest.approx(900)


def test_mix_takes_whole_epochs_and_then_a_prefix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE", 7)
    rng = random.Random(8)
    rows = [(i, " ".join(["w"] * rng.randint(1, 30)), "big" if i % 3 else "small", "clash") for i in range(600)]
    rows += [(1000, None, "small", None), (1001, "", None, None), (1002, "w w", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, epoch string")
    mixed = mixing.mix(docs, {"source": F.col("source")}, {"source": {"small": 2, "big": 1}}, share=1.0, epochs=3)
    assert mixed.columns == docs.columns
    taken = defaultdict(int)
    for r in mixed.collect():
        taken[r.source] += len((r.text or "").split())
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    want = dict(zip(sizes, water_fill(sum(sizes.values()), [3 * n for n in sizes.values()],
                                      [{"small": 2}.get(s, 1) for s in sizes])))
    for source in sizes:
        assert want[source] - 30 <= taken[source] <= want[source] + 1e-6
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix(
        docs.repartition(5), {"source": F.col("source")}, {"source": {"small": 2, "big": 1}}, share=1.0, epochs=3).collect()))
    assert mixing.mix(docs.limit(0), {"source": F.col("source")}, {}).count() == 0
