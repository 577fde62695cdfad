"""SimHash groups, connected components and repeated passages against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from shoplens.llm import simhash, substrings
from shoplens.llm.components import connected_components

DOCS = "doc_id long, text string, fp string, component string, removed string"


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_groups(items: dict, linked) -> dict:
    """Smallest reachable key of each key."""
    root = {k: k for k in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if root[b] < root[a] and linked(items[a], items[b]):
                    root[a], changed = root[b], True
    return root


def test_components_match_brute_force(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)] + [(200, n) for n in range(201, 260)]
    edges += [(n, n + 1) for n in range(300, 340)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    real = {e for e in edges if None not in e and e[0] != e[1]}
    nodes = {n: n for e in real for n in e}
    assert found == brute_groups(nodes, lambda a, b: (a, b) in real or (b, a) in real)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_close_pair_shares_a_masked_value():
    masks = simhash.covering_masks(3)
    assert len(masks) == 15 and {m.bit_count() for m in masks} == {32}
    rng = random.Random(1)
    for _ in range(2000):
        flipped = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(flipped & m == 0 for m in masks)


@pytest.mark.parametrize("direct_limit", [1 << 15, 1])
def test_links_connect_like_all_pairs(spark, direct_limit):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values)[:12]:
        for _ in range(4):
            v ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            values.add(v)
    signed = {simhash._signed(v) for v in values}
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"), 3, direct_limit)
    found = {v: v for v in signed} | {r.node: r.component for r in connected_components(links).collect()}
    assert found == brute_groups({v: v for v in signed}, lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3)


def test_near_duplicates_of_odd_texts(spark):
    long = " ".join(f"w{i % 977}" for i in range(40_000))
    texts = [None, "", " \t", "One two", "ONE  two", "é É", "a b c d", "a b c d", long, long + " end", "x\x0by\x0cz", "x y z"]
    docs = spark.createDataFrame([(i + 1, t, "clash", "clash", None) for i, t in enumerate(texts)], DOCS)
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i + 1: brute_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in rows.items()} == prints
    assert {i: r.component_id for i, r in rows.items()} == brute_groups(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    kept = simhash.keep_one_of_each(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in rows.values()})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def words(seed, n: int) -> str:
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


def test_rolling_hash_sees_only_its_window():
    data = np.frombuffer(words("roll", 50).encode(), np.uint8)
    plain = [sum(int(substrings.GEAR[data[i - j]]) << j for j in range(min(i + 1, 16))) % 2 ** 32 for i in range(len(data))]
    assert substrings._rolling(data).tolist() == plain


def test_chunks_cover_the_text_and_resist_shifts():
    text = words("shift", 400)
    starts, counts = substrings.chunks(text.encode())
    assert starts[0] == 0 and starts[-1] == len(text) and counts.sum() == 400
    cut = lambda t: {t.encode()[a:b].strip() for s in [substrings.chunks(t.encode())[0].tolist()] for a, b in zip(s, s[1:])}
    assert len(cut(text) - cut("some new words " + text)) <= 2
    for odd in ("", " ", "word", "same " * 500, "é" * 30):
        starts, counts = substrings.chunks(odd.encode())
        assert starts[-1] == len(odd.encode()) and counts.sum() == len(odd.split())


def test_repeated_passages_go_once_and_clean_text_stays(spark):
    rows, passages = [], [words(f"p{i}", 60) for i in range(30)]
    for i, p in enumerate(passages):
        rows += [(10 * i + k, f"{words((i, k, 0), 40)}\n{p} {words((i, k, 1), 40)}") for k in range(3)]
    notice = "Licensed under the terms of the license. "
    rows += [(1000 + i, notice + words(("clean", i), 80)) for i in range(30)]
    rows += [(2000, None), (2001, ""), (2002, "hm " * 5000), (2003, passages[0] + "\n" + passages[0])]
    docs = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], DOCS)
    result = substrings.remove_repeats(docs)
    assert result.columns == [*docs.columns, "removed_words"]
    found = {r.doc_id: r for r in result.collect()}
    assert len(found) == len(rows)
    for doc, text in rows:
        if doc >= 1000 or doc % 10 == 0:
            assert doc == 2003 or found[doc].text == text and found[doc].removed_words == 0
        else:
            middle = " ".join(passages[doc // 10].split()[15:45])
            assert middle not in found[doc].text
            assert text.split("\n")[0] in found[doc].text and " ".join(text.split()[-40:]) in found[doc].text
    assert found[2003].removed_words > 80
    assert substrings.remove_repeats(docs.limit(0)).count() == 0
