"""Frequent sets of products, against all subsets of small orders."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shoplens import schemas
from shoplens.operators import baskets
from shoplens.plans import reports
from tests.conftest import duck


def all_sets(orders, least):
    counts = Counter(s for items in orders for n in range(3, len(items) + 1) for s in combinations(sorted(items), n))
    return {s: n for s, n in counts.items() if n >= least}


def test_equals_counting_all_subsets(spark):
    draw = random.Random(8)
    rows, orders = [], defaultdict(set)
    for order in range(200):
        for line in range(draw.randint(1, 8)):
            product, status = draw.choice(["a", "B", "b", "c", "d", "é", "f", None]), draw.choice(["Completed"] * 5 + ["Refunded"])
            rows += [(order, line, "C", product, 1, 1.0, 1.0, status, dt.datetime(2024, 1, 1))] * draw.choice([1, 1, 2])
            if product and status == "Completed":
                orders[order].add(product)
    found = baskets.frequent_baskets(spark.createDataFrame(rows, schemas.ORDER_LINES)).collect()
    assert {tuple(r.products): r.orders for r in found} == all_sets(orders.values(), 5) and len({tuple(r.products) for r in found}) == len(found)
    assert baskets.frequent_baskets(spark.createDataFrame([], schemas.ORDER_LINES)).count() == 0


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_listed_sets_are_held_by_that_many_orders(spark, root, data):
    folder = os.path.join(root, data)
    held = defaultdict(set)
    for order, product in duck(folder).execute("SELECT order_id, product_id FROM order_lines WHERE status = 'Completed' AND product_id IS NOT NULL").fetchall():
        held[product].add(order)
    found = {tuple(r.products): r.orders for r in reports.frequent_baskets(spark, folder).collect()}
    pairs = [(a, b, held[a] & held[b]) for a, b in combinations(sorted(p for p in held if len(held[p]) >= 5), 2)]
    triples = {(a, b, c): n for a, b, both in pairs if len(both) >= 5 for c in held if c > b and (n := len(both & held[c])) >= 5}
    assert {s: n for s, n in found.items() if len(s) == 3} == triples
    assert all(n == len(set.intersection(*map(held.get, s))) >= 5 for s, n in found.items())


def test_more_orders_are_shared_by_more_tasks(spark, monkeypatch):
    parts, grow = [], baskets.FPGrowth
    monkeypatch.setattr(baskets, "FPGrowth", lambda **params: parts.append(params["numPartitions"]) or grow(**params))
    monkeypatch.setattr(baskets, "ORDERS_PER_TREE", 4)
    for orders in (8, 80):
        rows = [(order, line, "C", f"P{line}", 1, 1.0, 1.0, "Completed", dt.datetime(2024, 1, 1)) for order in range(orders) for line in range(3)]
        found = baskets.frequent_baskets(spark.createDataFrame(rows, schemas.ORDER_LINES)).collect()
        assert [(r.products, r.orders) for r in found] == [(["P0", "P1", "P2"], orders)]
    assert parts[1] - parts[0] == 18
