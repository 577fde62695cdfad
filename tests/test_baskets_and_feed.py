"""Baskets, recommendations, alert incidents, the feed upsert and the lasting views."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shoplens import schemas
from shoplens.operators import baskets, customers
from shoplens.plans import reports, views
from tests.conftest import assert_same, duck
from tests.test_growth import order

DAY = dt.datetime(2024, 11, 1)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("report, sql", [
    (reports.basket_summary, baskets.BASKET_SUMMARY_SQL), (reports.bought_together, baskets.BOUGHT_TOGETHER_SQL),
    ])
def test_reports_match_sql(spark, root, data, report, sql):
    folder = os.path.join(root, data)
    assert_same(report(spark, folder), duck(folder), sql, ordered=False)


def test_recommendations_are_new_ranked_and_better_than_best_sellers(spark, root):
    folder = os.path.join(root, "sf0.1")
    result = reports.recommend_products(spark, folder).toPandas()
    con = duck(folder)
    con.register("result", result)
    con.execute("""
CREATE TABLE bought AS SELECT DISTINCT customer_id, product_id, ts >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AS late FROM order_lines
WHERE status = 'Completed' AND customer_id IS NOT NULL AND product_id IS NOT NULL AND ts IS NOT NULL;
CREATE TABLE past AS SELECT customer_id, product_id FROM bought WHERE NOT late;
CREATE TABLE fresh AS SELECT customer_id, product_id FROM bought WHERE late AND customer_id IN (SELECT customer_id FROM past)
  AND product_id IN (SELECT product_id FROM past) EXCEPT SELECT * FROM past;
CREATE TABLE best AS SELECT customer_id, product_id
FROM (SELECT * FROM (SELECT DISTINCT customer_id FROM past), (SELECT product_id, count(*) AS buyers FROM past GROUP BY 1))
ANTI JOIN past USING (customer_id, product_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, product_id) <= 10""")
    ours, theirs = (con.execute(f"SELECT count(*) FROM fresh SEMI JOIN {t} USING (customer_id, product_id)").fetchone()[0]
                    for t in ("result", "best"))
    assert ours > 1.5 * theirs
    assert con.execute("SELECT count(*) FROM result SEMI JOIN past USING (customer_id, product_id)").fetchone()[0] == 0
    assert not result.duplicated(["customer_id", "product_id"]).any()
    products = con.execute("SELECT count(DISTINCT product_id) FROM past").fetchone()[0]
    had = dict(con.execute("SELECT customer_id, count(*) FROM past GROUP BY 1").fetchall())
    for customer, rows in result.sort_values("rank").groupby("customer_id"):
        assert list(rows["rank"]) == list(range(1, min(10, products - had.pop(customer)) + 1))
        assert rows["score"].is_monotonic_decreasing
    assert all(count == products for count in had.values())


def test_recommendations_shared_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BOUGHT_PER_TASK", 100)
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", 200)
    orders = [(f"C{n % 17}", {f"P{n * k % 23:02}" for k in (1, 3, 7)}) for n in range(1, 60)]
    rows = [(n, line, customer, product, 1, 1.0, 1.0, "Completed", DAY) for n, (customer, held) in enumerate(orders) for line, product in enumerate(held)]
    had, buyers, want = {}, {}, {}
    for customer, held in orders:
        had.setdefault(customer, set()).update(held)
    for product in set().union(*had.values()):
        buyers[product] = sum(product in held for held in had.values())
    for customer, own in had.items():
        scores = {p: sum((buyers[p] * buyers[q]) ** -0.2 * sum({p, q} <= held for _, held in orders) for q in own) for p in set(buyers) - own}
        want[customer] = sorted(scores.values(), reverse=True)[:3]
    found = baskets.recommend_products(spark.createDataFrame(rows, schemas.ORDER_LINES), n=3).orderBy("customer_id", "rank").collect()
    assert {customer: pytest.approx(scores) for customer, scores in want.items()} == {c: [r.score for r in found if r.customer_id == c] for c in want}
    assert not any(r.product_id in had[r.customer_id] for r in found)


def test_best_sellers_fill_up_recommendations(spark):
    rows = [(n, 1, f"C{n % 7}", f"P{n % 5}", 1, 1.0, 1.0, "Completed", DAY) for n in range(12)]
    lines = spark.createDataFrame(rows + [(99, 1, "C9", f"P{n}", 1, 1.0, 1.0, "Completed", DAY) for n in range(5)], schemas.ORDER_LINES)
    found = baskets.recommend_products(lines.filter("order_id < 99")).collect()
    had = {(r[2], r[3]) for r in rows}
    assert {(r.customer_id, r.product_id) for r in found} == {(f"C{c}", f"P{p}") for c in range(7) for p in range(5)} - had
    assert baskets.recommend_products(lines).filter("customer_id = 'C9'").isEmpty()
    assert baskets.recommend_products(lines.limit(0)).isEmpty()


def feed_line(spark, number, **values):
    names = dict(zip((f.name for f in schemas.PURCHASES.fields), schemas.FEED_ORDER_FIELDS))
    row = dict(zip(names.values(), map(str, order(spark, "X")))) | {"source_file": "f1", "line_no": number} | values
    return tuple(row[f.name] for f in schemas.PURCHASE_FEED.fields)
