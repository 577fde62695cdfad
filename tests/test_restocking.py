"""Forecasts against what was really sold, and against simply repeating the last month."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shoplens import schemas
from shoplens.operators import restocking
from shoplens.plans import reports
from tests.conftest import duck
from tests.test_growth import order


def stock(spark, *rows):
    blank = dict.fromkeys(f.name for f in schemas.PRODUCTS.fields)
    return spark.createDataFrame([tuple((blank | {"product_id": p, "stock_qty": q}).values()) for p, q in rows], schemas.PRODUCTS)


@pytest.mark.parametrize("month, before", [("2024-12-01", "2024-11-01"), ("2024-11-01", "2024-10-01"), ("2024-07-01", "2024-06-01"), ("2024-02-01", "2024-01-01")])
def test_forecast_beats_last_month(spark, root, month, before):
    folder = os.path.join(root, "sf0.1")
    units = """SELECT product_id, sum(quantity) FROM purchases WHERE status = 'Completed' AND date_trunc('month', ts) = TIMESTAMPTZ '{} 00:00:00+00' GROUP BY 1"""
    sold, last = (dict(duck(folder).execute(units.format(m)).fetchall()) for m in (month, before))
    found = reports.plan_restocking(spark, folder, month).collect()
    assert len(found) == duck(folder).execute("SELECT count(*) FROM products").fetchone()[0]
    error = sum(abs(r.expected_units - (sold.get(r.product_id) or 0)) for r in found)
    naive = sum(abs((last.get(r.product_id) or 0) - (sold.get(r.product_id) or 0)) for r in found)
    assert error < 0.85 * naive


def test_season_growth_and_shares(spark):
    """Steady shares of 3 to 1, sales twice those of last year, and a December of 80 then."""
    rows = []
    for age, total in [(1, 80), (2, 80), (3, 80), (12, 80), (13, 40), (14, 40), (15, 40)]:
        year, month = divmod(2024 * 12 + 11 - age, 12)
        when = dt.datetime(year, month + 1, 1)
        rows += [order(spark, "A", product_id="P1", quantity=total * 3 // 4, ts=when), order(spark, "B", product_id="P2", quantity=total // 4, ts=when)]
    late = dt.datetime(2024, 12, 1)
    rows += [order(spark, "L", quantity=999, ts=late), order(spark, "M", quantity=None), order(spark, "N", ts=None), order(spark, "O", product_id=None),
             order(spark, "P", product_id="gone", quantity=999), order(spark, "Q", status="completed", quantity=999)]
    found = restocking.plan_restocking(spark.createDataFrame(rows, schemas.PURCHASES), stock(spark, ("P1", 100), ("P2", 50), ("P3", 0), ("P4", None)))
    got = {r.product_id: (round(r.expected_units, 6), r.shortfall and round(r.shortfall, 6)) for r in found.collect()}
    assert got == {"P1": (120.0, 20.0), "P2": (40.0, 0.0), "P3": (0.0, 0.0), "P4": (0.0, None)}


def test_short_histories(spark):
    products, day = stock(spark, ("P1", 1)), dt.datetime(2024, 11, 30, 23, 59, 59)
    few = spark.createDataFrame([order(spark, "A", quantity=6, ts=day)], schemas.PURCHASES)
    assert [r.expected_units for r in restocking.plan_restocking(few, products).collect()] == [2.0]
    assert [(r.expected_units, r.shortfall) for r in restocking.plan_restocking(few.limit(0), products).collect()] == [(0.0, 0.0)]
    assert restocking.plan_restocking(few, products.limit(0)).isEmpty()
