"""Approximate monthly reach stays within its error bound of the exact counts."""

from __future__ import annotations

import os

import pytest

from shoplens.operators import customers
from shoplens.plans import reports
from shoplens.sources.tables import SourceTables
from tests.conftest import duck


def _close(estimate, exact):
    if exact < 40:
        return abs(estimate - exact) <= 2
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_estimates_within_bound(spark, root, dataset):
    folder = os.path.join(root, dataset)
    got = {(r["yr"], r["mn"]): (r["unique_customers"], r["year_unique_customers"])
           for r in reports.approx_monthly_unique_customers(spark, folder).collect()}
    want = {(r[0], r[1]): (r[2], r[3])
            for r in duck(folder).execute(customers.EXACT_MONTHLY_UNIQUE_CUSTOMERS_SQL).fetchall()}
    assert got.keys() == want.keys()
    for key, (month, year) in want.items():
        assert _close(got[key][0], month), (key, got[key], want[key])
        assert _close(got[key][1], year), (key, got[key], want[key])


def test_year_merges_months_instead_of_adding(spark):
    # Made-up orders: the same two buyers in two months of one year.
    rows = [("T1", "C1", "Completed", 2024, 1), ("T2", "C2", "Completed", 2024, 1),
            ("T3", "C1", "Completed", 2024, 2), ("T4", "C2", "Completed", 2024, 2),
            ("T5", "C3", "Pending", 2024, 2), ("T6", None, "Completed", 2024, 2)]
    tx = spark.createDataFrame(rows, "transaction_id string, customer_id string, status string, "
                                     "yr int, mn int")
    out = {(r["yr"], r["mn"]): (r["unique_customers"], r["year_unique_customers"])
           for r in customers.approx_monthly_unique_customers(tx).collect()}
    assert out == {(2024, 1): (2, 2), (2024, 2): (2, 2)}


def test_any_set_of_months_rolls_up_from_stored_sketches(spark, root):
    folder = os.path.join(root, "sf0.01")
    sketches = customers.monthly_customer_sketches(SourceTables(spark, folder).purchases)
    months = [(2023, 11), (2023, 12), (2024, 1), (2024, 6)]
    row = customers.reach_over_months(sketches, months).collect()[0]
    in_list = " OR ".join(f"(yr = {y} AND mn = {m})" for y, m in months)
    exact = duck(folder).execute(
        f"SELECT count(DISTINCT customer_id) FROM purchases "
        f"WHERE status = 'Completed' AND ({in_list})").fetchall()[0][0]
    assert row["months"] == 4
    assert _close(row["unique_customers"], exact), (row, exact)
