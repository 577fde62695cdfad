"""What large or interrupted runs need: big sums, split partitions, audits, marks and views."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import customers, dashboard, quality, sales
from shoplens.plans import reports
from tests.conftest import assert_same, duck


def order(spark, key, **values):
    row = {"transaction_id": key, "customer_id": "C1", "product_id": "P1", "category": "Toys", "region": "Europe",
           "city": "Rome", "quantity": 1, "unit_price": 1.0, "discount": 0.0, "total_amount": 1.0, "payment_method": "Card",
           "device_type": "Mobile", "status": "Completed", "ts": dt.datetime(2024, 11, 1, 9), "yr": 2024, "mn": 11,
           "dy": 1, "hr": 9, "warehouse_id": "WH-001"} | values
    return tuple(row[f.name] for f in schemas.PURCHASES.fields)


@pytest.fixture(scope="module")
def buyers(spark):
    rows = [("C1", "Premium"), ("C2", "New"), ("C3", None)]
    return spark.createDataFrame(rows, "customer_id string, segment string")


def test_shares_and_growth_of_very_large_revenue(spark, buyers):
    rows = [order(spark, "A", total_amount=1e13), order(spark, "B", total_amount=3e13, yr=2025, mn=1, category="Books", customer_id="C2")]
    tx = spark.createDataFrame(rows, schemas.PURCHASES)
    shares = {(r.dimension, r.member): r.share_pct for r in dashboard.revenue_share(tx, buyers).collect()}
    assert shares["category", "Toys"] == 25.0 and shares["segment", "New"] == 75.0
    assert [r.qoq_growth_pct for r in sales.quarterly_growth(tx).collect()] == [None, 200.0]
    many = spark.range(2_000_000).join(F.broadcast(tx.filter("transaction_id = 'A'").withColumn("total_amount", F.lit(30000.0))))
    assert [r.est_orders for r in dashboard.segment_trend_allocation(many, buyers).collect()] == [2_000_000]


def test_audit_finds_lost_and_repeated_rows(spark):
    lines = [(1, "customers", "customer_id,name"), (2, "customers", "C1,Ann"), (3, "customers", '"C,""2",Bo'), (4, "customers", ""),
             (5, "customers", "C3,Cy"), (1, "products", "product_id"), (2, "products", ",x"), (3, "products", "P1,y")]
    tables = {"customers": [("C1",), ("C1",), ('C,"2',)], "products": [(None,), ("P1",)], "transactions": [], "sensor_events": []}
    result = quality.row_count_audit(spark.createDataFrame(lines, "line_no long, dataset string, line string"),
                                     {name: spark.createDataFrame(rows, "id string") for name, rows in tables.items()})
    assert {tuple(r) for r in result.collect()} == {
        ("dim_customers", 3, 3, 1, 1, True), ("dim_products", 2, 2, 0, 0, False),
        ("fact_transactions", 0, 0, 0, 0, False), ("fact_sensor_events", 0, 0, 0, 0, False)}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_new_reports_match_sql(spark, root, data):
    folder = os.path.join(root, data)
    assert_same(reports.segment_monthly_orders(spark, folder), duck(folder), dashboard.SEGMENT_MONTHLY_ORDERS_SQL, ordered=False)
    assert_same(reports.customer_retention(spark, folder), duck(folder), customers.CUSTOMER_RETENTION_SQL, ordered=False)
