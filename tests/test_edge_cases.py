"""Hand-built edge cases for the reports; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens import schemas
from shoplens.operators import customers, dashboard, enrich, quality, sales

P_FIELDS = [f.name for f in schemas.PURCHASES.fields]
S_FIELDS = [f.name for f in schemas.SENSOR_EVENTS.fields]
C_FIELDS = [f.name for f in schemas.CUSTOMERS.fields]


def purchases(spark, *rows):
    full = []
    for r in rows:
        row = dict.fromkeys(P_FIELDS)
        row.update(status="Completed", quantity=1)
        row.update(r)
        if row.get("ts") is not None and "yr" not in r:
            ts = row["ts"]
            row.update(yr=ts.year, mn=ts.month, dy=ts.day, hr=ts.hour)
        full.append(tuple(row[f] for f in P_FIELDS))
    return spark.createDataFrame(full, schemas.PURCHASES)


def readings(spark, *rows):
    full = []
    for i, r in enumerate(rows):
        row = dict.fromkeys(S_FIELDS)
        row.update(event_id=f"E{i}", warehouse_id="WH-001", is_alert=False)
        row.update(r)
        full.append(tuple(row[f] for f in S_FIELDS))
    return spark.createDataFrame(full, schemas.SENSOR_EVENTS)


def people(spark, *rows):
    full = []
    for r in rows:
        row = dict.fromkeys(C_FIELDS)
        row.update(name="n")
        row.update(r)
        full.append(tuple(row[f] for f in C_FIELDS))
    return spark.createDataFrame(full, schemas.CUSTOMERS)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


T = dt.datetime


def test_kpis_with_no_completed_rows(spark):
    tx = purchases(spark, {"transaction_id": "T1", "status": "Pending", "total_amount": 5.0})
    assert rows_of(sales.revenue_kpis(tx)) == [(0, 0, None, None, None, None)]


def test_kpis_count_distinct_ids_but_dashboard_counts_rows(spark):
    tx = purchases(spark, {"transaction_id": "T1", "customer_id": "C1", "total_amount": 10.0},
                   {"transaction_id": "T1", "customer_id": "C1", "total_amount": 10.0})
    sens = readings(spark, {"sensor_type": "Light", "value": 1.0})
    assert rows_of(sales.revenue_kpis(tx))[0][0] == 1
    assert rows_of(dashboard.dash_kpis(tx, sens))[0][1] == 2


def test_exact_cents_and_half_away_rounding(spark):
    # 0.1 + 0.2 style drift and a .005 average.
    tx = purchases(spark, *[{"transaction_id": f"T{i}", "total_amount": a}
                            for i, a in enumerate([0.1, 0.2, 1.0, 1.01])])
    kpis = rows_of(sales.revenue_kpis(tx))[0]
    assert kpis[2] == 2.31
    assert kpis[3] == 0.58  # 2.31 / 4 = 0.5775
    tx = purchases(spark, {"transaction_id": "A", "total_amount": 1.0},
                   {"transaction_id": "B", "total_amount": 1.01})
    assert rows_of(sales.revenue_kpis(tx))[0][3] == 1.01  # 1.005 rounds away from zero
    tx = purchases(spark, {"transaction_id": "A", "total_amount": -1.0},
                   {"transaction_id": "B", "total_amount": -1.01})
    assert rows_of(sales.revenue_kpis(tx))[0][3] == -1.01


def test_city_in_two_regions_is_two_pairs(spark):
    tx = purchases(spark, {"transaction_id": "A", "region": "Europe", "city": "Córdoba", "total_amount": 1.0},
                   {"transaction_id": "B", "region": "Latin America", "city": "Córdoba", "total_amount": 2.0})
    assert len(rows_of(sales.top_cities(tx))) == 2


def test_discount_bands(spark):
    discounts = [0.0, 0.10, 0.20, 0.30, 0.31, -0.05, None]
    tx = purchases(spark, *[{"transaction_id": f"T{i}", "discount": d, "total_amount": 1.0}
                            for i, d in enumerate(discounts)])
    got = {r["discount_bucket"]: r["orders"] for r in sales.discount_impact(tx).collect()}
    assert got == {"No Discount": 1, "1-10%": 1, "11-20%": 1, "21-30%": 1, "31%+": 3}
    only_none = purchases(spark, {"transaction_id": "T", "discount": 0.0, "total_amount": 3.0})
    buckets = rows_of(dashboard.dash_discount_buckets(only_none))
    assert buckets == [("No Discount", 1, 3.0), ("1-10%", 0, 0.0), ("11-20%", 0, 0.0),
                       ("21-30%", 0, 0.0), ("31%+", 0, 0.0)]


def test_five_minute_windows_start_at_midnight_before_as_of(spark):
    tx = purchases(spark, {"transaction_id": "A", "ts": T(2024, 3, 3, 23, 59, 59), "total_amount": 1.0},
                   {"transaction_id": "B", "ts": T(2024, 3, 4, 0, 0, 0), "total_amount": 1.0},
                   {"transaction_id": "C", "ts": T(2024, 3, 4, 0, 4, 59), "total_amount": 1.0},
                   {"transaction_id": "D", "ts": T(2024, 3, 4, 0, 5, 0), "total_amount": 1.0},
                   {"transaction_id": "E", "ts": T(2024, 3, 9, 0, 0, 0), "total_amount": 1.0})
    got = rows_of(sales.revenue_5min_windows(tx, "2024-03-05 13:00:00"))
    assert got == [("2024-03-04 00:00", 2, 2.0), ("2024-03-04 00:05", 1, 1.0),
                   ("2024-03-09 00:00", 1, 1.0)]


def test_running_total_crosses_year_end(spark):
    tx = purchases(spark, {"transaction_id": "A", "ts": T(2023, 12, 5), "total_amount": 10.0},
                   {"transaction_id": "B", "ts": T(2024, 1, 5), "total_amount": 5.0})
    assert rows_of(sales.cumulative_revenue(tx)) == [(2023, 12, 10.0, 10.0), (2024, 1, 5.0, 15.0)]


def test_quarter_growth_skips_gaps_and_zero_bases(spark):
    tx = purchases(spark, {"transaction_id": "A", "ts": T(2024, 2, 1), "total_amount": 100.0},
                   {"transaction_id": "B", "ts": T(2024, 8, 1), "total_amount": 0.0},
                   {"transaction_id": "C", "ts": T(2024, 11, 1), "total_amount": 50.0})
    got = [(r["quarter"], r["prev_quarter_revenue"], r["qoq_growth_pct"])
           for r in sales.quarterly_growth(tx).collect()]
    assert got == [(1, None, None), (3, 100.0, -100.0), (4, 0.0, None)]


def test_loyalty_is_weighted_by_orders(spark):
    cust = people(spark, {"customer_id": "C1", "segment": "Premium", "loyalty_score": 10.0},
                  {"customer_id": "C2", "segment": "Premium", "loyalty_score": 2.0})
    tx = purchases(spark, *[{"transaction_id": f"T{i}", "customer_id": "C1", "total_amount": 1.0}
                            for i in range(3)],
                   {"transaction_id": "T9", "customer_id": "C2", "total_amount": 1.0},
                   {"transaction_id": "T10", "customer_id": "C404", "total_amount": 1.0})
    row = customers.segment_performance(tx, cust).collect()[0]
    assert (row["customers"], row["orders"], row["avg_loyalty"]) == (2, 4, 8.0)


def test_customer_with_only_a_refund_keeps_its_row(spark):
    cust = people(spark, {"customer_id": "C1"})
    tx = purchases(spark, {"transaction_id": "A", "customer_id": "C1", "status": "Refunded",
                           "total_amount": 9.0, "ts": T(2024, 1, 1)})
    row = customers.customer_360(cust, tx).collect()[0]
    assert (row["total_orders"], row["lifetime_value"], row["last_purchase"]) == (0, None, None)


def test_quality_checks_each_fire(spark):
    cust = people(spark, {"customer_id": "C1"})
    tx = purchases(spark, {"transaction_id": None, "customer_id": "C1"},
                   {"transaction_id": "A", "customer_id": "C1", "total_amount": -1.0},
                   {"transaction_id": "B", "customer_id": "C1", "ts": T(2025, 2, 1)},
                   {"transaction_id": "C", "customer_id": "C404"},
                   {"transaction_id": "D", "customer_id": None})
    sens = readings(spark, {"sensor_type": "CO2", "value": -1.0}, {"sensor_type": "CO2", "value": None})
    got = [tuple(r) for r in quality.data_quality_report(tx, cust, sens).collect()]
    assert got == [("Null transaction_ids", 1), ("Negative amounts", 1), ("Future timestamps", 1),
                   ("Orphaned transactions", 2), ("Sensor out-of-range CO2", 1)]


def test_allocation_rounds_half_up(spark):
    cust = people(spark, {"customer_id": "C1", "segment": "A"}, {"customer_id": "C2", "segment": "B"})
    tx = purchases(spark, *[{"transaction_id": f"T{i}", "customer_id": "C1" if i < 3 else "C2",
                             "total_amount": 25.0,
                             "ts": T(2024, 5, 1)} for i in range(4)],
                   *[{"transaction_id": f"U{i}", "customer_id": None, "ts": T(2024, 5, 2)}
                     for i in range(6)])
    got = {r["segment"]: r["est_orders"] for r in dashboard.segment_trend_allocation(tx, cust).collect()}
    assert got == {"A": 8, "B": 3}  # 10 rows × 75% = 7.5 → 8; × 25% = 2.5 → 3


def test_price_applies_the_discount_once(spark):
    prod = spark.createDataFrame([("P1", 10.05)], "product_id string, base_price double")
    tx = purchases(spark, {"transaction_id": "A", "product_id": "P1", "discount": 0.5, "quantity": 3},
                   {"transaction_id": "B", "product_id": "P404", "discount": 0.1, "quantity": 1},
                   {"transaction_id": "C", "product_id": "P1", "discount": None, "quantity": 1})
    got = rows_of(enrich.price_transactions(tx, prod).orderBy("transaction_id"))
    assert got == [("A", "P1", 3, 0.5, 5.03, 15.09), ("B", "P404", 1, 0.1, None, None),
                   ("C", "P1", 1, None, None, None)]


@pytest.mark.parametrize("status", ["completed", "Completed ", " Completed", None])
def test_status_variants_are_not_completed(spark, status):
    tx = purchases(spark, {"transaction_id": "A", "status": status, "total_amount": 1.0})
    assert rows_of(sales.revenue_kpis(tx))[0][:2] == (0, 0)
