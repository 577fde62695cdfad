"""Streams match the batch reports, drop only late rows, and resume exactly once."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shoplens import schemas
from shoplens.streaming import alerts, revenue
from tests.conftest import assert_same, duck


def test_revenue_stream_equals_batch_when_nothing_is_late(spark, root):
    folder = os.path.join(root, "sf0.001")
    assert_same(revenue.stream_revenue_5min(spark, folder), duck(folder),
                revenue.STREAM_REVENUE_5MIN_SQL, ordered=True)


def _purchase(tid, ts, amount=10.0, status="Completed"):
    row = {f.name: None for f in schemas.PURCHASES.fields}
    row.update(transaction_id=tid, status=status, total_amount=amount, ts=ts)
    return tuple(row[f.name] for f in schemas.PURCHASES.fields)


def _land(spark, folder, name, rows, schema):
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_revenue_stream_drops_only_rows_later_than_the_watermark(spark, tmp_path):
    # Made-up orders in two landed files, read one file per micro-batch.
    folder = str(tmp_path / "src")
    t = dt.datetime
    _land(spark, folder, "purchases", [_purchase("A", t(2024, 1, 1, 12, 0, 0)),
                                       _purchase("B", t(2024, 1, 1, 12, 1, 0), 5.0)],
          schemas.PURCHASES)
    base = str(tmp_path / "run")
    q = revenue.start_revenue_5min(spark, folder, f"{base}/log", f"{base}/ck",
                                   max_files_per_trigger=1)
    q.awaitTermination()
    # Second file: one row 2 hours late (dropped), one 30 minutes late (kept),
    # one cancelled order and one without a time (never counted).
    _land(spark, folder, "purchases", [_purchase("C", t(2024, 1, 1, 10, 0, 0)),
                                       _purchase("D", t(2024, 1, 1, 11, 30, 0), 7.5),
                                       _purchase("E", t(2024, 1, 1, 12, 2, 0), status="Cancelled"),
                                       _purchase("F", None)],
          schemas.PURCHASES)
    q = revenue.start_revenue_5min(spark, folder, f"{base}/log", f"{base}/ck",
                                   max_files_per_trigger=1)
    q.awaitTermination()
    got = [tuple(r) for r in revenue.current_windows(spark, f"{base}/log").collect()]
    assert got == [("2024-01-01 11:30", 1, 7.5), ("2024-01-01 12:00", 2, 15.0)]
    # A restart with nothing new changes nothing.
    q = revenue.start_revenue_5min(spark, folder, f"{base}/log", f"{base}/ck")
    q.awaitTermination()
    assert [tuple(r) for r in revenue.current_windows(spark, f"{base}/log").collect()] == got


def test_alert_stream_restart_emits_nothing_twice(spark, tmp_path):
    # Made-up readings landed in two files.
    folder = str(tmp_path / "src")
    t = dt.datetime(2024, 1, 1, 8, 0, 0)

    def reading(eid, stype, value, flag):
        return (eid, "S1", stype, "WH-001", value, None, flag, t, 2024, 1, 1, 8)

    _land(spark, folder, "sensor_events",
          [reading("E1", "Temperature", 45.0, True), reading("E2", "Light", 10.0, True),
           reading("E3", "CO2", 100.0, False)], schemas.SENSOR_EVENTS)
    base = str(tmp_path / "run")
    alerts.start_sensor_alerts(spark, folder, f"{base}/out", f"{base}/ck").awaitTermination()
    _land(spark, folder, "sensor_events",
          [reading("E4", "Pressure", 940.0, True), reading("E5", "Humidity", None, None)],
          schemas.SENSOR_EVENTS)
    alerts.start_sensor_alerts(spark, folder, f"{base}/out", f"{base}/ck").awaitTermination()
    alerts.start_sensor_alerts(spark, folder, f"{base}/out", f"{base}/ck").awaitTermination()
    labels = sorted((r["sensor_type"], r["alert_type"])
                    for r in alerts.read_alerts(spark, f"{base}/out").collect())
    assert labels == [("Light", "NORMAL"), ("Pressure", "LOW_PRES"), ("Temperature", "HIGH_TEMP")]
