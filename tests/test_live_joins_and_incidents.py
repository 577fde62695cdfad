"""Streams with state of their own: incidents that late readings correct, orders near alerts, the change log."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pandas as pd
import pytest

from shoplens import schemas
from shoplens.streaming import changelog, incidents, near_alerts, revenue
from tests.conftest import assert_same, duck
from tests.test_streaming import _land, _purchase

T = dt.datetime(2024, 5, 1)


def reading(event, sensor, minute, alert, warehouse="W"):
    at = minute if minute is None else T + dt.timedelta(minutes=minute)
    return (event, sensor, "CO2", warehouse, 1.0, "ppm", alert, at, 2024, 5, 1, 0)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_incidents_equal_the_report_when_nothing_is_late(spark, root, data):
    folder = os.path.join(root, data)
    assert_same(incidents.live_alert_incidents(spark, folder), duck(folder), incidents.LIVE_ALERT_INCIDENTS_SQL, ordered=False)


def test_readings_over_a_day_late_may_be_dropped(spark, tmp_path):
    folder, log = str(tmp_path / "src"), str(tmp_path / "log")
    for rows in ([reading("A", "S1", 0, True), reading("B", "S1", 10, False)], [reading("C", "S1", 3000, True)],
                 [reading("D", "S1", 4000, False)], [reading("E", "S1", 5, False), reading("F", "S1", 5000, True)]):
        _land(spark, folder, "sensor_events", rows, schemas.SENSOR_EVENTS)
        incidents.start_alert_incidents(spark, folder, log, str(tmp_path / "ck")).awaitTermination()
    got = {r.first_event_id: (r.readings, r.cleared_at) for r in incidents.current_incidents(spark, log).collect()}
    assert got == {"A": (1, T + dt.timedelta(minutes=10)), "C": (1, T + dt.timedelta(minutes=4000)), "F": (1, None)}


class _State:
    """Stands in for the state of one sensor before any watermark is known."""

    exists = False

    def getCurrentWatermarkMs(self):
        return 0

    def setTimeoutTimestamp(self, at):
        self.timeout = at

    def update(self, kept):
        self.exists, self.get = True, kept


def test_a_long_history_in_one_batch_leaves_a_day_in_the_state():
    # Made-up readings of a month, one a minute, with an alert that began ten days ago and goes on.
    minutes = range(30 * 24 * 60)
    batch = pd.DataFrame({"at": [m * 60_000_000 for m in minutes], "event_id": [f"E{m:06}" for m in minutes],
                          "is_alert": [m >= 20 * 24 * 60 for m in minutes], "sensor_type": "CO2", "warehouse_id": "W"})
    state = _State()
    first = pd.concat(incidents.update_sensor(("S",), iter([batch[::-1]]), state))
    running, kept, _ = json.loads(state.get[0])
    assert len(kept) == 24 * 60 + 1 and running[0] == "E028800"
    late = batch[-3:].assign(at=batch["at"].iloc[-1] + 60_000_000, event_id=["F1", "F2", "F3"], is_alert=[True, True, False])
    second = pd.concat(incidents.update_sensor(("S",), iter([late, batch[:5], batch[-5:]]), state))
    assert first["readings"].tolist() == [10 * 24 * 60] and second["readings"].tolist() == [10 * 24 * 60 + 2]
    assert second["cleared_at"].tolist() == [late["at"].iloc[0]]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_orders_near_alerts_equal_the_report(spark, root, data):
    folder = os.path.join(root, data)
    assert_same(near_alerts.stream_orders_near_alerts(spark, folder), duck(folder), near_alerts.STREAM_ORDERS_NEAR_ALERTS_SQL, ordered=False)


def test_either_stream_may_run_ahead_and_restarts_repeat_nothing(spark, tmp_path):
    folder, out = str(tmp_path / "src"), str(tmp_path / "out")

    def order(key, minute, warehouse="W"):
        at = [f.name for f in schemas.PURCHASES.fields].index("warehouse_id")
        row = _purchase(key, T + dt.timedelta(minutes=minute))
        return (*row[:at], warehouse, *row[at + 1:])

    batches = [([order("A", 0), order("B", 11), order("B", 11)], [reading("R1", "S", 500, True)]),
               ([order("C", 30)], [reading("R2", "S", 10, True), reading("R3", "S", 1, True), reading("R4", "S", 30, False)]),
               ([order("D", 510), order("E", 511), order("F", 490, "V")], [reading("R5", "S", None, True)])]
    for orders, readings in batches:
        _land(spark, folder, "purchases", orders, schemas.PURCHASES)
        _land(spark, folder, "sensor_events", readings, schemas.SENSOR_EVENTS)
        for _ in range(2):
            near_alerts.start_orders_near_alerts(spark, folder, out, str(tmp_path / "ck")).awaitTermination()
    assert sorted(r.transaction_id for r in spark.read.parquet(out).collect()) == ["A", "B", "B", "D"]


def test_reading_the_change_log_does_not_grow_with_its_batches(spark, tmp_path):
    log, columns = str(tmp_path / "log"), "k long, v long"
    write = changelog.write_changes(log, ["k"], columns, merge_every=4)
    for batch in range(11):
        write(spark.createDataFrame([(0, batch), (batch, 100 + batch)] if batch else [(0, 0)], columns), batch)
        assert len(changelog.log_folders(spark, log)) <= 4
    write(spark.createDataFrame([(0, 10), (10, 110)], columns), 10)  # replayed after a failure
    got = dict(map(tuple, changelog.newest(spark, log, ["k"], columns).collect()))
    assert got == {0: 10} | {n: 100 + n for n in range(1, 11)}
    assert revenue.current_windows(spark, str(tmp_path / "none")).count() == 0
