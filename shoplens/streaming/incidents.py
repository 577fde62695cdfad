"""Alert incidents that open, grow and close while readings arrive.

For each sensor the stream keeps the readings that a late one could still come
between, and the incident that is open before them. Each batch compares the
incidents of the sensor before and after its readings and reports what changed:
a late reading can lengthen an incident, join two or split one. What no reading
can change any more is settled and leaves the state: all that is older than the
watermark, or than the sensor's own newest reading by the same delay. So also
the batch that reads a long history leaves a day of it. A timer settles the rest
for sensors that fall silent.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoplens.operators.sensors import ALERT_INCIDENTS_SQL
from shoplens.session import configure, run_dir
from shoplens.streaming import changelog
from shoplens.streaming.sources import read_table_stream

#: Seconds that a reading may be late: a little over a day, since one exactly a day late still counts.
DELAY = 86_401
#: An incident in the state and in reports; times are microseconds.
INCIDENT = ["first_event_id", "sensor_type", "warehouse_id", "started_at", "ended_at", "readings", "cleared_at"]
CHANGES = ("sensor_id string, first_event_id string, sensor_type string, warehouse_id string, started_at long, "
           "ended_at long, readings long, cleared_at long, withdrawn boolean")
KEY = ["first_event_id"]


def follow(running: list | None, readings: Iterable[list]) -> tuple[list[list], list | None]:
    """Incidents that ``readings`` close, and the one that is open after them.

    ``running`` is the incident that is open before them. Readings are
    ``[time, event_id, is_alert, sensor_type, warehouse_id]`` in order.
    """
    closed, running = [], running and list(running)
    for at, event, alert, kind, warehouse in readings:
        if alert and running:
            running[4], running[5] = at, running[5] + 1
        elif alert:
            running = [event, kind, warehouse, at, at, 1, None]
        elif running:
            closed.append([*running[:6], at])
            running = None
    return closed, running


def incidents(running: list | None, readings: Iterable[list]) -> dict[str, list]:
    closed, running = follow(running, readings)
    return {found[0]: found for found in [*closed, *([running] if running else [])]}


def update_sensor(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in the readings of a sensor and report the incidents that they change."""
    running, kept, settled = json.loads(state.get[0]) if state.exists else (None, [], None)
    readings = {reading[1]: reading for reading in kept}
    for batch in batches:
        for row in zip(*(batch[c] for c in ("at", "event_id", "is_alert", "sensor_type", "warehouse_id"))):
            if settled is None or row[0] > settled:
                readings[row[1]] = [int(row[0]), row[1], bool(row[2]), row[3], row[4]]
    ordered = sorted(readings.values(), key=lambda r: r[:2])

    before, after = incidents(running, kept), incidents(running, ordered)
    changed = [(*found, False) for event, found in after.items() if before.get(event) != found]
    changed += [(*found, True) for event, found in before.items() if event not in after]
    if changed:
        report = pd.DataFrame(changed, columns=[*INCIDENT, "withdrawn"]).astype({"cleared_at": "Int64"})
        report.insert(0, "sensor_id", key[0])
        yield report

    # The next batch's watermark is at least what this sensor's newest reading makes it.
    final = max([state.getCurrentWatermarkMs() * 1000, *(r[0] - DELAY * 1_000_000 for r in ordered[-1:])])
    old = sum(r[0] <= final for r in ordered)
    if old:
        running, settled = follow(running, ordered[:old])[1], final
    if old == len(ordered) and not running:
        if state.exists:
            state.remove()
        return
    state.update((json.dumps((running, ordered[old:], settled)),))
    if old < len(ordered):
        state.setTimeoutTimestamp(ordered[-1][0] // 1000 + 1)


def incident_changes(readings: DataFrame) -> DataFrame:
    """Incidents of a stream of readings whenever they change; ``withdrawn`` ones are no incidents any more."""
    usable = (readings.filter("sensor_id is not null and ts is not null").withWatermark("ts", f"{DELAY} seconds")
              .select("sensor_id", "ts", F.unix_micros("ts").alias("at"), "event_id",
                      F.coalesce("is_alert", F.lit(False)).alias("is_alert"), "sensor_type", "warehouse_id"))
    return usable.groupBy("sensor_id").applyInPandasWithState(
        update_sensor, CHANGES, "history string", "update", GroupStateTimeout.EventTimeTimeout)


def start_alert_incidents(spark: SparkSession, folder: str, log: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream over the readings of ``folder``; changes go to ``log``. Returns the query."""
    configure(spark)
    changes = incident_changes(read_table_stream(spark, folder, "sensor_events", max_files_per_trigger))
    writer = (changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(changelog.write_changes(log, KEY, CHANGES)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_incidents(spark: SparkSession, log: str) -> DataFrame:
    """Every incident as it was last reported."""
    found = changelog.newest(spark, log, KEY, CHANGES).filter("not withdrawn")
    times = ("started_at", "ended_at", "cleared_at")
    return found.select("sensor_id", *[F.timestamp_micros(c).alias(c) if c in times else F.col(c) for c in INCIDENT])


def live_alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream over everything available now and return the state of all incidents."""
    base = run_dir(spark, "stream-incidents")
    start_alert_incidents(spark, folder, f"{base}/log", f"{base}/checkpoint").awaitTermination()
    return current_incidents(spark, f"{base}/log")


#: What the stream ends with when nothing is too late.
LIVE_ALERT_INCIDENTS_SQL = ALERT_INCIDENTS_SQL
