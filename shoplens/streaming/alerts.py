"""The live sensor alert feed: flagged readings, labelled, as they arrive.

Stateless: each micro-batch filters flagged readings and labels them with
the first alert rule they break. The file sink and the checkpoint together
commit each batch exactly once, so a restart emits nothing twice. Nothing
is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.sensors import REALTIME_ALERTS_SQL, realtime_alerts
from shoplens.session import configure, run_dir
from shoplens.streaming.sources import read_table_stream


def start_sensor_alerts(spark: SparkSession, folder: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the alert stream over the readings of ``folder``; returns the query."""
    configure(spark)
    alerts = realtime_alerts(read_table_stream(spark, folder, "sensor_events",
                                               max_files_per_trigger))
    writer = (alerts.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Alerts committed so far by the stream writing to ``out``."""
    return spark.read.parquet(out)


def stream_sensor_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the alert stream over everything available now and return its output."""
    base = run_dir(spark, "stream-alerts")
    query = start_sensor_alerts(spark, folder, f"{base}/alerts", f"{base}/checkpoint")
    query.awaitTermination()
    return read_alerts(spark, f"{base}/alerts")


#: The stream's final output equals the batch alert view over all readings.
STREAM_SENSOR_ALERTS_SQL = REALTIME_ALERTS_SQL
