"""Completed-order revenue in 5-minute event-time windows, kept up to date.

The stream aggregates per epoch-aligned 5-minute window with an event-time
watermark of one hour: a window's state is kept until the newest order
time seen is more than an hour past the window's end, after which rows
for it are dropped and its state is freed, so state stays bounded however
long the stream runs.

Each micro-batch emits the windows it changed (update mode) to a change log,
from which the newest state of every window is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import measures as m
from shoplens.session import configure, run_dir
from shoplens.streaming import changelog as changes
from shoplens.streaming.sources import read_table_stream

WINDOW = "5 minutes"
KEY, COLUMNS = ["window_start"], "window_start timestamp, orders long, cents long"


def revenue_5min_stream(tx_stream: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Streaming aggregate: window start, orders and revenue in cents."""
    done = m.completed(tx_stream).filter(F.col("ts").isNotNull())
    return (done.withWatermark("ts", delay)
            .groupBy(F.window("ts", WINDOW).alias("w"))
            .agg(m.orders().alias("orders"), m.unit_sum("total_amount").alias("cents"))
            .select(F.col("w.start").alias("window_start"), "orders", "cents"))


def start_revenue_5min(spark: SparkSession, folder: str, changelog: str, checkpoint: str,
                       delay: str = "1 hour", max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Start the stream over the purchases of ``folder``; returns the query."""
    configure(spark)
    stream = revenue_5min_stream(
        read_table_stream(spark, folder, "purchases", max_files_per_trigger), delay)
    writer = (stream.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(changes.write_changes(changelog, KEY, COLUMNS)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_windows(spark: SparkSession, changelog: str) -> DataFrame:
    """The latest state of every window in the change log."""
    return (changes.newest(spark, changelog, KEY, COLUMNS)
            .select(F.date_format("window_start", "yyyy-MM-dd HH:mm").alias("window_5min"), "orders",
                    m.as_amount(F.col("cents")).alias("revenue"))
            .orderBy("window_5min"))


def stream_revenue_5min(spark: SparkSession, folder: str, delay: str = "1 hour") -> DataFrame:
    """Run the stream over everything available now and return its result."""
    base = run_dir(spark, "stream-revenue")
    query = start_revenue_5min(spark, folder, f"{base}/changelog", f"{base}/checkpoint", delay)
    query.awaitTermination()
    return current_windows(spark, f"{base}/changelog")


#: What the stream returns when nothing is late: every completed order with a
#: time, in its window (DuckDB, over the source tables).
STREAM_REVENUE_5MIN_SQL = f"""
SELECT strftime(to_timestamp(floor(epoch(ts) / 300) * 300) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS window_5min,
       count(transaction_id) AS orders,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue
FROM purchases WHERE status = 'Completed' AND ts IS NOT NULL
GROUP BY 1 ORDER BY 1
"""
