"""Orders placed close to a sensor alert in their warehouse, found as both arrive.

Orders and alerts are two streams, each with its own watermark; either may run
ahead. An order is kept until no alert can match it any more, and passes once at
its first match. A few warehouses have all orders, so the join also goes by time
slot: an alert is put into its slot and the two beside it, an order into its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import configure, run_dir
from shoplens.streaming.sources import read_table_stream

#: A little over an hour, since a row exactly an hour late still counts.
DELAY = "3601 seconds"


def orders_near_alerts(orders: DataFrame, readings: DataFrame, minutes: int = 10, delay: str = DELAY) -> DataFrame:
    """Rows of ``orders`` with an alert of their warehouse at most ``minutes`` before or after them."""
    slot = F.floor(F.unix_seconds("ts") / (60 * minutes))
    reach = F.expr(f"INTERVAL {int(minutes)} MINUTES")
    placed = (orders.select("transaction_id", "customer_id", "warehouse_id", "ts").filter("warehouse_id is not null and ts is not null")
              .withWatermark("ts", delay).withColumn("slot", slot))
    alerts = (readings.filter("is_alert and warehouse_id is not null and ts is not null")
              .select(F.col("warehouse_id").alias("alert_warehouse"), "ts", slot.alias("at"))
              .withColumnRenamed("ts", "alert_ts").withWatermark("alert_ts", delay)
              .select("alert_warehouse", "alert_ts", F.explode(F.array(F.col("at") - 1, F.col("at"), F.col("at") + 1)).alias("alert_slot")))
    near = ((F.col("warehouse_id") == F.col("alert_warehouse")) & (F.col("slot") == F.col("alert_slot"))
            & (F.col("alert_ts") >= F.col("ts") - reach) & (F.col("alert_ts") <= F.col("ts") + reach))
    return placed.join(alerts, near, "left_semi").drop("slot")


def start_orders_near_alerts(spark: SparkSession, folder: str, out: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the join over the tables of ``folder``; orders found go to ``out``, each once. Returns the query."""
    configure(spark)
    orders, readings = (read_table_stream(spark, folder, name, max_files_per_trigger) for name in ("purchases", "sensor_events"))
    writer = (orders_near_alerts(orders, readings).writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_orders_near_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the join over everything available now and return the orders found."""
    base = run_dir(spark, "stream-near-alerts")
    start_orders_near_alerts(spark, folder, f"{base}/orders", f"{base}/checkpoint").awaitTermination()
    return spark.read.schema("transaction_id string, customer_id string, warehouse_id string, ts timestamp").parquet(f"{base}/orders")


#: What the stream returns when nothing is late.
STREAM_ORDERS_NEAR_ALERTS_SQL = """
SELECT transaction_id, customer_id, warehouse_id, ts FROM purchases p
WHERE EXISTS (SELECT 1 FROM sensor_events s WHERE s.is_alert AND s.warehouse_id = p.warehouse_id
                AND s.ts BETWEEN p.ts - INTERVAL 10 MINUTE AND p.ts + INTERVAL 10 MINUTE)
"""
