"""What was true when: sensor state at order time, addresses over time, visits.

The guest-checkout account places a tenth of all orders, and a handful of
warehouses sends all readings. So none of these reports brings the whole
history of a customer or a warehouse into one task: histories are worked on in
slices of time, and only one row per slice is followed over the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import measures as m
from shoplens.functions.runs import mark_runs

READING = ["event_id", "sensor_id", "sensor_type", "value", "is_alert"]


def orders_with_sensor_state(tx: DataFrame, sens: DataFrame) -> DataFrame:
    """Every order with the latest reading of its warehouse at order time.

    Orders and readings of a warehouse and hour are put in one order of time,
    in which each order sees the last reading before it. Orders that come
    before the hour's first reading get the last one of an earlier hour. Of
    readings at one time the greatest event id counts; an order without a
    warehouse, a time or any earlier reading keeps its row.
    """
    reading = F.struct(F.col("ts").alias("reading_ts"), *READING)
    rows = (tx.select("transaction_id", "warehouse_id", "ts", F.lit(True).alias("_order"))
            .unionByName(sens.filter("warehouse_id is not null and ts is not null")
                         .select("warehouse_id", "ts", F.lit(False).alias("_order"), reading.alias("_reading")), allowMissingColumns=True)
            .withColumn("_hour", F.date_trunc("hour", "ts")))
    so_far = (Window.partitionBy("warehouse_id", "_hour").orderBy("ts", "_order", "_reading.event_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy("warehouse_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.filter("warehouse_id is not null and ts is not null")
               .groupBy("warehouse_id", "_hour").agg(F.max("_reading").alias("_newest"))
               .select("warehouse_id", "_hour", F.last("_newest", ignorenulls=True).over(earlier).alias("_carried")))
    seen = rows.withColumn("_seen", F.last("_reading", ignorenulls=True).over(so_far)).filter("_order")
    return (seen.join(carried, ["warehouse_id", "_hour"], "left")
            .withColumn("_state", F.coalesce("_seen", "_carried"))
            .select("transaction_id", "warehouse_id", "ts", *[f"_state.{c}" for c in READING], "_state.reading_ts"))


ORDERS_WITH_SENSOR_STATE_SQL = """
WITH r AS (
  SELECT * FROM sensor_events WHERE warehouse_id IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY warehouse_id, ts ORDER BY event_id DESC) = 1)
SELECT p.transaction_id, p.warehouse_id, p.ts, r.event_id, r.sensor_id, r.sensor_type, r.value, r.is_alert, r.ts AS reading_ts
FROM purchases p ASOF LEFT JOIN r ON p.warehouse_id = r.warehouse_id AND p.ts >= r.ts
"""


def customer_region_history(tx: DataFrame) -> DataFrame:
    """Where each customer lived and from when to when, as their orders show it.

    A period lasts from the first order with an address to the first one with
    another. Coming back to an earlier address starts a new period.
    """
    order = ["ts", "transaction_id", "region", "city"]
    # Copies of an order share customer and day, so one shuffle serves the copies, the runs and what joins runs over days.
    # For the last of these, the filter names all that the join would else ask of one of its sides only.
    moves = (tx.select("customer_id", *order).dropna().withColumn("_day", F.to_date("ts")).filter("customer_id is not null and _day is not null")
             .repartition("customer_id", "_day").distinct())
    runs = mark_runs(moves, ["customer_id"], "_day", order, ["region", "city"],
                     lambda before, row: (before["region"] == row["region"]) & (before["city"] == row["city"]))
    # The first row of a run has the address of all its rows.
    return (runs.groupBy("customer_id", "run")
            .agg(F.max("next_run").alias("valid_to"), F.count_distinct("transaction_id").alias("orders"))
            .select("customer_id", "run.region", "run.city", F.col("run.ts").alias("valid_from"), "valid_to", "orders"))


CUSTOMER_REGION_HISTORY_SQL = """
WITH o AS (
  SELECT DISTINCT customer_id, ts, transaction_id, region, city FROM purchases
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND region IS NOT NULL AND city IS NOT NULL AND ts IS NOT NULL),
changes AS (
  SELECT *, CASE WHEN (region, city) IS DISTINCT FROM (lag(region) OVER w, lag(city) OVER w) THEN 1 ELSE 0 END AS moved
  FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY ts, transaction_id, region, city)),
runs AS (
  SELECT *, sum(moved) OVER (PARTITION BY customer_id ORDER BY ts, transaction_id, region, city) AS run FROM changes),
periods AS (
  SELECT customer_id, region, city, run, min(ts) AS valid_from, count(DISTINCT transaction_id) AS orders FROM runs GROUP BY ALL)
SELECT customer_id, region, city, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY run) AS valid_to, orders
FROM periods
"""


def purchase_sessions(tx: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each customer's visits: orders with no pause of more than ``pause_minutes`` between them.

    A row that is repeated in all columns counts once. Visits can run past
    midnight and have any length.
    """
    rows = tx.filter("customer_id is not null and ts is not null").withColumn("_day", F.to_date("ts"))
    orders = rows.repartition("customer_id", "_day").distinct().select("customer_id", "_day", "ts", "transaction_id", "product_id", "total_amount")
    visits = mark_runs(orders, ["customer_id"], "_day", ["ts"], ["ts"],
                       lambda before, row: row["ts"] <= before["ts"] + F.make_dt_interval(mins=F.lit(pause_minutes)), rows.select("customer_id", "_day", "ts"))
    visits = visits.withColumn("started_at", F.col("run.ts"))
    # Most visits are over on the day they began. Their rows are in one task already, where each product is counted at its first row.
    product = Window.partitionBy("customer_id", "_day", "started_at", "product_id").orderBy("product_id")
    within_day = (visits.filter("not spans").withColumn("_first", F.col("product_id").isNotNull() & (F.row_number().over(product) == 1))
                  .groupBy("customer_id", "_day", "started_at")
                  .agg(F.max("ts").alias("ended_at"), F.count_distinct("transaction_id").alias("orders"),
                       F.count_if("_first").alias("products"), m.money().alias("amount")).drop("_day"))
    longer = (visits.filter("spans").groupBy("customer_id", "started_at")
              .agg(F.max("ts").alias("ended_at"), F.count_distinct("transaction_id").alias("orders"),
                   F.count_distinct("product_id").alias("products"), m.money().alias("amount")))
    return within_day.unionByName(longer)


PURCHASE_SESSIONS_SQL = """
WITH o AS (SELECT DISTINCT * FROM purchases WHERE customer_id IS NOT NULL AND ts IS NOT NULL),
starts AS (
  SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY customer_id ORDER BY ts) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins FROM o),
visits AS (SELECT *, sum(begins) OVER (PARTITION BY customer_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM starts)
SELECT customer_id, min(ts) AS started_at, max(ts) AS ended_at, count(DISTINCT transaction_id) AS orders,
       count(DISTINCT product_id) AS products, CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS amount
FROM visits GROUP BY customer_id, visit
"""
