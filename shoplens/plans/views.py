"""Lasting catalog views over the loaded tables, for BI tools.

A catalog view is stored as SQL text and looks its tables up whenever it is
read, so it follows every later load or update and outlasts the session
that made it, in a catalog that does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.clock import as_of_text
from shoplens.operators import sensors
from shoplens.plans import maintenance as mt
from shoplens.plans.warehouse import Warehouse

_CENTS = "sum(CAST(rint(total_amount * 100) AS BIGINT))"
_AMOUNTS = "CAST(count(total_amount) AS DECIMAL(20, 0))"

#: Sum and average of completed orders, exact to the cent and rounded half away from zero.
_REVENUE = f"CAST({_CENTS} AS DOUBLE) / 100"
_AVERAGE = (f"CAST(sign({_CENTS}) * ((2 * abs(CAST({_CENTS} AS DECIMAL(30, 0))) + {_AMOUNTS}) "
            f"DIV nullif(2 * {_AMOUNTS}, 0)) AS DOUBLE) / 100")


def view_statements(wh: Warehouse, as_of="2024-12-31 12:00:00") -> dict[str, str]:
    """The query of each view, in Spark SQL over the tables of ``wh``."""
    orders, readings, customers = (wh.name(t) for t in (mt.FACT, mt.SENSOR_FACT, "dim_customers"))
    return {
        "monthly_summary": f"""
SELECT yr, mn, region, category, count(transaction_id) AS orders, sum(quantity) AS units_sold,
       {_REVENUE} AS revenue, {_AVERAGE} AS avg_order_value, count(DISTINCT customer_id) AS unique_customers
FROM {orders} WHERE status = 'Completed' GROUP BY yr, mn, region, category""",
        "realtime_alerts": f"WITH sensor_events AS (SELECT * FROM {readings}) {sensors.REALTIME_ALERTS_SQL}",
        "customer_360": f"""
WITH bought AS (
  SELECT customer_id, count(transaction_id) AS total_orders, sum(quantity) AS total_items, {_REVENUE} AS lifetime_value,
         {_AVERAGE} AS avg_order_value, max(ts) AS last_purchase
  FROM {orders} WHERE status = 'Completed' AND customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, name, email, age, gender, region, city, segment, loyalty_score, join_date,
       coalesce(total_orders, 0) AS total_orders, total_items, lifetime_value, avg_order_value, last_purchase,
       datediff(DATE '{as_of_text(as_of)[:10]}', to_date(last_purchase)) AS days_since_last_purchase
FROM {customers} c LEFT JOIN bought b ON c.customer_id = b.customer_id""",
    }


def publish(wh: Warehouse, as_of="2024-12-31 12:00:00") -> list[str]:
    """Create or replace the views in the database of ``wh``; returns their names."""
    statements = view_statements(wh, as_of)
    for name, statement in statements.items():
        wh.spark.sql(f"CREATE OR REPLACE VIEW {wh.name(name)} AS {statement}")
    return list(statements)


def view_totals(wh: Warehouse) -> DataFrame:
    """Rows of each view, and the orders that it counts (null for the alerts)."""
    counted = {"monthly_summary": F.sum("orders"), "realtime_alerts": F.lit(None).cast("long"),
               "customer_360": F.sum("total_orders")}
    totals = None
    for name, orders in counted.items():
        one = (wh.table(name).agg(F.count(F.lit(1)).alias("rows"), orders.alias("orders"))
               .select(F.lit(name).alias("view_name"), "rows", "orders"))
        totals = one if totals is None else totals.unionByName(one)
    return totals
