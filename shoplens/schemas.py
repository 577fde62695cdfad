"""Declared schemas of the source tables, the staging feed and the load log.

Schemas are fixed: tables are read with them instead of inferring types, so
a changed source fails loudly rather than drifting silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, DATE = T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _struct(
    ("customer_id", S), ("name", S), ("email", S), ("age", I), ("gender", S),
    ("region", S), ("city", S), ("segment", S), ("loyalty_score", D), ("join_date", DATE))

PRODUCTS = _struct(
    ("product_id", S), ("name", S), ("category", S), ("sub_category", S), ("brand", S),
    ("base_price", D), ("cost_price", D), ("weight_kg", D), ("warehouse_id", S),
    ("stock_qty", I), ("rating", D))

PURCHASES = _struct(
    ("transaction_id", S), ("customer_id", S), ("product_id", S), ("category", S),
    ("region", S), ("city", S), ("quantity", I), ("unit_price", D), ("discount", D),
    ("total_amount", D), ("payment_method", S), ("device_type", S), ("status", S),
    ("warehouse_id", S), ("ts", TS), ("yr", I), ("mn", I), ("dy", I), ("hr", I))

SENSOR_EVENTS = _struct(
    ("event_id", S), ("sensor_id", S), ("sensor_type", S), ("warehouse_id", S),
    ("value", D), ("unit", S), ("is_alert", B), ("ts", TS),
    ("yr", I), ("mn", I), ("dy", I), ("hr", I))

LOAD_MARKS = _struct(("table_name", S), ("last_loaded_ts", TS))

#: Order columns of a landed feed file, as text, under the file's own header
#: names (``timestamp``, ``year`` … instead of ``ts``, ``yr`` …).
FEED_ORDER_FIELDS = [
    "transaction_id", "customer_id", "product_id", "category", "region", "city",
    "quantity", "unit_price", "discount", "total_amount", "payment_method",
    "device_type", "status", "warehouse_id", "timestamp", "year", "month", "day", "hour"]

PURCHASE_FEED = T.StructType(
    [T.StructField("source_file", S, True), T.StructField("line_no", L, True)]
    + [T.StructField(name, S, True) for name in FEED_ORDER_FIELDS])

#: Orders of several products, one row per product line.
ORDER_LINES = _struct(
    ("order_id", L), ("line_no", I), ("customer_id", S), ("product_id", S), ("quantity", I),
    ("unit_price", D), ("total_amount", D), ("status", S), ("ts", TS))

#: Source files of one load, one row per line.
SOURCE_LINES = _struct(("source_file", S), ("line_no", L), ("dataset", S), ("line", S))

#: Source table name -> schema.
SOURCE_SCHEMAS = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "purchases": PURCHASES,
    "sensor_events": SENSOR_EVENTS,
    "load_marks": LOAD_MARKS,
    "purchase_feed": PURCHASE_FEED,
    "order_lines": ORDER_LINES,
    "source_lines": SOURCE_LINES,
}

#: Loaded warehouse tables: name, source, partition columns (in order).
STAR_SCHEMA = {
    "dim_customers": ("customers", ["region"]),
    "dim_products": ("products", ["category"]),
    "fact_transactions": ("purchases", ["region", "category", "yr", "mn"]),
    "fact_sensor_events": ("sensor_events", ["warehouse_id", "yr", "mn"]),
}
