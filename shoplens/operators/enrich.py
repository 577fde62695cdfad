"""Row-level transforms that derive order columns from the dimensions.

These keep one output row per purchases row, so they cannot aggregate
before joining. The joins to the dimensions are left joins on the key;
adaptive execution broadcasts a dimension whose measured size is small and
otherwise runs a sort-merge join whose skewed partitions (the hot customer
and products) it splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import duck_sql as q
from shoplens.functions import measures as m


def price_transactions(tx: DataFrame, prod: DataFrame) -> DataFrame:
    """Price each order from its product's list price and its discount.

    ``unit_price = round(base_price * (1 - discount), 2)`` and then
    ``total_amount = round(unit_price * quantity, 2)``, both exact and
    rounded half away from zero. The discount is applied once; a missing
    product or a null input gives null in the columns that need it.
    """
    priced = tx.select("transaction_id", "product_id", "quantity", "discount").join(
        prod.select("product_id", "base_price"), "product_id", "left")
    base_cents = m.units("base_price")
    discount_pts = m.units("discount")
    unit_cents = m.div_half_away(base_cents * (F.lit(100) - discount_pts), F.lit(100).cast("long"))
    return priced.select(
        "transaction_id", "product_id", "quantity", "discount",
        m.as_amount(unit_cents).alias("unit_price"),
        m.as_amount(unit_cents * F.col("quantity")).alias("total_amount"))


_UNIT_CENTS_SQL = q.quotient(
    f"{q.units('d.base_price')} * (100 - {q.units('p.discount')})", "100", 0)

PRICE_TRANSACTIONS_SQL = f"""
SELECT p.transaction_id, p.product_id, p.quantity, p.discount,
       {_UNIT_CENTS_SQL} / 100 AS unit_price,
       {_UNIT_CENTS_SQL} * p.quantity / 100 AS total_amount
FROM purchases p LEFT JOIN products d ON p.product_id = d.product_id
"""


def calendar_columns(tx: DataFrame) -> DataFrame:
    """Year, month, day of month and hour of each order's UTC timestamp."""
    ts = F.col("ts")
    return tx.select("transaction_id", "ts",
                     F.year(ts).alias("yr"), F.month(ts).alias("mn"),
                     F.dayofmonth(ts).alias("dy"), F.hour(ts).alias("hr"))


CALENDAR_COLUMNS_SQL = """
SELECT transaction_id, ts,
       CAST(year(ts) AS INTEGER) AS yr, CAST(month(ts) AS INTEGER) AS mn,
       CAST(day(ts) AS INTEGER) AS dy, CAST(hour(ts) AS INTEGER) AS hr
FROM purchases
"""


def enrich_transactions(tx: DataFrame, cust: DataFrame, prod: DataFrame) -> DataFrame:
    """Copy the customer's current region and city and the product's category
    and warehouse onto each order; orders with an unknown key keep their row."""
    return (tx.select("transaction_id", "customer_id", "product_id")
            .join(cust.select("customer_id", "region", "city"), "customer_id", "left")
            .join(prod.select("product_id", "category", "warehouse_id"), "product_id", "left")
            .select("transaction_id", "customer_id", "product_id", "region", "city",
                    "category", "warehouse_id"))


ENRICH_TRANSACTIONS_SQL = """
SELECT p.transaction_id, p.customer_id, p.product_id, c.region, c.city, d.category, d.warehouse_id
FROM purchases p
LEFT JOIN customers c ON p.customer_id = c.customer_id
LEFT JOIN products d ON p.product_id = d.product_id
"""
