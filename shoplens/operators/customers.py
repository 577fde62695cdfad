"""Customer and product reports: completed orders joined to the dimensions.

Orders are skewed: one guest-checkout account places about a tenth of all
purchases and a few products dominate. Joining raw order rows to a
dimension would send every order of the hot key to one task. Instead the
orders are first aggregated per customer (or product) — a partial
aggregation on the map side, so the hot key is combined inside every task
before the shuffle — and only the resulting one-row-per-key table is joined
to the dimension. That join is one-to-one, has no skew and is broadcast by
adaptive execution whenever its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import duck_sql as q
from shoplens.functions import measures as m
from shoplens.functions.clock import as_of_text


def per_customer(tx: DataFrame) -> DataFrame:
    """Completed-order totals per non-null customer id.

    Columns: customer_id, _rows (completed rows), _orders (non-null ids),
    _units, _cents (exact revenue in cents), _n (non-null amounts), _last
    (latest ts).
    """
    done = m.completed(tx).filter(F.col("customer_id").isNotNull())
    return done.groupBy("customer_id").agg(
        m.rows().alias("_rows"), m.orders().alias("_orders"),
        F.sum("quantity").cast("long").alias("_units"),
        m.unit_sum("total_amount").alias("_cents"),
        F.count("total_amount").alias("_n"),
        F.max("ts").alias("_last"))


def per_product(tx: DataFrame) -> DataFrame:
    """Completed-order totals per non-null product id."""
    done = m.completed(tx).filter(F.col("product_id").isNotNull())
    return done.groupBy("product_id").agg(
        m.orders().alias("_orders"), F.sum("quantity").cast("long").alias("_units"),
        m.unit_sum("total_amount").alias("_cents"))


def _group_money():
    return [F.sum("_orders").alias("orders"), F.sum("_cents").alias("_cents"),
            F.sum("_n").alias("_n")]


def segment_performance(tx: DataFrame, cust: DataFrame) -> DataFrame:
    """Completed orders of known customers by segment, revenue descending.

    ``avg_loyalty`` averages the customer's loyalty score over the joined
    order rows, so it is weighted by each customer's number of orders.
    """
    joined = per_customer(tx).join(
        cust.select("customer_id", "segment", "loyalty_score"), "customer_id")
    loyalty = m.units("loyalty_score")
    return (joined.groupBy("segment")
            .agg(F.count("customer_id").alias("customers"), *_group_money(),
                 F.sum(loyalty * F.col("_rows")).alias("_loyal_pts"),
                 F.sum(F.when(loyalty.isNotNull(), F.col("_rows"))).alias("_loyal_n"))
            .select("segment", "customers", "orders",
                    m.as_amount(F.col("_cents")).alias("revenue"),
                    m.rounded_quotient(F.col("_cents"), F.col("_n"), 2, num_scale=2)
                    .alias("avg_order"),
                    m.rounded_quotient(F.col("_loyal_pts"), F.col("_loyal_n"), 2, num_scale=2)
                    .alias("avg_loyalty"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("segment").asc_nulls_first()))


SEGMENT_PERFORMANCE_SQL = f"""
SELECT c.segment, count(DISTINCT p.customer_id) AS customers, count(p.transaction_id) AS orders,
       {q.money('p.total_amount')} AS revenue, {q.avg_money('p.total_amount')} AS avg_order,
       {q.quotient(f"sum({q.units('c.loyalty_score')})", "count(c.loyalty_score)", 2, num_scale=2)}
           AS avg_loyalty
FROM purchases p JOIN customers c ON p.customer_id = c.customer_id
WHERE p.{q.COMPLETED}
GROUP BY c.segment ORDER BY revenue DESC NULLS LAST, c.segment NULLS FIRST
"""


def top_products(tx: DataFrame, prod: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` catalogue products with the most completed revenue."""
    joined = per_product(tx).join(
        prod.select("product_id", "name", "category", "brand", "rating"), "product_id")
    return (joined.select(
        "product_id", "name", "category", "brand",
        F.col("_orders").alias("total_orders"), F.col("_units").alias("units_sold"),
        m.as_amount(F.col("_cents")).alias("revenue"),
        F.round("rating", 2).alias("rating"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_first())
        .limit(n))


def top_products_sql(n: int = 10) -> str:
    return f"""
SELECT p.product_id, d.name, d.category, d.brand, count(p.transaction_id) AS total_orders,
       CAST(sum(p.quantity) AS BIGINT) AS units_sold, {q.money('p.total_amount')} AS revenue,
       round(d.rating, 2) AS rating
FROM purchases p JOIN products d ON p.product_id = d.product_id
WHERE p.{q.COMPLETED}
GROUP BY p.product_id, d.name, d.category, d.brand, d.rating
ORDER BY revenue DESC NULLS LAST, p.product_id NULLS FIRST LIMIT {int(n)}
"""


TOP_PRODUCTS_SQL = top_products_sql()


def cohort_revenue(tx: DataFrame, cust: DataFrame) -> DataFrame:
    """Completed revenue of known customers by the year they joined.

    ``customers`` counts buyers in the cohort, not the cohort's size.
    """
    joined = per_customer(tx).join(cust.select("customer_id", "join_date"), "customer_id")
    return (joined.groupBy(F.year("join_date").cast("int").alias("cohort_year"))
            .agg(F.count("customer_id").alias("customers"), *_group_money())
            .select("cohort_year", "customers", "orders",
                    m.as_amount(F.col("_cents")).alias("revenue"),
                    m.rounded_quotient(F.col("_cents"), F.col("_n"), 2, num_scale=2)
                    .alias("avg_order"))
            .orderBy(F.col("cohort_year").asc_nulls_first()))


COHORT_REVENUE_SQL = f"""
SELECT CAST(year(c.join_date) AS INTEGER) AS cohort_year, count(DISTINCT p.customer_id) AS customers,
       count(p.transaction_id) AS orders, {q.money('p.total_amount')} AS revenue,
       {q.avg_money('p.total_amount')} AS avg_order
FROM purchases p JOIN customers c ON p.customer_id = c.customer_id
WHERE p.{q.COMPLETED}
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def customer_lifetime_value(tx: DataFrame, cust: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` customers with the most completed revenue, with their current profile."""
    joined = per_customer(tx).join(
        cust.select("customer_id", "name", "segment", "region", "loyalty_score"), "customer_id")
    return (joined.select(
        "customer_id", "name", "segment", "region", "loyalty_score",
        F.col("_orders").alias("total_orders"), F.col("_units").alias("units_bought"),
        m.as_amount(F.col("_cents")).alias("lifetime_value"),
        m.rounded_quotient(F.col("_cents"), F.col("_n"), 2, num_scale=2).alias("avg_order"))
        .orderBy(F.col("lifetime_value").desc_nulls_last(), F.col("customer_id").asc_nulls_first())
        .limit(n))


def customer_lifetime_value_sql(n: int = 15) -> str:
    return f"""
SELECT p.customer_id, c.name, c.segment, c.region, c.loyalty_score,
       count(p.transaction_id) AS total_orders, CAST(sum(p.quantity) AS BIGINT) AS units_bought,
       {q.money('p.total_amount')} AS lifetime_value, {q.avg_money('p.total_amount')} AS avg_order
FROM purchases p JOIN customers c ON p.customer_id = c.customer_id
WHERE p.{q.COMPLETED}
GROUP BY p.customer_id, c.name, c.segment, c.region, c.loyalty_score
ORDER BY lifetime_value DESC NULLS LAST, p.customer_id NULLS FIRST LIMIT {int(n)}
"""


CUSTOMER_LIFETIME_VALUE_SQL = customer_lifetime_value_sql()


def customer_360(cust: DataFrame, tx: DataFrame, as_of="2024-12-31 12:00:00") -> DataFrame:
    """Every customer with completed-order totals and recency as of ``as_of``.

    Customers without completed orders keep their row with 0 orders and null
    measures. Recency is in days from the UTC date of the last purchase to
    the date of ``as_of``; it is negative for purchases after ``as_of``.
    """
    as_of_date = F.to_date(F.lit(as_of_text(as_of)).cast("timestamp"))
    return (cust.join(per_customer(tx), "customer_id", "left")
            .select("customer_id", "name", "email", "age", "gender", "region", "city",
                    "segment", "loyalty_score", "join_date",
                    F.coalesce(F.col("_orders"), F.lit(0).cast("long")).alias("total_orders"),
                    F.col("_units").alias("total_items"),
                    m.as_amount(F.col("_cents")).alias("lifetime_value"),
                    m.rounded_quotient(F.col("_cents"), F.col("_n"), 2, num_scale=2)
                    .alias("avg_order_value"),
                    F.col("_last").alias("last_purchase"),
                    F.datediff(as_of_date, F.to_date("_last")).alias("days_since_last_purchase")))


def customer_360_sql(as_of="2024-12-31 12:00:00") -> str:
    return f"""
WITH b AS (
  SELECT customer_id, count(transaction_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_items,
         {q.money()} AS lifetime_value, {q.avg_money()} AS avg_order_value, max(ts) AS last_purchase
  FROM purchases WHERE {q.COMPLETED} GROUP BY customer_id)
SELECT c.*, coalesce(b.total_orders, 0) AS total_orders, b.total_items, b.lifetime_value,
       b.avg_order_value, b.last_purchase,
       CAST(date_diff('day', CAST(b.last_purchase AT TIME ZONE 'UTC' AS DATE),
                      CAST(TIMESTAMP '{as_of_text(as_of)}' AS DATE)) AS INTEGER) AS days_since_last_purchase
FROM customers c LEFT JOIN b ON c.customer_id = b.customer_id
"""


CUSTOMER_360_SQL = customer_360_sql()


# --------------------------------------------------------------------------
# Approximate reach from mergeable sketches

#: HyperLogLog precision: 2**14 registers, about 0.8% standard error and
#: 16 KiB per sketch. Small counts are kept exactly by the sketch.
SKETCH_LG_K = 14


def monthly_customer_sketches(tx: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One HyperLogLog sketch of completed-order customers per stored month.

    Sketches are built with partial aggregation (each task sketches its own
    rows, then the small sketches are merged), so a hot customer costs
    nothing extra. They can be stored and merged later into any set of
    months without rereading the orders.
    """
    return (m.completed(tx).groupBy("yr", "mn")
            .agg(F.hll_sketch_agg("customer_id", lg_k).alias("customers_sketch")))


def approx_monthly_unique_customers(tx: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct buyers per month and per the month's year.

    The year figure merges the monthly sketches of that year (a sketch
    union), it does not add months up.
    """
    sketches = monthly_customer_sketches(tx, lg_k)
    yearly = (sketches.groupBy(F.col("yr").alias("_yr"))
              .agg(F.hll_union_agg("customers_sketch", True).alias("year_sketch")))
    # One row per year on the right, one per month on the left.
    return (sketches.join(yearly, F.col("yr").eqNullSafe(F.col("_yr")))
            .select("yr", "mn",
                    F.hll_sketch_estimate("customers_sketch").alias("unique_customers"),
                    F.hll_sketch_estimate("year_sketch").alias("year_unique_customers")))


#: Exact counts the estimates approximate (DuckDB, over the source tables).
EXACT_MONTHLY_UNIQUE_CUSTOMERS_SQL = f"""
WITH monthly AS (
  SELECT yr, mn, count(DISTINCT customer_id) AS unique_customers
  FROM purchases WHERE {q.COMPLETED} GROUP BY yr, mn),
yearly AS (
  SELECT yr, count(DISTINCT customer_id) AS year_unique_customers
  FROM purchases WHERE {q.COMPLETED} GROUP BY yr)
SELECT m.yr, m.mn, m.unique_customers, y.year_unique_customers
FROM monthly m JOIN yearly y ON m.yr IS NOT DISTINCT FROM y.yr
"""


def reach_over_months(sketches: DataFrame, months: list[tuple[int, int]]) -> DataFrame:
    """Approximate distinct buyers over any set of (year, month) pairs.

    Merges the stored monthly sketches of :func:`monthly_customer_sketches`;
    the orders are not read again. One row: ``months`` (how many of the
    requested months have a sketch) and ``unique_customers``.
    """
    wanted = F.array(*[F.struct(F.lit(y).alias("y"), F.lit(mo).alias("m")) for y, mo in months])
    chosen = sketches.filter(F.array_contains(wanted, F.struct(F.col("yr").alias("y"),
                                                               F.col("mn").alias("m"))))
    return (chosen.agg(F.count(F.lit(1)).alias("months"),
                       F.hll_union_agg("customers_sketch", True).alias("_sketch"))
            .select("months", F.hll_sketch_estimate("_sketch").alias("unique_customers")))


def customer_retention(tx: DataFrame) -> DataFrame:
    """Share of customers who order again in each month after their first, by month of first order.

    Orders are reduced to one row per customer and month before the first
    month is looked up, so a customer with very many orders weighs no more
    than the number of months.
    """
    number = F.col("yr") * 12 + F.col("mn") - 1
    months = (m.completed(tx).filter(F.col("customer_id").isNotNull() & number.isNotNull())
              .select("customer_id", number.alias("month")).distinct())
    firsts = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = firsts.groupBy("cohort").agg(m.rows().alias("cohort_size"))
    active = (months.join(firsts, "customer_id")
              .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(m.rows().alias("active_customers")))
    label = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return active.join(sizes, "cohort").select(
        label.alias("cohort_month"), F.col("months_since").cast("int").alias("months_since"), "cohort_size", "active_customers",
        m.percent(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"))


CUSTOMER_RETENTION_SQL = """
WITH months AS (SELECT DISTINCT customer_id, yr * 12 + mn - 1 AS month FROM purchases
                WHERE status = 'Completed' AND customer_id IS NOT NULL AND yr IS NOT NULL AND mn IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort FROM months GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY 1)
SELECT printf('%04d-%02d', cohort // 12, cohort % 12 + 1) AS cohort_month, CAST(month - cohort AS INTEGER) AS months_since,
       any_value(n) AS cohort_size, count(*) AS active_customers,
       CAST((count(*) * 20000 + any_value(n)) // (2 * any_value(n)) AS DOUBLE) / 100 AS retention_pct
FROM months JOIN firsts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, month
"""
