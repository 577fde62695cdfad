"""Dashboard datasets and the figures derived from them.

The dashboard counts orders as rows of completed purchases (repeats and
null ids included), unlike the SQL reports, which count non-null order ids.
Each dataset is one partial aggregation of a fact table; the derived
figures (running totals, leaderboards, shares, allocations) are computed on
those small aggregated results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions import duck_sql as q
from shoplens.functions import measures as m
from shoplens.functions.rules import DISCOUNT_BANDS, discount_band
from shoplens.operators.customers import per_customer


def _cents():
    return m.unit_sum("total_amount").alias("_cents")


def _revenue():
    return m.as_amount(F.col("_cents")).alias("revenue")


def month_label(yr="yr", mn="mn"):
    """``YYYY-MM`` of a stored year and month; null if either is null."""
    y, mo = F.col(yr), F.col(mn)
    return F.when(y.isNull() | mo.isNull(), F.lit(None).cast("string")) \
        .otherwise(F.format_string("%d-%02d", y, mo))


_MONTH_SQL = "CASE WHEN yr IS NULL OR mn IS NULL THEN NULL ELSE printf('%d-%02d', yr, mn) END"


def dash_kpis(tx: DataFrame, sens: DataFrame) -> DataFrame:
    """Headline figures in one row; one pass over each fact table."""
    done = F.col("status") == m.COMPLETED
    sales = tx.agg(
        m.as_amount(F.sum(F.when(done, m.units("total_amount")))).alias("total_revenue"),
        F.count_if(done).alias("total_orders"),
        F.count_distinct(F.when(done, F.col("customer_id"))).alias("unique_customers"),
        F.sum(F.when(done, m.units("total_amount"))).alias("_cents"),
        F.sum(F.when(done, F.col("quantity"))).cast("long").alias("units_sold"),
        F.count_if(F.col("status") == "Refunded").alias("refunds"))
    alerts = sens.agg(m.count_true("is_alert").alias("total_alerts"))
    # Both sides are global aggregates of exactly one row each.
    return sales.crossJoin(alerts).select(
        "total_revenue", "total_orders", "unique_customers",
        m.rounded_quotient(F.col("_cents"), F.col("total_orders"), 2, num_scale=2).alias("aov"),
        "units_sold", "refunds", "total_alerts")


DASH_KPIS_SQL = f"""
SELECT {q.amount(f"sum({q.units('total_amount')}) FILTER (WHERE {q.COMPLETED})")} AS total_revenue,
       count(*) FILTER (WHERE {q.COMPLETED}) AS total_orders,
       count(DISTINCT customer_id) FILTER (WHERE {q.COMPLETED}) AS unique_customers,
       {q.quotient(f"sum({q.units('total_amount')}) FILTER (WHERE {q.COMPLETED})",
                   f"count(*) FILTER (WHERE {q.COMPLETED})", 2, num_scale=2)} AS aov,
       CAST(sum(quantity) FILTER (WHERE {q.COMPLETED}) AS BIGINT) AS units_sold,
       count(*) FILTER (WHERE status = 'Refunded') AS refunds,
       (SELECT count(*) FILTER (WHERE is_alert) FROM sensor_events) AS total_alerts
FROM purchases
"""


def _monthly(tx: DataFrame) -> DataFrame:
    return (m.completed(tx).groupBy(month_label().alias("month"))
            .agg(_cents(), m.rows().alias("orders")))


def dash_monthly(tx: DataFrame) -> DataFrame:
    """Completed revenue and rows per ``YYYY-MM`` over all years."""
    return (_monthly(tx).select("month", _revenue(), "orders")
            .orderBy(F.col("month").asc_nulls_first()))


DASH_MONTHLY_SQL = f"""
SELECT {_MONTH_SQL} AS month, {q.money()} AS revenue, count(*) AS orders
FROM purchases WHERE {q.COMPLETED} GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def _by_revenue(tx: DataFrame, key: str, name: str, with_units: bool = False) -> DataFrame:
    aggs = [_cents(), m.rows().alias("orders")]
    if with_units:
        aggs.append(F.sum("quantity").cast("long").alias("units"))
    cols = [name, _revenue(), "orders"] + (["units"] if with_units else [])
    return (m.completed(tx).groupBy(F.col(key).alias(name)).agg(*aggs).select(*cols)
            .orderBy(F.col("revenue").desc_nulls_last(), F.col(name).asc_nulls_first()))


def _by_revenue_sql(key: str, name: str, with_units: bool = False) -> str:
    units = ", CAST(sum(quantity) AS BIGINT) AS units" if with_units else ""
    return f"""
SELECT {key} AS {name}, {q.money()} AS revenue, count(*) AS orders{units}
FROM purchases WHERE {q.COMPLETED}
GROUP BY {key} ORDER BY revenue DESC NULLS LAST, {name} NULLS FIRST
"""


def dash_categories(tx: DataFrame) -> DataFrame:
    """Completed revenue, rows and units by the order's category."""
    return _by_revenue(tx, "category", "category", with_units=True)


DASH_CATEGORIES_SQL = _by_revenue_sql("category", "category", with_units=True)


def dash_regions(tx: DataFrame) -> DataFrame:
    """Completed revenue and rows by the region stored on the order."""
    return _by_revenue(tx, "region", "region")


DASH_REGIONS_SQL = _by_revenue_sql("region", "region")


def dash_payment(tx: DataFrame) -> DataFrame:
    """Completed revenue and rows by payment method."""
    return _by_revenue(tx, "payment_method", "method")


DASH_PAYMENT_SQL = _by_revenue_sql("payment_method", "method")


def dash_warehouses(tx: DataFrame) -> DataFrame:
    """Completed revenue and rows by dispatching warehouse (no sensor data)."""
    return _by_revenue(tx, "warehouse_id", "warehouse")


DASH_WAREHOUSES_SQL = _by_revenue_sql("warehouse_id", "warehouse")


def _by_key(df: DataFrame, key: str, name: str, *aggs) -> DataFrame:
    return df.groupBy(F.col(key).alias(name)).agg(*aggs).orderBy(F.col(name).asc_nulls_first())


def dash_devices(tx: DataFrame) -> DataFrame:
    """Completed rows and revenue by device type, ordered by device."""
    return _by_key(m.completed(tx), "device_type", "device", m.rows().alias("orders"),
                   m.money().alias("revenue"))


DASH_DEVICES_SQL = f"""
SELECT device_type AS device, count(*) AS orders, {q.money()} AS revenue
FROM purchases WHERE {q.COMPLETED} GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def dash_hourly(tx: DataFrame) -> DataFrame:
    """Completed rows and revenue by stored hour of day."""
    return _by_key(m.completed(tx), "hr", "hour", m.rows().alias("orders"),
                   m.money().alias("revenue"))


DASH_HOURLY_SQL = f"""
SELECT hr AS hour, count(*) AS orders, {q.money()} AS revenue
FROM purchases WHERE {q.COMPLETED} GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def dash_status(tx: DataFrame) -> DataFrame:
    """All purchases rows and their value by status as stored."""
    return _by_key(tx, "status", "status", m.rows().alias("count"), m.money().alias("value"))


DASH_STATUS_SQL = f"""
SELECT status, count(*) AS count, {q.money()} AS value
FROM purchases GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def dash_sensor_summary(sens: DataFrame) -> DataFrame:
    """Readings, alerts and mean value by sensor type."""
    value = m.units("value", m.READING_SCALE)
    return (sens.groupBy(F.col("sensor_type").alias("type"))
            .agg(m.rows().alias("total"), m.count_true("is_alert").alias("alerts"),
                 F.sum(value).alias("_sum"), F.count(value).alias("_n"))
            .select("type", "total", "alerts",
                    m.rounded_quotient(F.col("_sum"), F.col("_n"), 2, num_scale=3)
                    .alias("avg_val"))
            .orderBy(F.col("type").asc_nulls_first()))


DASH_SENSOR_SUMMARY_SQL = f"""
SELECT sensor_type AS type, count(*) AS total, count(*) FILTER (WHERE is_alert) AS alerts,
       {q.quotient(f"sum({q.units('value', 3)})", 'count(value)', 2, num_scale=3)} AS avg_val
FROM sensor_events GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def dash_warehouse_alerts(sens: DataFrame) -> DataFrame:
    """Readings and alerts for each observed warehouse and type pair."""
    return (sens.groupBy(F.col("warehouse_id").alias("warehouse"), "sensor_type")
            .agg(m.rows().alias("total"), m.count_true("is_alert").alias("alerts"))
            .orderBy(F.col("warehouse").asc_nulls_first(), F.col("sensor_type").asc_nulls_first()))


DASH_WAREHOUSE_ALERTS_SQL = """
SELECT warehouse_id AS warehouse, sensor_type, count(*) AS total,
       count(*) FILTER (WHERE is_alert) AS alerts
FROM sensor_events GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def _segments(tx: DataFrame, cust: DataFrame) -> DataFrame:
    """Completed cents and rows per segment of known customers."""
    return (per_customer(tx).join(cust.select("customer_id", "segment"), "customer_id")
            .groupBy("segment")
            .agg(F.sum("_cents").alias("_cents"), F.sum("_rows").alias("orders")))


def dash_segments(tx: DataFrame, cust: DataFrame) -> DataFrame:
    """Completed revenue and rows by the buyer's segment; unknown buyers dropped."""
    return (_segments(tx, cust).select("segment", _revenue(), "orders")
            .orderBy(F.col("segment").asc_nulls_first()))


DASH_SEGMENTS_SQL = f"""
SELECT c.segment, {q.money('p.total_amount')} AS revenue, count(*) AS orders
FROM purchases p JOIN customers c ON p.customer_id = c.customer_id
WHERE p.{q.COMPLETED} GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def dash_discount_buckets(tx: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Completed rows and revenue in all five discount bands, in band order.

    The aggregate has at most five rows; it is joined to the fixed list of
    bands so empty bands show as zero.
    """
    spark = spark or tx.sparkSession
    band_rows = F.array(*[F.struct(F.lit(i).alias("_pos"), F.lit(b).alias("bucket"))
                          for i, b in enumerate(DISCOUNT_BANDS)])
    bands = spark.range(1).select(F.inline(band_rows))
    agg = (m.completed(tx).groupBy(discount_band().alias("bucket"))
           .agg(m.rows().alias("_rows"), _cents()))
    return (bands.join(agg, "bucket", "left")
            .select("bucket",
                    F.coalesce(F.col("_rows"), F.lit(0).cast("long")).alias("orders"),
                    F.coalesce(m.as_amount(F.col("_cents")), F.lit(0.0)).alias("revenue"),
                    "_pos")
            .orderBy("_pos").drop("_pos"))


DASH_DISCOUNT_BUCKETS_SQL = f"""
WITH bands(pos, bucket) AS (VALUES {", ".join(f"({i}, '{b}')" for i, b in enumerate(DISCOUNT_BANDS))}),
agg AS (
  SELECT {q.DISCOUNT_BAND} AS bucket, count(*) AS n, {q.money()} AS revenue
  FROM purchases WHERE {q.COMPLETED} GROUP BY 1)
SELECT b.bucket, coalesce(a.n, 0) AS orders, coalesce(a.revenue, 0.0) AS revenue
FROM bands b LEFT JOIN agg a ON a.bucket = b.bucket ORDER BY b.pos
"""


# --------------------------------------------------------------------------
# Derived figures


def cumulative_revenue_series(tx: DataFrame) -> DataFrame:
    """Running total of monthly completed revenue, rounded half up to whole units."""
    running = Window.orderBy(F.col("month").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (_monthly(tx)
            .select("month", m.whole_half_up(F.sum("_cents").over(running), F.lit(1), 2)
                    .cast("double").alias("cumulative_revenue"))
            .orderBy(F.col("month").asc_nulls_first()))


CUMULATIVE_REVENUE_SERIES_SQL = f"""
WITH monthly AS (
  SELECT {_MONTH_SQL} AS month, sum({q.units('total_amount')}) AS cents
  FROM purchases WHERE {q.COMPLETED} GROUP BY 1),
run AS (
  SELECT month, sum(cents) OVER (ORDER BY month NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM monthly)
SELECT month, CAST({q.whole_half_up('c', '1', 2)} AS DOUBLE) AS cumulative_revenue
FROM run ORDER BY month NULLS FIRST
"""


def category_leaderboard(tx: DataFrame) -> DataFrame:
    """Categories ranked by completed revenue, with a whole percentage of the leader's."""
    order = Window.orderBy(F.col("_cents").desc_nulls_last(), F.col("category").asc_nulls_first())
    agg = (m.completed(tx).groupBy("category")
           .agg(_cents(), m.rows().alias("orders"), F.sum("quantity").cast("long").alias("units")))
    return (agg.select(
        F.row_number().over(order).alias("rank"), "category", _revenue(),
        m.whole_half_up(F.col("_cents") * 100, F.max("_cents").over(Window.partitionBy()))
        .cast("int").alias("pct_of_max"),
        "orders", "units")
        .orderBy("rank"))


CATEGORY_LEADERBOARD_SQL = f"""
WITH agg AS (
  SELECT category, sum({q.units('total_amount')}) AS cents, count(*) AS orders,
         CAST(sum(quantity) AS BIGINT) AS units
  FROM purchases WHERE {q.COMPLETED} GROUP BY category)
SELECT CAST(row_number() OVER (ORDER BY cents DESC NULLS LAST, category NULLS FIRST) AS INTEGER) AS rank,
       category, {q.amount('cents')} AS revenue,
       CAST({q.whole_half_up('cents * 100', 'max(cents) OVER ()')} AS INTEGER) AS pct_of_max,
       orders, units
FROM agg ORDER BY rank
"""


def revenue_share(tx: DataFrame, cust: DataFrame) -> DataFrame:
    """Share of completed revenue by category, by order region and by segment.

    Category and region come from one scan with two grouping sets; the
    segment grouping goes through the per-customer aggregate.
    """
    done = m.completed(tx)
    by_sets = (done.groupingSets([["category"], ["region"]], "category", "region")
               .agg(_cents(), F.grouping_id().alias("_gid"))
               .select(F.when(F.col("_gid") == 1, "category").otherwise("region").alias("dimension"),
                       F.when(F.col("_gid") == 1, F.col("category")).otherwise(F.col("region"))
                       .alias("member"),
                       "_cents"))
    by_segment = _segments(tx, cust).select(
        F.lit("segment").alias("dimension"), F.col("segment").alias("member"), "_cents")
    total = F.sum("_cents").over(Window.partitionBy("dimension"))
    return (by_sets.unionByName(by_segment)
            .select("dimension", "member", _revenue(),
                    m.percent(F.col("_cents"), total).alias("share_pct")))


REVENUE_SHARE_SQL = f"""
WITH g AS (
  SELECT 'category' AS dimension, category AS member, sum({q.units('total_amount')}) AS cents
  FROM purchases WHERE {q.COMPLETED} GROUP BY category
  UNION ALL
  SELECT 'region', region, sum({q.units('total_amount')})
  FROM purchases WHERE {q.COMPLETED} GROUP BY region
  UNION ALL
  SELECT 'segment', c.segment, sum({q.units('p.total_amount')})
  FROM purchases p JOIN customers c ON p.customer_id = c.customer_id
  WHERE p.{q.COMPLETED} GROUP BY c.segment)
SELECT dimension, member, {q.amount('cents')} AS revenue,
       {q.percent('cents', 'sum(cents) OVER (PARTITION BY dimension)')} AS share_pct
FROM g
"""


def segment_trend_allocation(tx: DataFrame, cust: DataFrame) -> DataFrame:
    """Estimated completed orders per month and segment.

    Each month's rows are allocated by the segment's share of completed
    revenue over all time, rounded half up; estimates need not add up to the
    month's rows. The result is by definition every (month, segment) pair,
    so it is the product of two aggregates: one row per month and one row
    per segment.
    """
    months = _monthly(tx).select("month", F.col("orders").alias("_month_orders"))
    segments = _segments(tx, cust).select(
        "segment", F.col("_cents").alias("_seg_cents"),
        F.sum("_cents").over(Window.partitionBy()).alias("_all_cents"))
    return (months.crossJoin(segments)
            .select("month", "segment",
                    m.whole_half_up(m.wide(F.col("_month_orders")) * F.col("_seg_cents"),
                                    F.col("_all_cents")).alias("est_orders")))


def segment_monthly_orders(tx: DataFrame, cust: DataFrame) -> DataFrame:
    """Completed orders per month and customer segment, counted exactly.

    Has the rows of :func:`segment_trend_allocation`, to set beside its
    estimates: every month with every segment, 0 where nobody ordered.
    Orders are counted per customer before they meet the customer table.
    """
    counts = (m.completed(tx).groupBy("customer_id", month_label().alias("month")).agg(m.rows().alias("orders")))
    known = (counts.join(cust.select("customer_id", "segment"), "customer_id")
             .groupBy("month", "segment").agg(F.sum("orders").alias("orders")))
    every = (counts.select("month").distinct().crossJoin(known.select("segment").distinct())
             .withColumn("orders", F.lit(0).cast("long")))
    return known.unionByName(every).groupBy("month", "segment").agg(F.sum("orders").alias("orders"))


SEGMENT_MONTHLY_ORDERS_SQL = f"""
WITH done AS (
  SELECT {_MONTH_SQL} AS month, c.customer_id IS NOT NULL AS known, c.segment
  FROM purchases p LEFT JOIN customers c ON p.customer_id = c.customer_id WHERE {q.COMPLETED})
SELECT a.month, b.segment,
       (SELECT count(*) FROM done d WHERE d.known AND d.month IS NOT DISTINCT FROM a.month
        AND d.segment IS NOT DISTINCT FROM b.segment) AS orders
FROM (SELECT DISTINCT month FROM done) a, (SELECT DISTINCT segment FROM done WHERE known) b
"""


SEGMENT_TREND_ALLOCATION_SQL = f"""
WITH months AS (
  SELECT {_MONTH_SQL} AS month, count(*) AS n FROM purchases WHERE {q.COMPLETED} GROUP BY 1),
segs AS (
  SELECT c.segment, sum({q.units('p.total_amount')}) AS cents
  FROM purchases p JOIN customers c ON p.customer_id = c.customer_id
  WHERE p.{q.COMPLETED} GROUP BY c.segment),
segs2 AS (SELECT segment, cents, sum(cents) OVER () AS total FROM segs)
SELECT m.month, s.segment, {q.whole_half_up('m.n * s.cents', 's.total')} AS est_orders
FROM months m CROSS JOIN segs2 s
"""


def customer_segment_kpis(tx: DataFrame, cust: DataFrame) -> DataFrame:
    """Completed rows of Premium, Regular and New buyers, and revenue per buyer.

    One pass: completed orders are aggregated per customer id (null id
    included, so its revenue still counts), then left-joined to the
    customers once.
    """
    done = m.completed(tx)
    per_id = done.groupBy("customer_id").agg(m.rows().alias("_rows"), _cents())
    joined = per_id.join(cust.select("customer_id", "segment"), "customer_id", "left")

    def seg_rows(name):
        return F.sum(F.when(F.col("segment") == name, F.col("_rows"))).alias(f"{name.lower()}_orders")

    return (joined.agg(seg_rows("Premium"), seg_rows("Regular"), seg_rows("New"),
                       F.sum("_cents").alias("_cents"),
                       F.count("customer_id").alias("_buyers"))
            .select("premium_orders", "regular_orders", "new_orders",
                    m.rounded_quotient(F.col("_cents"), F.col("_buyers"), 2, num_scale=2)
                    .alias("revenue_per_customer")))


CUSTOMER_SEGMENT_KPIS_SQL = f"""
SELECT (SELECT nullif(count(*), 0) FROM purchases p JOIN customers c ON p.customer_id = c.customer_id
        WHERE p.{q.COMPLETED} AND c.segment = 'Premium') AS premium_orders,
       (SELECT nullif(count(*), 0) FROM purchases p JOIN customers c ON p.customer_id = c.customer_id
        WHERE p.{q.COMPLETED} AND c.segment = 'Regular') AS regular_orders,
       (SELECT nullif(count(*), 0) FROM purchases p JOIN customers c ON p.customer_id = c.customer_id
        WHERE p.{q.COMPLETED} AND c.segment = 'New') AS new_orders,
       {q.quotient(f"sum({q.units('total_amount')})", 'count(DISTINCT customer_id)', 2, num_scale=2)}
           AS revenue_per_customer
FROM purchases WHERE {q.COMPLETED}
"""
