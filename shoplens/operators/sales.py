"""Sales reports over the purchases fact.

Every function takes the purchases table (or the loaded fact table, which
has the same columns) and returns the report as a DataFrame. Filters are
plain column comparisons so they reach the scan; aggregates are integer sums
and counts, partial-aggregated before the shuffle, so a hot customer or
product never lands in one task. Windows without a partition only ever run
over an already aggregated result of one row per month or quarter.

Each report has a DuckDB statement beside it (``*_SQL``) that says what it
returns over the source tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import duck_sql as q
from shoplens.functions import measures as m
from shoplens.functions.clock import day_start
from shoplens.functions.rules import discount_band


def _money_cols(prefix: str = "") -> list:
    return [m.unit_sum("total_amount").alias(f"{prefix}_cents"),
            F.count("total_amount").alias(f"{prefix}_n")]


def _revenue(prefix: str = ""):
    return m.as_amount(F.col(f"{prefix}_cents"))


def _avg(prefix: str = ""):
    return m.rounded_quotient(F.col(f"{prefix}_cents"), F.col(f"{prefix}_n"), 2,
                              num_scale=m.MONEY_SCALE)


# --------------------------------------------------------------------------
# Headline figures


def revenue_kpis(tx: DataFrame) -> DataFrame:
    """One row of completed-order totals.

    Orders and customers are distinct counts; revenue per customer divides
    the unrounded revenue by the distinct buyers. With no completed rows both
    counts are 0 and the rest is null.
    """
    agg = m.completed(tx).agg(
        F.count_distinct("transaction_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        *_money_cols(),
        F.sum("quantity").cast("long").alias("total_units_sold"))
    return agg.select(
        "total_orders", "unique_customers",
        _revenue().alias("total_revenue"),
        _avg().alias("avg_order_value"),
        "total_units_sold",
        m.rounded_quotient(F.col("_cents"), F.col("unique_customers"), 2,
                           num_scale=m.MONEY_SCALE).alias("revenue_per_customer"))


REVENUE_KPIS_SQL = f"""
SELECT count(DISTINCT transaction_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       {q.money()} AS total_revenue,
       {q.avg_money()} AS avg_order_value,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       {q.quotient(f"sum({q.units('total_amount')})", "count(DISTINCT customer_id)", 2, num_scale=2)}
           AS revenue_per_customer
FROM purchases WHERE {q.COMPLETED}
"""


# --------------------------------------------------------------------------
# Time series


def monthly_revenue(tx: DataFrame, year: int = 2024) -> DataFrame:
    """Completed revenue, orders and average order per stored month of one year."""
    done = m.completed(tx).filter(F.col("yr") == F.lit(year))
    return (done.groupBy("yr", "mn")
            .agg(*_money_cols(), m.orders().alias("orders"))
            .select("yr", "mn", _revenue().alias("monthly_revenue"), "orders",
                    _avg().alias("avg_order_value"))
            .orderBy("yr", "mn"))


def monthly_revenue_sql(year: int = 2024) -> str:
    return f"""
SELECT yr, mn, {q.money()} AS monthly_revenue, count(transaction_id) AS orders,
       {q.avg_money()} AS avg_order_value
FROM purchases WHERE {q.COMPLETED} AND yr = {int(year)}
GROUP BY yr, mn ORDER BY yr NULLS FIRST, mn NULLS FIRST
"""


MONTHLY_REVENUE_SQL = monthly_revenue_sql()


def _monthly_cents(tx: DataFrame) -> DataFrame:
    return (m.completed(tx).groupBy("yr", "mn")
            .agg(m.unit_sum("total_amount").alias("_cents")))


def cumulative_revenue(tx: DataFrame) -> DataFrame:
    """Monthly completed revenue with its running total, never reset at year end.

    The running sum adds the rounded monthly values (exact cents), ordered by
    stored year and month with a null month first.
    """
    running = Window.orderBy(F.col("yr").asc_nulls_first(), F.col("mn").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (_monthly_cents(tx)
            .select("yr", "mn", m.as_amount(F.col("_cents")).alias("monthly_revenue"),
                    m.as_amount(F.sum("_cents").over(running)).alias("cumulative_revenue"))
            .orderBy(F.col("yr").asc_nulls_first(), F.col("mn").asc_nulls_first()))


CUMULATIVE_REVENUE_SQL = f"""
WITH monthly AS (
  SELECT yr, mn, sum({q.units('total_amount')}) AS cents
  FROM purchases WHERE {q.COMPLETED} GROUP BY yr, mn)
SELECT yr, mn, {q.amount('cents')} AS monthly_revenue,
       {q.amount('sum(cents) OVER (ORDER BY yr NULLS FIRST, mn NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')}
           AS cumulative_revenue
FROM monthly ORDER BY yr NULLS FIRST, mn NULLS FIRST
"""


def quarterly_growth(tx: DataFrame) -> DataFrame:
    """Revenue per calendar quarter and growth over the previous quarter with sales.

    Growth compares unrounded sums; it is null for the first quarter and when
    the previous revenue is zero or null. Quarters without sales are skipped,
    not filled.
    """
    order = Window.orderBy(F.col("yr").asc_nulls_first(), F.col("quarter").asc_nulls_first())
    quarterly = (m.completed(tx)
                 .groupBy("yr", F.ceil(F.col("mn") / 3).cast("int").alias("quarter"))
                 .agg(m.unit_sum("total_amount").alias("_cents"))
                 .withColumn("_prev", F.lag("_cents").over(order)))
    return (quarterly.select(
        "yr", "quarter",
        m.as_amount(F.col("_cents")).alias("revenue"),
        m.as_amount(F.col("_prev")).alias("prev_quarter_revenue"),
        m.rounded_quotient(m.wide(F.col("_cents") - F.col("_prev")) * 100, F.col("_prev"), 2)
        .alias("qoq_growth_pct"))
        .orderBy(F.col("yr").asc_nulls_first(), F.col("quarter").asc_nulls_first()))


QUARTERLY_GROWTH_SQL = f"""
WITH quarterly AS (
  SELECT yr, CAST(ceil(mn / 3) AS INTEGER) AS quarter, sum({q.units('total_amount')}) AS cents
  FROM purchases WHERE {q.COMPLETED} GROUP BY ALL),
lagged AS (
  SELECT *, lag(cents) OVER (ORDER BY yr NULLS FIRST, quarter NULLS FIRST) AS prev FROM quarterly)
SELECT yr, quarter, {q.amount('cents')} AS revenue, {q.amount('prev')} AS prev_quarter_revenue,
       {q.quotient('(cents - prev) * 100', 'prev', 2)} AS qoq_growth_pct
FROM lagged ORDER BY yr NULLS FIRST, quarter NULLS FIRST
"""


def revenue_5min_windows(tx: DataFrame, as_of="2024-12-31 12:00:00",
                         lookback_days: int = 1) -> DataFrame:
    """Completed orders and revenue in epoch-aligned 5-minute buckets.

    Rows count from midnight of the day before ``as_of`` with no upper
    bound. The lower bound is a constant, so it is pushed into the scan.
    """
    start = day_start(as_of, lookback_days)
    done = m.completed(tx).filter(F.col("ts") >= F.lit(start).cast("timestamp"))
    return (done.groupBy(F.window("ts", "5 minutes").alias("w"))
            .agg(m.orders().alias("orders"), m.unit_sum("total_amount").alias("_cents"))
            .select(F.date_format("w.start", "yyyy-MM-dd HH:mm").alias("window_5min"),
                    "orders", m.as_amount(F.col("_cents")).alias("revenue"))
            .orderBy("window_5min"))


def revenue_5min_windows_sql(as_of="2024-12-31 12:00:00", lookback_days: int = 1) -> str:
    start = day_start(as_of, lookback_days)
    return f"""
SELECT strftime(to_timestamp(floor(epoch(ts) / 300) * 300) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS window_5min,
       count(transaction_id) AS orders, {q.money()} AS revenue
FROM purchases
WHERE {q.COMPLETED} AND ts >= TIMESTAMPTZ '{start}+00'
GROUP BY 1 ORDER BY 1
"""


REVENUE_5MIN_WINDOWS_SQL = revenue_5min_windows_sql()


def hourly_volume(tx: DataFrame) -> DataFrame:
    """Completed orders and revenue per stored hour of day; empty hours are absent."""
    return (m.completed(tx).groupBy(F.col("hr").alias("hour_of_day"))
            .agg(m.orders().alias("orders"), m.money().alias("revenue"))
            .orderBy(F.col("hour_of_day").asc_nulls_first()))


HOURLY_VOLUME_SQL = f"""
SELECT hr AS hour_of_day, count(transaction_id) AS orders, {q.money()} AS revenue
FROM purchases WHERE {q.COMPLETED} GROUP BY hr ORDER BY hr NULLS FIRST
"""


# --------------------------------------------------------------------------
# Breakdowns


def category_revenue(tx: DataFrame) -> DataFrame:
    """Completed orders by the order's category, revenue descending.

    ``avg_price`` is the unweighted mean of the (already discounted) unit
    price and ``avg_discount_pct`` the mean discount in percent.
    """
    return (m.completed(tx).groupBy("category")
            .agg(m.orders().alias("total_orders"),
                 F.sum("quantity").cast("long").alias("units_sold"),
                 *_money_cols(),
                 m.unit_sum("unit_price").alias("_price_cents"),
                 F.count("unit_price").alias("_price_n"),
                 m.unit_sum("discount").alias("_disc_pts"),
                 F.count("discount").alias("_disc_n"))
            .select("category", "total_orders", "units_sold",
                    _revenue().alias("revenue"),
                    m.rounded_quotient(F.col("_price_cents"), F.col("_price_n"), 2,
                                       num_scale=2).alias("avg_price"),
                    m.rounded_quotient(F.col("_disc_pts"), F.col("_disc_n"), 2)
                    .alias("avg_discount_pct"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_first()))


CATEGORY_REVENUE_SQL = f"""
SELECT category, count(transaction_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       {q.money()} AS revenue, {q.avg_money('unit_price')} AS avg_price,
       {q.quotient(f"sum({q.units('discount')})", "count(discount)", 2)} AS avg_discount_pct
FROM purchases WHERE {q.COMPLETED}
GROUP BY category ORDER BY revenue DESC NULLS LAST, category NULLS FIRST
"""


def top_cities(tx: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` region-city pairs with the most completed revenue, overall."""
    return (m.completed(tx).groupBy("region", "city")
            .agg(m.orders().alias("orders"), *_money_cols())
            .select("region", "city", "orders", _revenue().alias("revenue"),
                    _avg().alias("avg_order"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("region").asc_nulls_first(),
                     F.col("city").asc_nulls_first())
            .limit(n))


def top_cities_sql(n: int = 20) -> str:
    return f"""
SELECT region, city, count(transaction_id) AS orders, {q.money()} AS revenue,
       {q.avg_money()} AS avg_order
FROM purchases WHERE {q.COMPLETED}
GROUP BY region, city
ORDER BY revenue DESC NULLS LAST, region NULLS FIRST, city NULLS FIRST LIMIT {int(n)}
"""


TOP_CITIES_SQL = top_cities_sql()


def payment_distribution(tx: DataFrame) -> DataFrame:
    """Completed orders by payment method with each method's share of completed rows."""
    everything = Window.partitionBy()
    return (m.completed(tx).groupBy("payment_method")
            .agg(m.orders().alias("orders"), m.unit_sum("total_amount").alias("_cents"),
                 m.rows().alias("_rows"))
            .select("payment_method", "orders", m.as_amount(F.col("_cents")).alias("revenue"),
                    m.percent(F.col("_rows"), F.sum("_rows").over(everything))
                    .alias("pct_orders"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("payment_method").asc_nulls_first()))


PAYMENT_DISTRIBUTION_SQL = f"""
WITH g AS (
  SELECT payment_method, count(transaction_id) AS orders, {q.money()} AS revenue, count(*) AS n
  FROM purchases WHERE {q.COMPLETED} GROUP BY payment_method)
SELECT payment_method, orders, revenue, {q.percent('n', 'sum(n) OVER ()')} AS pct_orders
FROM g ORDER BY revenue DESC NULLS LAST, payment_method NULLS FIRST
"""


def device_analysis(tx: DataFrame) -> DataFrame:
    """Completed orders by device type with revenue and average order, revenue descending."""
    return (m.completed(tx).groupBy("device_type")
            .agg(m.orders().alias("orders"), *_money_cols())
            .select("device_type", "orders", _revenue().alias("revenue"),
                    _avg().alias("avg_order_value"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("device_type").asc_nulls_first()))


DEVICE_ANALYSIS_SQL = f"""
SELECT device_type, count(transaction_id) AS orders, {q.money()} AS revenue,
       {q.avg_money()} AS avg_order_value
FROM purchases WHERE {q.COMPLETED}
GROUP BY device_type ORDER BY revenue DESC NULLS LAST, device_type NULLS FIRST
"""


def status_distribution(tx: DataFrame) -> DataFrame:
    """All purchases by status as stored, with total value and share of rows."""
    everything = Window.partitionBy()
    return (tx.groupBy("status")
            .agg(m.orders().alias("orders"), m.unit_sum("total_amount").alias("_cents"),
                 m.rows().alias("_rows"))
            .select("status", "orders", m.as_amount(F.col("_cents")).alias("total_value"),
                    m.percent(F.col("_rows"), F.sum("_rows").over(everything)).alias("pct"))
            .orderBy(F.col("orders").desc_nulls_last(), F.col("status").asc_nulls_first()))


STATUS_DISTRIBUTION_SQL = f"""
WITH g AS (
  SELECT status, count(transaction_id) AS orders, {q.money()} AS total_value, count(*) AS n
  FROM purchases GROUP BY status)
SELECT status, orders, total_value, {q.percent('n', 'sum(n) OVER ()')} AS pct
FROM g ORDER BY orders DESC NULLS LAST, status NULLS FIRST
"""


def discount_impact(tx: DataFrame) -> DataFrame:
    """Completed orders by discount band, most orders first."""
    return (m.completed(tx).groupBy(discount_band().alias("discount_bucket"))
            .agg(m.orders().alias("orders"), F.sum("quantity").cast("long").alias("units_sold"),
                 *_money_cols())
            .select("discount_bucket", "orders", "units_sold", _revenue().alias("revenue"),
                    _avg().alias("avg_order"))
            .orderBy(F.col("orders").desc_nulls_last(), F.col("discount_bucket").asc_nulls_first()))


DISCOUNT_IMPACT_SQL = f"""
SELECT {q.DISCOUNT_BAND} AS discount_bucket, count(transaction_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units_sold, {q.money()} AS revenue,
       {q.avg_money()} AS avg_order
FROM purchases WHERE {q.COMPLETED}
GROUP BY 1 ORDER BY orders DESC NULLS LAST, discount_bucket NULLS FIRST
"""


def monthly_summary(tx: DataFrame) -> DataFrame:
    """Completed orders by stored month, region and category.

    ``unique_customers`` is a distinct count per row and does not add up
    across rows.
    """
    return (m.completed(tx).groupBy("yr", "mn", "region", "category")
            .agg(m.orders().alias("orders"), F.sum("quantity").cast("long").alias("units_sold"),
                 *_money_cols(), F.count_distinct("customer_id").alias("unique_customers"))
            .select("yr", "mn", "region", "category", "orders", "units_sold",
                    _revenue().alias("revenue"), _avg().alias("avg_order_value"),
                    "unique_customers"))


MONTHLY_SUMMARY_SQL = f"""
SELECT yr, mn, region, category, count(transaction_id) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units_sold, {q.money()} AS revenue,
       {q.avg_money()} AS avg_order_value, count(DISTINCT customer_id) AS unique_customers
FROM purchases WHERE {q.COMPLETED}
GROUP BY yr, mn, region, category
"""


def order_value_sketches(tx: DataFrame, size: int = 1000) -> DataFrame:
    """One summary of completed orders' values per month, from which quantiles can be told.

    Summaries of any months combine into one. Each has bounded size; with 1000
    the rank of a quantile is off by 0.3 percentage points or so.
    """
    return (m.completed(tx).filter(F.col("total_amount").isNotNull()).groupBy("yr", "mn")
            .agg(m.rows().alias("orders"), F.kll_sketch_agg_double("total_amount", F.lit(size)).alias("sketch")))


def _quantiles(sketch: str, shares: dict[str, float]) -> list[Column]:
    return [F.kll_sketch_get_quantile_double(sketch, F.lit(share)).alias(name) for name, share in shares.items()]


def value_quantiles(sketches: DataFrame, by: list[str], shares: dict[str, float]) -> DataFrame:
    """Quantiles over all months that are equal in ``by``; ``shares`` names each with the share of orders below it."""
    return sketches.groupBy(*by).agg(F.kll_merge_agg_double("sketch").alias("_all")).select(*by, *_quantiles("_all", shares))


def order_value_quantiles(sketches: DataFrame) -> DataFrame:
    """Median and 95th percentile of order value per month, and over the month's whole year."""
    years = sketches.groupBy("yr").agg(F.kll_merge_agg_double("sketch").alias("_year"),
                                       F.collect_list(F.struct("mn", "orders", "sketch")).alias("_months"))
    return years.select("yr", "_year", F.inline("_months")).select(
        "yr", "mn", "orders", *_quantiles("sketch", {"median_value": 0.5, "p95_value": 0.95}),
        *_quantiles("_year", {"year_median_value": 0.5, "year_p95_value": 0.95}))
