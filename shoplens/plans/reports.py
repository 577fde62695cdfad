"""One job per report: read the source tables of a folder, run the report.

Each job takes ``(spark, folder)``, where ``folder`` holds the source tables
as ``<name>.parquet``, and returns the report as a lazy DataFrame; nothing
is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import baskets, customers, dashboard, enrich, history, quality, restocking, sales, sensors
from shoplens.session import configure
from shoplens.sources.tables import SourceTables


def _tables(spark: SparkSession, folder: str) -> SourceTables:
    return SourceTables(spark, folder)


# Sales ---------------------------------------------------------------------

def revenue_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return sales.revenue_kpis(_tables(spark, folder).purchases)


def monthly_revenue(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    return sales.monthly_revenue(_tables(spark, folder).purchases, year)


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.category_revenue(_tables(spark, folder).purchases)


def top_cities(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return sales.top_cities(_tables(spark, folder).purchases, n)


def payment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return sales.payment_distribution(_tables(spark, folder).purchases)


def device_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return sales.device_analysis(_tables(spark, folder).purchases)


def hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return sales.hourly_volume(_tables(spark, folder).purchases)


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return sales.status_distribution(_tables(spark, folder).purchases)


def discount_impact(spark: SparkSession, folder: str) -> DataFrame:
    return sales.discount_impact(_tables(spark, folder).purchases)


def revenue_5min_windows(spark: SparkSession, folder: str,
                         as_of: str = "2024-12-31 12:00:00") -> DataFrame:
    return sales.revenue_5min_windows(_tables(spark, folder).purchases, as_of)


def cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.cumulative_revenue(_tables(spark, folder).purchases)


def quarterly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return sales.quarterly_growth(_tables(spark, folder).purchases)


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_summary(_tables(spark, folder).purchases)


# Customers and products ----------------------------------------------------

def segment_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return customers.segment_performance(t.purchases, t.customers)


def top_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    t = _tables(spark, folder)
    return customers.top_products(t.purchases, t.products, n)


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return customers.cohort_revenue(t.purchases, t.customers)


def customer_lifetime_value(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    t = _tables(spark, folder)
    return customers.customer_lifetime_value(t.purchases, t.customers, n)


def approx_monthly_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.approx_monthly_unique_customers(_tables(spark, folder).purchases)


def customer_360(spark: SparkSession, folder: str,
                 as_of: str = "2024-12-31 12:00:00") -> DataFrame:
    t = _tables(spark, folder)
    return customers.customer_360(t.customers, t.purchases, as_of)


# Sensors and warehouses ------------------------------------------------------

def warehouse_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sensors.warehouse_performance(t.purchases, t.sensor_events)


def warehouse_performance_literal(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return sensors.warehouse_performance_literal(t.purchases, t.sensor_events)


def sensor_alert_stats(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.sensor_alert_stats(_tables(spark, folder).sensor_events)


def realtime_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.realtime_alerts(_tables(spark, folder).sensor_events)


def flag_sensor_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.flag_sensor_alerts(_tables(spark, folder).sensor_events)


def sensor_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.sensor_flag_audit(_tables(spark, folder).sensor_events)


def sensor_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.sensor_kpis(_tables(spark, folder).sensor_events)


def alert_rate_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.alert_rate_by_type(_tables(spark, folder).sensor_events)


def warehouse_alert_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.warehouse_alert_matrix(_tables(spark, folder).sensor_events)


# Row-level enrichment --------------------------------------------------------

def price_transactions(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return enrich.price_transactions(t.purchases, t.products)


def calendar_columns(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.calendar_columns(_tables(spark, folder).purchases)


def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return enrich.enrich_transactions(t.purchases, t.customers, t.products)


# Data quality ------------------------------------------------------------------

def data_quality_report(spark: SparkSession, folder: str,
                        as_of: str = "2024-12-31 12:00:00") -> DataFrame:
    t = _tables(spark, folder)
    return quality.data_quality_report(t.purchases, t.customers, t.sensor_events, as_of)


# Dashboard -------------------------------------------------------------------

def dash_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return dashboard.dash_kpis(t.purchases, t.sensor_events)


def dash_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dash_monthly(_tables(spark, folder).purchases)


def dash_categories(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dash_categories(_tables(spark, folder).purchases)


def dash_regions(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dash_regions(_tables(spark, folder).purchases)


def dash_payment(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dash_payment(_tables(spark, folder).purchases)


def dash_devices(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dash_devices(_tables(spark, folder).purchases)


def dash_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dash_hourly(_tables(spark, folder).purchases)


def dash_status(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dash_status(_tables(spark, folder).purchases)


def dash_sensor_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dash_sensor_summary(_tables(spark, folder).sensor_events)


def dash_warehouse_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dash_warehouse_alerts(_tables(spark, folder).sensor_events)


def dash_warehouses(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dash_warehouses(_tables(spark, folder).purchases)


def dash_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return dashboard.dash_segments(t.purchases, t.customers)


def dash_discount_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dash_discount_buckets(_tables(spark, folder).purchases, spark)


def cumulative_revenue_series(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.cumulative_revenue_series(_tables(spark, folder).purchases)


def category_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.category_leaderboard(_tables(spark, folder).purchases)


def revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return dashboard.revenue_share(t.purchases, t.customers)


def segment_trend_allocation(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return dashboard.segment_trend_allocation(t.purchases, t.customers)


def customer_segment_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return dashboard.customer_segment_kpis(t.purchases, t.customers)


def segment_monthly_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return dashboard.segment_monthly_orders(t.purchases, t.customers)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_retention(_tables(spark, folder).purchases)


def row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the tables ``loaded_<dataset>`` against the lines in ``source_lines``."""
    configure(spark)
    ids = {"customers": "customer_id", "products": "product_id", "transactions": "transaction_id", "sensor_events": "event_id"}
    lines = spark.read.schema("line_no long, dataset string, line string").parquet(f"{folder}/source_lines.parquet")
    return quality.row_count_audit(lines, {
        name: spark.read.schema(f"{key} string").parquet(f"{folder}/loaded_{name}.parquet") for name, key in ids.items()})


# Orders of several products ------------------------------------------------------

def basket_summary(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.basket_summary(_tables(spark, folder).order_lines)


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.bought_together(_tables(spark, folder).order_lines)


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.recommend_products(_tables(spark, folder).order_lines)


def alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.alert_incidents(_tables(spark, folder).sensor_events)


# Histories -----------------------------------------------------------------

def orders_with_sensor_state(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return history.orders_with_sensor_state(t.purchases, t.sensor_events)


def customer_region_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.customer_region_history(_tables(spark, folder).purchases)


def purchase_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return history.purchase_sessions(_tables(spark, folder).purchases)


def sensor_drift(spark: SparkSession, folder: str) -> DataFrame:
    return sensors.sensor_drift(_tables(spark, folder).sensor_events)


def sensor_outages(spark: SparkSession, folder: str, as_of: str = "2024-12-31 12:00:00") -> DataFrame:
    return sensors.sensor_outages(_tables(spark, folder).sensor_events, as_of)


def frequent_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.frequent_baskets(_tables(spark, folder).order_lines)


def plan_restocking(spark: SparkSession, folder: str, month: str = "2024-12-01") -> DataFrame:
    t = _tables(spark, folder)
    return restocking.plan_restocking(t.purchases, t.products, month)
