"""Jobs that write: loading, statistics, reloads, updates, the load log,
incremental loads, the nightly run and exports.

Each takes ``(spark, folder)`` with ``folder`` holding the source tables,
works in a fresh database under the cluster's shared folder (named by
``spark.checkpoint.dir``), and returns a DataFrame that reads what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions.clock import day_start
from shoplens.operators import quality, sales
from shoplens.plans import export, layout, maintenance as mt, repair, summary, views, warehouse as whs
from shoplens.session import run_dir, shared_dir
from shoplens.sources import csv_io, feed
from shoplens.sources.tables import SourceTables

_STAR_SOURCES = ("customers", "products", "purchases", "sensor_events")


def _load(spark: SparkSession, folder: str, tables: list[str] | None = None,
          database: str | None = None) -> whs.Warehouse:
    t = SourceTables(spark, folder)
    wh = (whs.bootstrap(spark, database, f"{shared_dir(spark)}/shoplens/{database}") if database
          else whs.new_warehouse(spark))
    whs.load_star_schema(wh, {name: t.table(name) for name in _STAR_SOURCES}, tables)
    return wh


def ingest_star_schema(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Load the four source tables as the star schema, collect statistics and
    report each loaded table's row count (tbl, rows).

    With a ``database`` name the tables are loaded there, and a rerun
    replaces them; without one each run makes a database of its own."""
    wh = _load(spark, folder, database=database)
    whs.collect_statistics(wh)
    return whs.row_counts(wh)


def table_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema and report the row count each table's statistics record."""
    return whs.table_statistics(_load(spark, folder))


def reload_purchase_partitions(spark: SparkSession, folder: str, year: int = 2024,
                               month: int = 12) -> DataFrame:
    """Reload one month of the fact table from de-duplicated purchases.

    Only the (region, category, yr, mn) partitions present in the reload
    input are replaced. Returns the row count per (yr, mn) after the reload.
    """
    wh = _load(spark, folder, [mt.FACT])
    purchases = SourceTables(spark, folder).purchases
    reload_rows = purchases.filter((F.col("yr") == year) & (F.col("mn") == month)).distinct()
    whs.overwrite_partitions(wh, mt.FACT, reload_rows)
    return wh.table(mt.FACT).groupBy("yr", "mn").agg(F.count(F.lit(1)).alias("rows"))


def merge_complete_pending(spark: SparkSession, folder: str,
                           as_of: str = "2024-12-31 12:00:00", days: int = 2) -> DataFrame:
    """Complete stale pending orders in the fact table; return the whole table after it."""
    wh = _load(spark, folder, [mt.FACT])
    mt.complete_stale_pending(wh, as_of, days)
    return wh.table(mt.FACT).select(*mt.PURCHASE_COLUMNS)


def watermark_log(spark: SparkSession, folder: str,
                  mark: str = "2024-12-31 12:00:00") -> DataFrame:
    """Create the load log from the recorded marks, append one mark per fact table."""
    wh = whs.new_warehouse(spark)
    mt.ensure_load_log(wh, SourceTables(spark, folder).load_marks)
    mt.log_marks(wh, mark)
    return wh.table(mt.LOAD_LOG)


def incremental_purchase_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append landed feed orders newer than the latest mark and not yet loaded."""
    t = SourceTables(spark, folder)
    wh = _load(spark, folder, [mt.FACT])
    mt.ensure_load_log(wh, t.load_marks)
    return mt.incremental_load(wh, t.purchase_feed)


def upsert_purchase_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Update re-sent orders, add new ones, set bad lines aside; return the whole fact table."""
    wh = _load(spark, folder, [mt.FACT])
    mt.upsert_feed(wh, SourceTables(spark, folder).purchase_feed)
    return wh.table(mt.FACT).select(*mt.PURCHASE_COLUMNS)


def repair_faulty_load(spark: SparkSession, folder: str) -> DataFrame:
    """Take the tables ``loaded_<dataset>`` as a load left them, repair them from ``source_lines``; return the orders."""
    wh, lines = whs.new_warehouse(spark), SourceTables(spark, folder).source_lines
    for dataset, table in quality.AUDITED_TABLES.items():
        source, partition_cols = schemas.STAR_SCHEMA[table]
        whs.write_table(wh, table, spark.read.schema(schemas.SOURCE_SCHEMAS[source]).parquet(f"{folder}/loaded_{dataset}.parquet"), partition_cols)
    repair.repair_load(wh, lines)
    return wh.table(mt.FACT).select(*mt.PURCHASE_COLUMNS)


def refresh_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Store the monthly summary, apply the landed feed, then bring the stored summary up to date."""
    wh, landed = _load(spark, folder, [mt.FACT]), SourceTables(spark, folder).purchase_feed
    summary.store(wh)
    mt.upsert_feed(wh, landed)
    summary.refresh(wh, landed.select("transaction_id"))
    return wh.table(summary.TABLE)


def order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary of order values for each month, then tell quantiles per month and year from these."""
    path = run_dir(spark, "order-values")
    sales.order_value_sketches(SourceTables(spark, folder).purchases).write.parquet(path)
    return sales.order_value_quantiles(spark.read.parquet(path))


def clustered_fact_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order history clustered by customer, product and time; report how few files a look-up opens."""
    path = run_dir(spark, "clustered-orders")
    layout.write_clustered(SourceTables(spark, folder).purchases, path)
    return layout.files_touched(spark, path)


def publish_bi_views(spark: SparkSession, folder: str, as_of: str = "2024-12-31 12:00:00") -> DataFrame:
    """Publish the views, complete stale pending orders, then report what the views show."""
    wh = _load(spark, folder, [mt.FACT, mt.SENSOR_FACT, "dim_customers"])
    views.publish(wh, as_of)
    mt.complete_stale_pending(wh, as_of)
    return views.view_totals(wh)


def nightly_maintenance(spark: SparkSession, folder: str,
                        as_of: str = "2024-12-31 12:00:00") -> DataFrame:
    """Load the star schema, then run the nightly maintenance on it."""
    wh = _load(spark, folder)
    return mt.nightly_maintenance(wh, as_of)


def stage_purchase_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging scan of the landed order lines."""
    return feed.stage_purchase_feed(SourceTables(spark, folder).purchase_feed)


def csv_export_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write purchases as CSV files with a header and read them back typed."""
    path = run_dir(spark, "csv-export")
    csv_io.csv_export(SourceTables(spark, folder).purchases, path)
    return csv_io.read_csv_export(spark, path, schemas.PURCHASES)


def dashboard_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dashboard document, write it as one JSON file, read it back."""
    t = SourceTables(spark, folder)
    return export.dashboard_json_export(t.purchases, t.customers, t.sensor_events,
                                        run_dir(spark, "dashboard"))


# DuckDB statements of what the jobs above return, over the source tables.

INGEST_STAR_SCHEMA_SQL = """
SELECT 'dim_customers' AS tbl, count(*) AS rows FROM customers
UNION ALL SELECT 'dim_products', count(*) FROM products
UNION ALL SELECT 'fact_transactions', count(*) FROM purchases
UNION ALL SELECT 'fact_sensor_events', count(*) FROM sensor_events
"""

TABLE_STATISTICS_SQL = """
SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'dim_products', count(*) FROM products
UNION ALL SELECT 'fact_transactions', count(*) FROM purchases
UNION ALL SELECT 'fact_sensor_events', count(*) FROM sensor_events
"""


def reload_purchase_partitions_sql(year: int = 2024, month: int = 12) -> str:
    same = " AND ".join(f"p.{c} IS NOT DISTINCT FROM q.{c}" for c in ("region", "category", "yr", "mn"))
    return f"""
WITH reload AS (SELECT DISTINCT * FROM purchases WHERE yr = {int(year)} AND mn = {int(month)}),
parts AS (SELECT DISTINCT region, category, yr, mn FROM reload),
kept AS (SELECT p.yr, p.mn FROM purchases p WHERE NOT EXISTS (SELECT 1 FROM parts q WHERE {same}))
SELECT yr, mn, count(*) AS rows
FROM (SELECT yr, mn FROM kept UNION ALL SELECT yr, mn FROM reload)
GROUP BY yr, mn
"""


RELOAD_PURCHASE_PARTITIONS_SQL = reload_purchase_partitions_sql()


def merge_complete_pending_sql(as_of: str = "2024-12-31 12:00:00", days: int = 2) -> str:
    cols = ", ".join(f"p.{c}" if c != "status" else
                     "CASE WHEN k.transaction_id IS NOT NULL THEN 'Completed' ELSE p.status END AS status"
                     for c in mt.PURCHASE_COLUMNS)
    return f"""
WITH k AS (SELECT DISTINCT transaction_id FROM purchases
           WHERE status = 'Pending' AND ts < TIMESTAMPTZ '{day_start(as_of, days)}+00'
             AND transaction_id IS NOT NULL)
SELECT {cols} FROM purchases p LEFT JOIN k ON p.transaction_id = k.transaction_id
"""


MERGE_COMPLETE_PENDING_SQL = merge_complete_pending_sql()


def watermark_log_sql(mark: str = "2024-12-31 12:00:00") -> str:
    return f"""
SELECT table_name, last_loaded_ts FROM load_marks
UNION ALL SELECT 'fact_transactions', TIMESTAMPTZ '{mark}+00'
UNION ALL SELECT 'fact_sensor_events', TIMESTAMPTZ '{mark}+00'
"""


WATERMARK_LOG_SQL = watermark_log_sql()

INCREMENTAL_PURCHASE_LOAD_SQL = f"""
WITH staged AS ({feed.STAGE_PURCHASE_FEED_SQL}),
parsed AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                         THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') END AS ts)
  FROM staged),
mark AS (SELECT max(last_loaded_ts) AS m FROM load_marks WHERE table_name = 'fact_transactions'),
fresh AS (
  SELECT parsed.* FROM parsed, mark
  WHERE transaction_id IS NOT NULL AND (mark.m IS NULL OR ts > mark.m)
    AND transaction_id NOT IN (SELECT transaction_id FROM purchases WHERE transaction_id IS NOT NULL)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY source_file, line_no) AS rn FROM fresh)
SELECT {", ".join(mt.PURCHASE_COLUMNS)} FROM ranked WHERE rn = 1
"""

_PLAIN = {"quantity": ("INTEGER", "-?[0-9]+"), "year": ("INTEGER", "-?[0-9]+"), "month": ("INTEGER", "-?[0-9]+"),
          "day": ("INTEGER", "-?[0-9]+"), "hour": ("INTEGER", "-?[0-9]+"),
          **dict.fromkeys(("unit_price", "discount", "total_amount"), ("DOUBLE", "-?[0-9]+(\\.[0-9]+)?"))}
_GOOD = " AND ".join(f"""("{c}" IS NULL OR (regexp_full_match("{c}", '{form}') AND TRY_CAST("{c}" AS {kind}) IS NOT NULL))"""
                     for c, (kind, form) in _PLAIN.items())

UPSERT_PURCHASE_FEED_SQL = f"""
WITH good AS (
  SELECT * FROM purchase_feed
  WHERE transaction_id IS NOT NULL AND {_GOOD}
    AND ("timestamp" IS NULL OR (regexp_full_match("timestamp", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                                 AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL))),
last AS (SELECT DISTINCT * FROM good QUALIFY rank() OVER (PARTITION BY transaction_id ORDER BY source_file DESC, line_no DESC) = 1)
SELECT p.* REPLACE (CASE WHEN l.transaction_id IS NULL THEN p.status ELSE l.status END AS status)
FROM purchases p LEFT JOIN last l ON p.transaction_id = l.transaction_id
UNION ALL
SELECT transaction_id, customer_id, product_id, category, region, city, CAST(quantity AS INTEGER), CAST(unit_price AS DOUBLE),
       CAST(discount AS DOUBLE), CAST(total_amount AS DOUBLE), payment_method, device_type, status, warehouse_id,
       CAST("timestamp" || '+00' AS TIMESTAMPTZ), CAST("year" AS INTEGER), CAST("month" AS INTEGER), CAST("day" AS INTEGER),
       CAST("hour" AS INTEGER)
FROM last WHERE transaction_id NOT IN (SELECT transaction_id FROM purchases WHERE transaction_id IS NOT NULL)
"""

_LINE_FIELDS = list(zip((f.name for f in schemas.PURCHASES.fields), (f.dataType.simpleString() for f in schemas.PURCHASES.fields)))
_LINE_FORMS = {
    "string": "f[{n}]",
    "int": "CASE WHEN regexp_full_match(f[{n}], '-?[0-9]+') THEN TRY_CAST(f[{n}] AS INTEGER) END",
    "double": "CASE WHEN regexp_full_match(f[{n}], '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(f[{n}] AS DOUBLE) END",
    "timestamp": "CASE WHEN regexp_full_match(f[{n}], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                 "THEN TRY_CAST(f[{n}] || '+00' AS TIMESTAMPTZ) END",
}

#: After the repair the orders are what their source lines say.
REPAIR_FAULTY_LOAD_SQL = f"""
WITH split AS (
  SELECT regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"?[^,]*|[^,]*)', 1) AS raw
  FROM source_lines WHERE dataset = 'transactions' AND line_no > 1 AND line <> ''),
parts AS (
  SELECT list_transform(raw, lambda x: nullif(CASE WHEN x[1] = '"' THEN regexp_replace(x[2:], '"("?)', '\\1', 'g') ELSE x END, '')) AS f
  FROM split)
SELECT {", ".join(_LINE_FORMS[kind].format(n=n) + f" AS {name}" for n, (name, kind) in enumerate(_LINE_FIELDS, 1))} FROM parts
"""

REFRESH_MONTHLY_SUMMARY_SQL = f"""
WITH after AS ({UPSERT_PURCHASE_FEED_SQL}) {sales.MONTHLY_SUMMARY_SQL.replace("FROM purchases", "FROM after")}
"""

PUBLISH_BI_VIEWS_SQL = f"""
WITH merged AS ({MERGE_COMPLETE_PENDING_SQL}), done AS (SELECT * FROM merged WHERE status = 'Completed')
SELECT 'monthly_summary' AS view_name, count(DISTINCT (yr, mn, region, category)) AS rows, count(transaction_id) AS orders FROM done
UNION ALL SELECT 'realtime_alerts', count(*), NULL FROM sensor_events WHERE is_alert
UNION ALL SELECT 'customer_360', (SELECT count(*) FROM customers), count(transaction_id)
FROM done WHERE customer_id IN (SELECT customer_id FROM customers)
"""

#: The nightly run reports the quality checks; the update it makes changes no check.
NIGHTLY_MAINTENANCE_SQL = quality.DATA_QUALITY_REPORT_SQL

STAGE_PURCHASE_FEED_SQL = feed.STAGE_PURCHASE_FEED_SQL

CSV_EXPORT_ROUNDTRIP_SQL = f"SELECT {', '.join(mt.PURCHASE_COLUMNS)} FROM purchases"
