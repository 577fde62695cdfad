"""Data-quality checks over the facts.

Each check counts offending rows; repeated rows count each time and a
comparison with a null is never a violation. The three single-table checks
on purchases share one scan. The orphan check first counts purchases per
customer id (partial aggregation absorbs the hot customer) and then anti-
joins those counts to the customers, so no raw order row is shuffled to the
join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.clock import as_of_text

#: Check names in report order, exactly as the report prints them.
CHECKS = [
    "Null transaction_ids",
    "Negative amounts",
    "Future timestamps",
    "Orphaned transactions",
    "Sensor out-of-range CO2",
]


def data_quality_report(tx: DataFrame, cust: DataFrame, sens: DataFrame,
                        as_of="2024-12-31 12:00:00") -> DataFrame:
    """Five rows: each check's name and its number of offending rows.

    The four purchases checks come from one scan: rows are counted per
    customer id (combined map-side, so the hot customer costs one row per
    task), that small result is left-joined to the customers once, and the
    counts are summed, with unmatched ids counted as orphans.
    """
    as_of_ts = F.lit(as_of_text(as_of)).cast("timestamp")
    per_id = tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("transaction_id").isNull()).alias("_null_ids"),
        F.count_if(F.col("total_amount") < 0).alias("_negative"),
        F.count_if(F.col("ts") > as_of_ts).alias("_future"))
    known = cust.select("customer_id").distinct().withColumn("_known", F.lit(True))
    checked = per_id.join(known, "customer_id", "left")
    zero = F.lit(0).cast("long")
    totals = checked.agg(
        F.coalesce(F.sum("_null_ids"), zero).alias("c0"),
        F.coalesce(F.sum("_negative"), zero).alias("c1"),
        F.coalesce(F.sum("_future"), zero).alias("c2"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_rows"))), zero).alias("c3"))
    co2 = sens.agg(F.count_if((F.col("sensor_type") == "CO2") & (F.col("value") < 0)).alias("c4"))
    # Two one-row aggregates side by side, then one row per check.
    both = totals.crossJoin(co2)
    pairs = ", ".join(f"'{name}', c{i}" for i, name in enumerate(CHECKS))
    return both.selectExpr(f"stack({len(CHECKS)}, {pairs}) AS (check_name, bad_rows)")


def data_quality_report_sql(as_of="2024-12-31 12:00:00") -> str:
    ts = as_of_text(as_of)
    return f"""
SELECT * FROM (VALUES
  (0, 'Null transaction_ids', (SELECT count(*) FROM purchases WHERE transaction_id IS NULL)),
  (1, 'Negative amounts', (SELECT count(*) FROM purchases WHERE total_amount < 0)),
  (2, 'Future timestamps', (SELECT count(*) FROM purchases WHERE ts > TIMESTAMPTZ '{ts}+00')),
  (3, 'Orphaned transactions', (SELECT count(*) FROM purchases p
                                WHERE p.customer_id IS NULL
                                   OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = p.customer_id))),
  (4, 'Sensor out-of-range CO2', (SELECT count(*) FROM sensor_events WHERE sensor_type = 'CO2' AND value < 0))
) t(pos, check_name, bad_rows) ORDER BY pos
"""


DATA_QUALITY_REPORT_SQL = "SELECT check_name, bad_rows FROM (" + data_quality_report_sql() + ")"


#: Loaded table of each source dataset.
AUDITED_TABLES = {"customers": "dim_customers", "products": "dim_products",
                  "transactions": "fact_transactions", "sensor_events": "fact_sensor_events"}


def row_count_audit(source_lines: DataFrame, loaded: dict[str, DataFrame]) -> DataFrame:
    """Rows of each loaded table against the lines of its source files, matched by id.

    ``loaded`` maps a dataset to its table, whose first column is the id; in a
    line the id is the first field, an empty one being null. Lines count
    unless they are a file's header or empty. A table is flagged if an id was
    loaded less or more often than it was staged, even where totals agree.
    Both sides are counted per id before they meet, which combines repeats of
    one id, null included, inside each task.
    """
    line = F.col("line")
    quoted = F.regexp_replace(F.regexp_extract(line, r'(?s)^"((?:[^"]|"")*)"', 1), '""', '"')
    first = F.when(line.startswith('"'), quoted).otherwise(F.regexp_extract(line, r"(?s)^[^,]*", 0))
    counts = (source_lines.filter((F.col("line_no") > 1) & (line != ""))
              .select("dataset", F.nullif(first, F.lit("")).alias("id"), F.lit(1).alias("staged"), F.lit(0).alias("loaded")))
    for dataset, table in loaded.items():
        rows = table.select(F.lit(dataset).alias("dataset"), F.col(table.columns[0]).alias("id"))
        counts = counts.unionByName(rows.withColumns({"staged": F.lit(0), "loaded": F.lit(1)}))
    names = source_lines.sparkSession.createDataFrame(list(AUDITED_TABLES.items()), "dataset string, tbl string")
    per_id = counts.groupBy("dataset", "id").agg(F.sum("staged").alias("staged"), F.sum("loaded").alias("loaded"))
    gap = F.col("staged") - F.col("loaded")
    totals = per_id.groupBy("dataset").agg(
        F.sum("staged").alias("staged_rows"), F.sum("loaded").alias("loaded_rows"),
        F.sum(F.greatest(gap, F.lit(0))).alias("lost_rows"), F.sum(F.greatest(-gap, F.lit(0))).alias("duplicated_rows"))
    return (names.join(totals, "dataset", "left").fillna(0)
            .select("tbl", "staged_rows", "loaded_rows", "lost_rows", "duplicated_rows",
                    ((F.col("lost_rows") > 0) | (F.col("duplicated_rows") > 0)).alias("flagged")))
