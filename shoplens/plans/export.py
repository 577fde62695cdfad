"""The dashboard document: KPIs plus twelve record lists, as one JSON file.

Each section is a small aggregate (one row per month, category, hour …).
It is folded into one array column with ``collect_list`` of (position,
record) structs, sorted by position, so the array keeps the section's row
order. The thirteen one-row results are put side by side, written as a
single JSON document and read back with a fixed schema. Money is written
as a two-place decimal so the file shows ``217783876.97`` rather than an
exponent, and null fields are written as null rather than left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions import measures as m
from shoplens.functions.rules import DISCOUNT_BANDS, discount_band
from shoplens.operators import dashboard as d
from shoplens.operators.customers import per_customer


def _asc(c):
    return F.col(c).asc_nulls_first()


def _top(c):
    return [F.col("revenue").desc_nulls_last(), _asc(c)]


def _band_order():
    return [F.array_position(F.array(*[F.lit(b) for b in DISCOUNT_BANDS]), F.col("bucket"))]


#: Section name -> (builder, record order, money fields), in document order.
#: The record order is a function, as Columns need a running session.
SECTIONS = {
    "monthly": (lambda tx, cust, sens: d.dash_monthly(tx), lambda: [_asc("month")], ["revenue"]),
    "categories": (lambda tx, cust, sens: d.dash_categories(tx), lambda: _top("category"), ["revenue"]),
    "regions": (lambda tx, cust, sens: d.dash_regions(tx), lambda: _top("region"), ["revenue"]),
    "payment": (lambda tx, cust, sens: d.dash_payment(tx), lambda: _top("method"), ["revenue"]),
    "devices": (lambda tx, cust, sens: d.dash_devices(tx), lambda: [_asc("device")], ["revenue"]),
    "hourly": (lambda tx, cust, sens: d.dash_hourly(tx), lambda: [_asc("hour")], ["revenue"]),
    "status": (lambda tx, cust, sens: d.dash_status(tx), lambda: [_asc("status")], ["value"]),
    "sensor_summary": (lambda tx, cust, sens: d.dash_sensor_summary(sens), lambda: [_asc("type")], []),
    "warehouse_alerts": (lambda tx, cust, sens: d.dash_warehouse_alerts(sens),
                         lambda: [_asc("warehouse"), _asc("sensor_type")], []),
    "warehouses": (lambda tx, cust, sens: d.dash_warehouses(tx), lambda: _top("warehouse"), ["revenue"]),
    "segments": (lambda tx, cust, sens: d.dash_segments(tx, cust), lambda: [_asc("segment")], ["revenue"]),
    "discount_buckets": (lambda tx, cust, sens: d.dash_discount_buckets(tx), _band_order,
                         ["revenue"]),
}

KPI_MONEY = ["total_revenue", "aov"]


def _money_as_decimal(df: DataFrame, money: list[str]) -> list:
    return [F.col(c).cast("decimal(20,2)").alias(c) if c in money else F.col(c)
            for c in df.columns]


def _as_array(section: DataFrame, order: list, name: str, money: list[str]) -> DataFrame:
    """Fold an aggregated section into one row holding its records in order.

    The position of each record comes from a window over the section, which
    has one row per label, so the single-partition window is small.
    """
    ranked = section.withColumn("_pos", F.row_number().over(Window.orderBy(*order())))
    record = F.struct(*_money_as_decimal(section, money))
    folded = ranked.agg(F.sort_array(F.collect_list(F.struct(F.col("_pos"), record.alias("r"))))
                        .alias("_items"))
    return folded.select(F.transform("_items", lambda item: item["r"]).alias(name))


#: Grouping keys of the one-pass purchases aggregate, in grouping-id bit order.
_PURCHASE_KEYS = ["month", "category", "region", "payment_method", "device_type", "hr", "status",
                  "warehouse_id", "bucket"]


def _gid(keys: list[str], kept: list[str]) -> int:
    """Spark's grouping id of a grouping set: one bit per key, set when not grouped."""
    return sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in kept)


def _purchase_aggregate(tx: DataFrame) -> DataFrame:
    """Every purchases-based section in one scan: one grouping set per section.

    Completed measures are conditional aggregates, so the status section
    (all rows) shares the pass. The result has one row per label of each
    section, so it is small whatever the size of the table.
    """
    done = F.col("status") == m.COMPLETED
    keyed = tx.select(d.month_label().alias("month"), "category", "region", "payment_method",
                      "device_type", "hr", "status", "warehouse_id",
                      discount_band().alias("bucket"),
                      done.alias("_done"), m.units("total_amount").alias("_c"), "quantity")
    sets = [[k] for k in _PURCHASE_KEYS] + [[]]
    return (keyed.groupingSets(sets, *_PURCHASE_KEYS)
            .agg(F.grouping_id().alias("_gid"),
                 F.sum(F.when(F.col("_done"), F.col("_c"))).alias("_cents"),
                 F.count_if(F.col("_done")).alias("_rows"),
                 F.sum(F.when(F.col("_done"), F.col("quantity"))).cast("long").alias("_units"),
                 F.sum("_c").alias("_cents_all"),
                 F.count(F.lit(1)).alias("_rows_all"),
                 F.count_if(F.col("status") == "Refunded").alias("_refunds")))


def _set(agg: DataFrame, keys: list[str], kept: list[str]) -> DataFrame:
    return agg.filter(F.col("_gid") == _gid(keys, kept))


def _completed_set(agg: DataFrame, key: str) -> DataFrame:
    return _set(agg, _PURCHASE_KEYS, [key]).filter(F.col("_rows") > 0)


_SENSOR_KEYS = ["warehouse_id", "sensor_type"]


def _sensor_aggregate(sens: DataFrame) -> DataFrame:
    value = m.units("value", m.READING_SCALE)
    return (sens.groupingSets([["sensor_type"], ["warehouse_id", "sensor_type"], []], *_SENSOR_KEYS)
            .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("total"),
                 m.count_true("is_alert").alias("alerts"),
                 F.sum(value).alias("_sum"), F.count(value).alias("_n")))


def _saved(df: DataFrame) -> DataFrame:
    """Keep a small aggregate for reuse by every section.

    It has one row per label, so it fits in memory anywhere; a lost
    executor recomputes it from its one-stage lineage.
    """
    return df.cache()


def _sections(tx: DataFrame, cust: DataFrame, sens: DataFrame) -> dict[str, DataFrame]:
    """Each section's rows, derived from the two one-pass aggregates.

    Both aggregates are cached: the sections then read the small saved
    result instead of each pushing its own filter into a fresh scan of the
    fact table.
    """
    agg = _saved(_purchase_aggregate(tx))
    revenue = m.as_amount(F.col("_cents")).alias("revenue")

    def by(key, name, *extra):
        return _completed_set(agg, key).select(F.col(key).alias(name), *extra)

    buyers = per_customer(tx)
    segments = (buyers.join(cust.select("customer_id", "segment"), "customer_id")
                .groupBy("segment").agg(F.sum("_cents").alias("_cents"),
                                        F.sum("_rows").alias("orders"))
                .select("segment", revenue, "orders"))
    bands = _completed_set(agg, "bucket")
    band_list = F.array(*[F.struct(F.lit(b).alias("bucket")) for b in DISCOUNT_BANDS])
    all_bands = agg.sparkSession.range(1).select(F.inline(band_list))
    discount = (all_bands.join(bands.select("bucket", "_rows", "_cents"), "bucket", "left")
                .select("bucket", F.coalesce(F.col("_rows"), F.lit(0).cast("long")).alias("orders"),
                        F.coalesce(m.as_amount(F.col("_cents")), F.lit(0.0)).alias("revenue")))
    sensor = _saved(_sensor_aggregate(sens))
    sensor_summary = (_set(sensor, _SENSOR_KEYS, ["sensor_type"])
                      .select(F.col("sensor_type").alias("type"), "total", "alerts",
                              m.rounded_quotient(F.col("_sum"), F.col("_n"), 2, num_scale=3)
                              .alias("avg_val")))
    warehouse_alerts = (_set(sensor, _SENSOR_KEYS, _SENSOR_KEYS)
                        .select(F.col("warehouse_id").alias("warehouse"), "sensor_type",
                                "total", "alerts"))
    totals = _set(agg, _PURCHASE_KEYS, [])
    alerts = _set(sensor, _SENSOR_KEYS, []).select(F.col("alerts").alias("total_alerts"))
    # One-row global aggregates side by side.
    kpis = (totals.crossJoin(buyers.agg(F.count(F.lit(1)).alias("unique_customers")))
            .crossJoin(alerts)
            .select(m.as_amount(F.col("_cents")).alias("total_revenue"),
                    F.col("_rows").alias("total_orders"), "unique_customers",
                    m.rounded_quotient(F.col("_cents"), F.col("_rows"), 2, num_scale=2).alias("aov"),
                    F.col("_units").alias("units_sold"), F.col("_refunds").alias("refunds"),
                    "total_alerts"))
    return {
        "_cached": [agg, sensor],
        "kpis": kpis,
        "monthly": by("month", "month", revenue, F.col("_rows").alias("orders")),
        "categories": by("category", "category", revenue, F.col("_rows").alias("orders"),
                         F.col("_units").alias("units")),
        "regions": by("region", "region", revenue, F.col("_rows").alias("orders")),
        "payment": by("payment_method", "method", revenue, F.col("_rows").alias("orders")),
        "devices": by("device_type", "device", F.col("_rows").alias("orders"), revenue),
        "hourly": by("hr", "hour", F.col("_rows").alias("orders"), revenue),
        "status": _set(agg, _PURCHASE_KEYS, ["status"]).select(
            "status", F.col("_rows_all").alias("count"),
            m.as_amount(F.col("_cents_all")).alias("value")),
        "sensor_summary": sensor_summary,
        "warehouse_alerts": warehouse_alerts,
        "warehouses": by("warehouse_id", "warehouse", revenue, F.col("_rows").alias("orders")),
        "segments": segments,
        "discount_buckets": discount,
    }


def build_document(tx: DataFrame, cust: DataFrame, sens: DataFrame,
                   sections: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row: ``kpis`` struct and one array of records per section.

    The purchases are scanned once for all their label sections (grouping
    sets) and once per customer for buyers and segments; the readings once
    for theirs. The sections only filter and reshape small saved aggregates.
    """
    sections = sections or _sections(tx, cust, sens)
    kpis = sections["kpis"]
    doc = kpis.select(F.struct(*_money_as_decimal(kpis, KPI_MONEY)).alias("kpis"))
    for name, (_, order, money) in SECTIONS.items():
        # Every side is a global aggregate of exactly one row.
        doc = doc.crossJoin(_as_array(sections[name], order, name, money))
    return doc


def _as_read_back(dtype: T.DataType) -> T.DataType:
    """The type a field has once read back: money decimals become doubles."""
    if isinstance(dtype, T.DecimalType):
        return T.DoubleType()
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _as_read_back(f.dataType), True)
                             for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_as_read_back(dtype.elementType), True)
    return dtype


def document_schema(doc: DataFrame) -> T.StructType:
    """Schema of the document as read back: the sections' own column types."""
    return _as_read_back(doc.schema)


def write_document(doc: DataFrame, path: str) -> None:
    """Write the one-row document as a single JSON file in a new folder."""
    (doc.coalesce(1).write.mode("errorifexists")
     .option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path))


def read_document(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def dashboard_json_export(tx: DataFrame, cust: DataFrame, sens: DataFrame,
                          path: str) -> DataFrame:
    """Build, write and read back the dashboard document."""
    sections = _sections(tx, cust, sens)
    doc = build_document(tx, cust, sens, sections)
    write_document(doc, path)
    for cached in sections.pop("_cached"):
        cached.unpersist()
    return read_document(tx.sparkSession, path, document_schema(doc))
