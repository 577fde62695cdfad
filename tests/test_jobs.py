"""Jobs that write tables and files: results, reruns and round trips.

Loading the partitioned fact table writes one folder per region, category
and month, so each test loads once and checks several things on it.
"""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from shoplens.operators import dashboard
from shoplens.plans import export, jobs
from shoplens.sources.tables import SourceTables
from tests.conftest import assert_same, duck


@pytest.fixture(scope="module")
def folder(root, tmp_path_factory):
    """A small copy of the dirty tables: purchases of three months plus every
    row with a null calendar part or time, the other tables whole."""
    src = os.path.join(root, "odd")
    out = tmp_path_factory.mktemp("small-odd")
    for name in ("customers", "products", "purchases", "sensor_events", "load_marks",
                 "purchase_feed"):
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        if name in ("purchases", "sensor_events"):
            yr, mn = pc.fill_null(table["yr"], -1), pc.fill_null(table["mn"], -1)
            keep = pc.or_(
                pc.or_(pc.and_(pc.equal(yr, 2024), pc.greater_equal(mn, 11)),
                       pc.and_(pc.equal(yr, 2023), pc.equal(mn, 12))),
                pc.or_(pc.equal(yr, -1), pc.equal(mn, -1)))
            keep = pc.or_(keep, pc.is_null(table["ts"]))
            table = table.filter(keep)
        pq.write_table(table, os.path.join(out, f"{name}.parquet"))
    return str(out)


@pytest.fixture(scope="module")
def tables(spark, folder):
    return SourceTables(spark, folder)


def _same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_partition_reload_replaces_only_its_partitions(spark, folder, tables):
    df = jobs.reload_purchase_partitions(spark, folder)
    assert_same(df, duck(folder), jobs.RELOAD_PURCHASE_PARTITIONS_SQL, ordered=False)


def test_nightly_maintenance_reports_quality_and_logs_marks(spark, folder):
    assert_same(jobs.nightly_maintenance(spark, folder), duck(folder),
                jobs.NIGHTLY_MAINTENANCE_SQL, ordered=True)
    for view in ("monthly_summary", "realtime_alerts", "customer_360"):
        assert spark.catalog.tableExists(view)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_light_jobs_match_sql(spark, root, dataset):
    folder = os.path.join(root, dataset)
    for job, sql in [(jobs.watermark_log, jobs.WATERMARK_LOG_SQL),
                     (jobs.stage_purchase_feed, jobs.STAGE_PURCHASE_FEED_SQL),
                     (jobs.csv_export_roundtrip, jobs.CSV_EXPORT_ROUNDTRIP_SQL)]:
        assert_same(job(spark, folder), duck(folder), sql, ordered=False)


def test_csv_round_trip_keeps_every_row(spark, folder, tables):
    _same_multiset(jobs.csv_export_roundtrip(spark, folder), tables.purchases)


def test_dashboard_document_holds_every_section_in_order(spark, folder, tables):
    doc = jobs.dashboard_json_export(spark, folder).collect()
    assert len(doc) == 1
    row = doc[0]
    assert tuple(row["kpis"]) == tuple(
        dashboard.dash_kpis(tables.purchases, tables.sensor_events).collect()[0])
    for name, (builder, _, _) in export.SECTIONS.items():
        want = [tuple(r) for r in builder(tables.purchases, tables.customers,
                                          tables.sensor_events).collect()]
        assert [tuple(r) for r in row[name]] == want, name


def test_dashboard_json_keeps_nulls_and_two_place_money(spark, tables):
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "doc-test-" + os.urandom(4).hex())
    export.write_document(
        export.build_document(tables.purchases, tables.customers, tables.sensor_events), path)
    local = path.replace("file:", "")
    files = [f for f in os.listdir(local) if f.endswith(".json")]
    assert len(files) == 1
    text = open(os.path.join(local, files[0]), encoding="utf-8").read()
    assert '"month":null' in text
    assert "E7" not in text and "E8" not in text
