"""The clustered order history keeps all rows and lets look-ups skip files."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from shoplens import schemas
from shoplens.plans import jobs, layout
from shoplens.sources.tables import SourceTables


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_lookups_by_any_column_open_few_files(spark, root, tmp_path, data):
    purchases, path = SourceTables(spark, os.path.join(root, data)).purchases, str(tmp_path / "orders")
    layout.write_clustered(purchases, path)
    stored = spark.read.parquet(path)
    assert stored.columns == purchases.columns and stored.count() == purchases.count()
    assert stored.exceptAll(purchases).isEmpty()
    files = [t for f in os.listdir(path) if f.endswith(".parquet") and (t := pq.read_table(f"{path}/{f}", columns=layout.COLUMNS)).num_rows]
    found = {r.column_name: r for r in layout.files_touched(spark, path).collect()}
    for column in layout.COLUMNS:
        each = [set(t[column].drop_null().to_pylist()) for t in files]
        spans = [(min(v), max(v)) for v in each if v]
        values = set().union(*each)
        want = sum(low <= v <= high for v in values for low, high in spans) / len(values)
        assert found[column].files == len(files) >= 16
        assert abs(found[column].avg_files_touched - want) < 1e-9 and 1 <= want <= len(files) / 2


def test_an_empty_history(spark, tmp_path):
    path = str(tmp_path / "none")
    layout.write_clustered(spark.createDataFrame([], schemas.PURCHASES), path)
    assert spark.read.schema(schemas.PURCHASES).parquet(path).count() == 0


def test_job_reports_each_column(spark, root):
    assert {r.column_name for r in jobs.clustered_fact_layout(spark, os.path.join(root, "sf0.001")).collect()} == set(layout.COLUMNS)
