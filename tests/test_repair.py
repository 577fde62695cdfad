"""Typed rows of source lines, and tables that a faulty load left behind."""

from __future__ import annotations

import csv
import os

import pyarrow.parquet as pq
import pytest

from shoplens import schemas
from shoplens.plans import jobs
from shoplens.sources.lines import fields, typed_rows
from tests.conftest import assert_same, duck


def lines_of(spark, **datasets):
    rows = [(f"{name}.csv", n, name, line) for name, lines in datasets.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, schemas.SOURCE_LINES)


def test_fields_are_split_as_csv_readers_do(spark, root):
    odd = ["", ",", ",a", "a,", '"a,b",c', '"say ""hi""",x', '""', '"""",y', 'a "b" c,d', '"cut, off', 'x,"' + 'long ""word"", ' * 50_000 + '",z', "  a , b "]
    lines = odd + [line for line in pq.read_table(os.path.join(root, "sf0.1", "source_lines.parquet"))["line"].to_pylist() if '"' in line]
    got = spark.createDataFrame(list(enumerate(lines)), "n int, line string").select("n", fields("line").alias("f")).collect()
    csv.field_size_limit(10 ** 7)
    assert len(lines) > len(odd) and {r.n: r.f for r in got} == {n: next(csv.reader([line]), [""]) or [""] for n, line in enumerate(lines)}


def test_only_plain_values_count(spark):
    good = "C1, Ann ,a@b.c,30,Female,Asia,Tokyo,New,8.5,2023-03-04"
    bad = ["C2,Bo,,3.0,,,,,NaN,2023-02-30", "C3,Cy,,\" 37\",,,,,\"12,50\",04/03/2023", "C4,Di", good + ",more", ""]
    rows = [tuple(r) for r in typed_rows(lines_of(spark, customers=["customer_id,name", good, *bad]), schemas.CUSTOMERS).collect()]
    nothing = (None,) * 8
    assert rows[1:4] == [("C2", "Bo", *nothing), ("C3", "Cy", *nothing), ("C4", "Di", *nothing)]
    assert rows[0] == rows[4] and rows[0][1] == " Ann " and rows[0][3] == 30 and str(rows[0][9]) == "2023-03-04" and len(rows) == 5
    flags = typed_rows(lines_of(spark, s=["h", *(f"E,,,,,,{flag}" for flag in ("True", "False", "maybe", "true"))]), schemas.SENSOR_EVENTS)
    assert [r.is_alert for r in flags.collect()] == [True, False, None, None]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_repaired_orders_match_sql(spark, root, data):
    folder = os.path.join(root, data)
    assert_same(jobs.repair_faulty_load(spark, folder), duck(folder), jobs.REPAIR_FAULTY_LOAD_SQL, ordered=False)
