"""CSV staging scans and bucketed star-schema tables, on rows built here."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from shoplens.sources import csv_io


def test_staging_scan_binds_by_position_and_nulls_bad_numbers(spark, tmp_path):
    # A made-up landed transactions file whose header uses the file's own names.
    header = ("transaction_id,customer_id,product_id,category,region,city,quantity,unit_price,"
              "discount,total_amount,payment_method,device_type,status,warehouse_id,"
              "timestamp,year,month,day,hour")
    lines = [header,
             'T1,C1,P1,Books,Europe,"Zürich, CH",2,10.5,0.1,21.0,PayPal,Mobile,Completed ,WH-001,'
             '2024-03-01 10:00:00,2024,3,1,10',
             "T2,C2,P2,Books,Europe,Lyon,two,12,50,NaN,PayPal,Mobile,Pending,WH-001,"
             "2024-03-01 11:00:00,2024,3,1,11"]
    path = tmp_path / "landing"
    path.mkdir()
    (path / "transactions.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = {r["transaction_id"]: r for r in
            csv_io.csv_staging_scan(spark, str(path), "purchases").collect()}
    assert rows["T1"]["city"] == "Zürich, CH"
    assert rows["T1"]["status"] == "Completed "
    assert rows["T1"]["ts"] == "2024-03-01 10:00:00" and rows["T1"]["hr"] == 10
    assert rows["T2"]["quantity"] is None


def test_csv_export_quotes_the_standard_way(spark, tmp_path):
    # Made-up text with a comma, quotes, a line break, padding and a null.
    df = spark.createDataFrame([("a,b", 'say "hi"', "two\nlines", " pad ", None)],
                               "c1 string, c2 string, c3 string, c4 string, c5 string")
    path = str(tmp_path / "out")
    csv_io.csv_export(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert '"a,b"' in text and '"say ""hi"""' in text
    back = csv_io.read_csv_export(spark, path, df.schema).collect()
    assert [tuple(r) for r in back] == [("a,b", 'say "hi"', "two\nlines", " pad ", None)]


def test_a_large_export_is_cut_into_files_of_bounded_size(spark, tmp_path):
    path = str(tmp_path / "many")
    df = spark.range(0, 25, 1, 1).select("id", F.concat(F.lit("a\n"), F.col("id").cast("string")).alias("text"))
    csv_io.csv_export(df, path, rows_per_file=10)
    assert len(list((tmp_path / "many").glob("part-*"))) == 3
    assert sorted(csv_io.read_csv_export(spark, path, df.schema).collect()) == df.collect()
