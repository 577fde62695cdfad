"""Row updates, the mark of a stopped first load, the stored summary and quantiles of order values."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from shoplens import schemas
from shoplens.operators import sales
from shoplens.plans import jobs
from tests.conftest import assert_same, duck, spark_rows
from tests.test_growth import order


def feed_of(spark, orders):
    names = dict(zip((f.name for f in schemas.PURCHASES.fields), schemas.FEED_ORDER_FIELDS))
    rows = []
    for line, one in enumerate(orders, 2):
        fields = {names[f.name]: None if v is None else str(v) for f, v in zip(schemas.PURCHASES.fields, one)}
        fields |= {"source_file": "f1", "line_no": line}
        rows.append(tuple(fields[f.name] for f in schemas.PURCHASE_FEED.fields))
    return spark.createDataFrame(rows, schemas.PURCHASE_FEED)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_quantiles_are_within_a_percentage_point(spark, root, data):
    folder = os.path.join(root, data)
    months = duck(folder).execute("SELECT yr, mn, total_amount FROM purchases WHERE status = 'Completed' AND total_amount IS NOT NULL").df()
    months = months.astype({"yr": "Int64", "mn": "Int64"}).fillna({"yr": -1, "mn": -1})
    found = jobs.order_value_quantiles(spark, folder).collect()
    assert len(found) == len(months.groupby(["yr", "mn"]))
    for r in found:
        yr, mn = (-1 if v is None else v for v in (r.yr, r.mn))
        year = months[months.yr == yr]
        month = year[year.mn == mn].total_amount
        assert r.orders == len(month)
        for values, share, estimate in [(month, .5, r.median_value), (month, .95, r.p95_value),
                                        (year.total_amount, .5, r.year_median_value), (year.total_amount, .95, r.year_p95_value)]:
            assert np.mean(values < estimate) <= share + .01 and np.mean(values <= estimate) >= share - .01


def test_summaries_combine_for_any_months(spark):
    tx = spark.createDataFrame([order(spark, str(n), mn=1 + n % 3, total_amount=float(n)) for n in range(300)], schemas.PURCHASES)
    some = sales.order_value_sketches(tx).filter("mn < 3")
    assert abs(sales.value_quantiles(some, [], {"middle": 0.5}).first().middle - 149) <= 3


def test_refreshed_summary_matches_sql(spark, root):
    folder = os.path.join(root, "sf0.001")
    assert_same(jobs.refresh_monthly_summary(spark, folder), duck(folder), jobs.REFRESH_MONTHLY_SUMMARY_SQL, ordered=False)
