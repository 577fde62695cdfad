"""Physical plans: no Python in any report, filters reach the scan, partitions are pruned."""

from __future__ import annotations

import datetime as dt
import inspect
import os

import pytest
from shoplens.plans import reports

REPORT_JOBS = [name for name, fn in inspect.getmembers(reports, inspect.isfunction)
               if fn.__module__ == reports.__name__ and not name.startswith("_")]


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_no_python_evaluation(spark, root, name):
    plan = executed(getattr(reports, name)(spark, os.path.join(root, "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan, (name, marker)


def test_completed_filter_is_pushed_into_the_scan(spark, root):
    plan = executed(reports.category_revenue(spark, os.path.join(root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Completed)]" in plan


def test_time_window_lower_bound_is_pushed_into_the_scan(spark, root):
    plan = executed(reports.revenue_5min_windows(spark, os.path.join(root, "sf0.001")))
    assert "GreaterThanOrEqual(ts,2024-12-30 00:00:00.0)" in plan


def test_warehouse_report_never_joins_raw_facts(spark, root):
    df = reports.warehouse_performance(spark, os.path.join(root, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join LeftOuter")
    below = plan[join_at:]
    # Both sides of the join are aggregates: the first operator under each
    # branch is an Aggregate (possibly behind a projection).
    assert below.count("Aggregate") >= 2
    assert "Join" not in below[len("Join LeftOuter"):]
