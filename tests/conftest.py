"""Shared fixtures: one local Spark session, DuckDB over the same tables."""

from __future__ import annotations

import math
import tempfile
import os
import datetime as dt

import duckdb
import pytest

from shoplens.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "shoplens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-tests-"))
    yield session


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


SOURCE_NAMES = ["customers", "products", "purchases", "sensor_events", "load_marks", "purchase_feed", "order_lines", "source_lines"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each source table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2 ** 53 else ("int", v)
    if v is None:
        return ("null",)
    if isinstance(v, (list, tuple)):
        return ("seq", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("val", v)


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, ordered=True):
    """The DataFrame and the SQL return the same rows (in order if ``ordered``)."""
    got, want = spark_rows(df), duck_rows(con, sql)
    cols = [c.lower() for c in df.columns]
    want_cols = [d[0].lower() for d in con.execute(sql).description]
    assert cols == want_cols, (cols, want_cols)
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i}: spark {a} != sql {b}"
