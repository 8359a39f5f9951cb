"""Shared fixtures: one local Spark session, the test-data folder and DuckDB views over it."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from seismine.session import build_session

TABLES = [
    "quake_lines", "quake_feed", "run_times", "rule_files", "cluster_configs", "run_datasets", "feed_files",
    "mirror_feed",
    "events", "lineitem", "orders", "part",
]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="seismine-test-")
    session = build_session(
        app_name="seismine-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if hasattr(v, "__len__") and not isinstance(v, str):
        return tuple(_norm_value(x) for x in v)
    return v


def rows_of(pdf) -> Counter:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return Counter(tuple(_norm_value(v) for v in row) for row in pdf.values.tolist())


def assert_same_rows(df, con, sql: str, ordered: bool = False):
    """The DataFrame and the SQL give the same columns and the same multiset of rows."""
    got = df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    g, w = rows_of(got), rows_of(want)
    assert g == w, f"only in Spark: {list((g - w).elements())[:3]}; only in SQL: {list((w - g).elements())[:3]}"
    if ordered:
        assert [tuple(map(_norm_value, r)) for r in got.astype(object).values.tolist()] == [
            tuple(map(_norm_value, r)) for r in want.astype(object).values.tolist()
        ]
