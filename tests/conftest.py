"""Shared fixtures: one local session per test run and DuckDB views of the input tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets is taken from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("label_names", "posts", "post_messages", "score_requests", "predictions", "http_requests", "metric_samples")
TEXT_TABLES = ("documents", "pages")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="emolens-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("emolens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``tables_dir`` as a view, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES + TEXT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def normalize(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return value
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(records, digits: int = 6) -> list[tuple]:
    return sorted((tuple(normalize(v, digits) for v in r) for r in records), key=repr)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con, sql: str):
    """The DataFrame and the SQL result hold the same rows (as multisets; floats to 1e-6 relative)."""
    got_raw, want_raw = spark_df.collect(), con.execute(sql).fetchall()
    assert len(got_raw) == len(want_raw), (len(got_raw), len(want_raw))
    got, want = rows_of(got_raw), rows_of(want_raw)
    if got == want:
        return
    # Rounding to 6 places can split values lying on a boundary: pair rows by
    # their non-float values, then compare the floats with a relative tolerance.
    def key(r):
        return repr(tuple(None if isinstance(v, float) else normalize(v) for v in r))

    def floats(r):
        return tuple(v for v in (normalize(x, 12) for x in r) if isinstance(v, float))

    groups: dict = {}
    for r in got_raw:
        groups.setdefault(key(r), [[], []])[0].append(r)
    for r in want_raw:
        groups.setdefault(key(r), [[], []])[1].append(r)
    for k, (g, w) in groups.items():
        assert len(g) == len(w), k
        for a, b in zip(sorted(g, key=floats), sorted(w, key=floats)):
            assert close(tuple(normalize(v, 12) for v in a), tuple(normalize(v, 12) for v in b)), (a, b)
