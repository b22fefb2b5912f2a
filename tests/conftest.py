"""Shared fixtures: one local Spark session, the input table folders, a DuckDB twin."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["restaurants", "weather", "geocode_replies", "restaurant_csv"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("geoenrich-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="geoenrich-tests-"))
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each input table registered as a view of its name."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _is_float(v) -> bool:
    return isinstance(v, float)


def _split(row):
    """(exact part, float part) of a row; NaN and signed zero are normalised."""
    exact, floats = [], []
    for v in row:
        if _is_float(v):
            if math.isnan(v):
                exact.append("NaN")
            else:
                exact.append("<f>")
                floats.append(0.0 if v == 0 else v)
        elif isinstance(v, (list, tuple)):
            exact.append(tuple(v))
        else:
            exact.append(v)
    return tuple(exact), tuple(floats)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-9, abs_tol: float = 1e-6):
    """Multiset equality of two row lists; floats compared with a tolerance."""
    assert len(spark_rows) == len(duck_rows), f"{len(spark_rows)} rows, expected {len(duck_rows)}"
    groups_a: dict = {}
    groups_b: dict = {}
    for r in spark_rows:
        k, f = _split(r)
        groups_a.setdefault(k, []).append(f)
    for r in duck_rows:
        k, f = _split(r)
        groups_b.setdefault(k, []).append(f)
    missing = [k for k in groups_b if k not in groups_a or len(groups_a[k]) != len(groups_b[k])]
    extra = [k for k in groups_a if k not in groups_b]
    assert not missing and not extra, f"e.g. missing {missing[:3]} extra {extra[:3]}"
    for k, fb in groups_b.items():
        fa = sorted(groups_a[k])
        fb = sorted(fb)
        for x, y in zip(fa, fb):
            for u, v in zip(x, y):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol), (k, x, y)


def compare_with_sql(df, tables_dir: str, sql: str):
    expected = duck(tables_dir).sql(sql).fetchall()
    actual = rows_of(df)
    assert [f.name for f in df.schema.fields] == list(duck(tables_dir).sql(sql).columns)
    assert_same_rows(actual, expected)
