"""Shared fixtures: a local Spark session, the test-table folders and a DuckDB connection
over the same tables for the SQL statements of expected results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time

import duckdb
import pytest

os.environ["TZ"] = "UTC"
time.tzset()

INPUT_TABLES = ("race_results", "results_landing", "country_codes")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="racelake-tests-"))
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    """A comparable form of a cell: numbers to 9 significant digits, times as naive UTC text."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float, decimal.Decimal)):
        x = float(value)
        if math.isnan(x):
            return "NaN"
        return float(f"{x:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def normalised_rows(rows) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False):
    """The DataFrame holds the same bag of rows as the SQL result, column by column."""
    columns = df.columns
    got = [tuple(r) for r in df.collect()]
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in columns], (rel.columns, columns)
    want = rel.fetchall()
    if ordered:
        got_n = [tuple(normalise(v) for v in r) for r in got]
        want_n = [tuple(normalise(v) for v in r) for r in want]
    else:
        got_n, want_n = normalised_rows(got), normalised_rows(want)
    assert len(got_n) == len(want_n), f"{len(got_n)} rows, expected {len(want_n)}"
    for i, (a, b) in enumerate(zip(got_n, want_n)):
        assert a == b, f"row {i}: got {a}, expected {b}"
