"""Shared fixtures: one local Spark session, DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from churnlift.session import build_session
from churnlift.sources.tables import ALL_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="churnlift-tests-")
    session = build_session(master="local[4]", shuffle_partitions=8,
                            checkpoint_dir=os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return scale_dir("sf0.01")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ALL_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_sf(sf_dir):
    return duck(sf_dir)


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    return value


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9,
                     abs_tol: float = 1e-9) -> None:
    """Compare two row lists as multisets, floats within a tolerance."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"

    def key(row):
        return tuple((0, "") if v is None else (1, str(_norm(v))) for v in row)

    a_sorted = sorted(actual, key=key)
    e_sorted = sorted(expected, key=key)
    for a_row, e_row in zip(a_sorted, e_sorted):
        assert len(a_row) == len(e_row)
        for a, e in zip(a_row, e_row):
            if isinstance(a, float) or isinstance(e, float):
                assert a is not None and e is not None, f"{a_row} vs {e_row}"
                assert math.isclose(float(a), float(e), rel_tol=rel, abs_tol=abs_tol), \
                    f"{a_row} vs {e_row}"
            else:
                assert a == e, f"{a_row} vs {e_row}"


def compare_with_sql(df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    expected = result.fetchall()
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    actual = rows_of_spark(df)
    assert_same_rows(actual, expected, rel=rel, abs_tol=abs_tol)
