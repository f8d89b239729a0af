"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd is taken from the
TEST_DATA_DIR environment variable."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from geotally.session import build_session


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="geotally-test-")
    session = build_session("local[4]", app_name="geotally-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(sql: str, tables_dir: str, tables: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    out = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(_norm(v) for v in r) for r in out), key=repr)


def assert_same_rows(df, sql: str, tables_dir: str, tables: list[str]) -> None:
    got = rows_of(df)
    want = duckdb_rows(sql, tables_dir, tables)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:5]
