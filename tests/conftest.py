"""Shared fixtures: one local session per test run and the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cataloglab.session import DEFAULT_CONF, ensure_checkpoint_dir


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("cataloglab-tests")
               .config("spark.sql.shuffle.partitions", "8"))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def row_key(row):
    return tuple((v is None, "" if v is None else repr(v)) for v in row)


def same_rows(left, right) -> bool:
    a = sorted((tuple(normalise(v) for v in r) for r in left), key=row_key)
    b = sorted((tuple(normalise(v) for v in r) for r in right), key=row_key)
    return a == b


def duckdb_rows(data_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    for name in ("movies_raw", "episodes_raw", "listing_lines", "prepared_rows"):
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()
