"""Shared fixtures: one local Spark session and the folder of delivery tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("nextword-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if not SparkConf().contains("spark.checkpoint.dir"):
        # Only where the environment names no shared folder: a scratch one for the tests.
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="nextword-tests-") + "/shared")
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return value
    return value


def as_bag(rows) -> list:
    """Rows as a sorted list of tuples, NaN made comparable, for multiset comparison."""
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def duck_rows(folder: str, sql: str, tables=None) -> list:
    """Rows of ``sql`` in DuckDB with every table of ``folder`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    names = tables or [f[: -len(".parquet")] for f in os.listdir(folder) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()
