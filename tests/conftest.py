"""Shared fixtures: one local session, table folders and a DuckDB connection."""

from __future__ import annotations

import os
import tempfile
import time

import duckdb
import pytest

from hazardlake.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["places", "fire_fetches", "fire_detections", "quake_polls", "topic_records", "archive_lines"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app="hazardlake-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g",
                                   "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{DATA_ROOT}/odd"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("set TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"create view {t} as select * from '{data_dir}/{t}.parquet'")
    return con
