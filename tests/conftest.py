"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from payscope.session import build_session

TABLES = ["merchants", "customers", "payments", "disputes", "dispute_updates",
          "payment_files", "currency_rates", "authorisation_events"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="payscope-tests",
                            conf={"spark.sql.shuffle.partitions": "8"})
    configured = session.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="payscope-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_over(sf001)
