"""Shared fixtures: one local Spark session, the snapshot folders, DuckDB views over them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from crmscope.session import build_session
from crmscope.sources.snapshot import TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[8]", shuffle_partitions=8, checkpoint_dir=os.path.join(scratch, "checkpoints"),
                            extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in (*TABLES, "sms_logs", "calendar_events", "waypoints", "feed_posts"):
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
