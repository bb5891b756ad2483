"""Shared fixtures: one local Spark session, the sample-table folders and a
DuckDB connection with every table registered as a view under its name."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from classpulse.session import build_session

TABLES = [
    "leads", "tasks", "students", "attendance", "grades", "financials", "diary_checks",
    "exit_events", "report_grid", "crm_deals", "funnels", "contacts",
    "leads_second", "erp_lessons", "collection_edits", "sheet_rows",
]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="classpulse-test-")
    session = build_session("local[4]", "classpulse-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": ckpt,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf001, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
