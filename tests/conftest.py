"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from datasets import TABLES, data_dir
from pagepulse.session import SESSION_CONF


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("pagepulse-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false"))
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pagepulse-test-"))
    yield session


@pytest.fixture(scope="session")
def base() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(base):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    yield con
    con.close()
