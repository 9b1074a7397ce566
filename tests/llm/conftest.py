"""Lets Spark's Python workers import the package from wherever the tests are started."""

from __future__ import annotations

from pathlib import Path

import pytest


@pytest.fixture(scope="session", autouse=True)
def importable_workers(spark):
    spark.sparkContext.environment["PYTHONPATH"] = str(Path(__file__).parents[2])
