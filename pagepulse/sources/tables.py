"""Stored tables: reading them as bounded DataFrames and writing them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.session import ensure_utc


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Scan a stored table as a bounded DataFrame.

    Parquet tables live at ``{base}/{name}.parquet``; another ``fmt`` (for example
    a Cassandra or JDBC connector) receives ``options`` and loads ``name`` through
    them. Timestamps stay instants: the session is pinned to UTC first.
    """
    ensure_utc(spark)
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "parquet":
        return reader.load(f"{base}/{name}.parquet")
    return reader.load()


def row_counts(spark: SparkSession, counts: dict[str, DataFrame], label: str = "table_name",
               value: str = "rows") -> DataFrame:
    """``label, value`` rows counting each DataFrame, as one distributed union."""
    parts = [df.agg(F.count(F.lit(1)).alias(value)).select(F.lit(name).alias(label), value)
             for name, df in counts.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
