"""Row-level helpers that shape the optimized plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add ``columns``, each computed once per row.

    A filter on a derived column is normally pushed below the projection that
    derives it, with the column's expression copied into the filter; for a
    classification built on a parsed JSON document that repeats the parsing for
    every reference. Producing the columns through a one-element ``inline``
    generator keeps later filters above it, so the expressions run once.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))
