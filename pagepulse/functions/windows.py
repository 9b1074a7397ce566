"""Event-time window assignment for batch DataFrames.

Windows are half-open ``[start, end)`` and aligned to 1970-01-01 UTC, as Spark's
``window()`` assigns them. The batch operators assign windows with these helpers
so they can aggregate per pane first: a sliding window of ``size`` every ``slide``
is the union of ``size / slide`` panes, so rows are reduced to one row per pane
and key before the pane rows (not the raw rows) are copied into their windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.timecols import duration_seconds, floor_time


def tumbling_window(ts: Column, size) -> tuple[Column, Column]:
    """``(window_start, window_end)`` of the tumbling window holding ``ts``."""
    seconds = duration_seconds(size)
    start = floor_time(ts, seconds)
    return start, start + F.make_dt_interval(secs=F.lit(seconds))


def sliding_windows(panes: DataFrame, pane_col: str, size, slide,
                    start_col: str = "window_start", end_col: str = "window_end") -> DataFrame:
    """Copy each pane row into every sliding window that contains the pane.

    ``pane_col`` holds the pane start (a multiple of ``slide``). A pane starting at
    ``p`` lies in the windows starting at ``p - k * slide`` for ``k`` in
    ``0 .. size / slide - 1``.
    """
    size_s, slide_s = duration_seconds(size), duration_seconds(slide)
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    copies = size_s // slide_s
    offset = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("_k")
    expanded = panes.select("*", offset)
    start = F.col(pane_col) - F.make_dt_interval(secs=(F.col("_k") * slide_s))
    return (expanded
            .withColumn(start_col, start)
            .withColumn(end_col, F.col(start_col) + F.make_dt_interval(secs=F.lit(size_s)))
            .drop("_k"))
