"""Windowed results of the event stream by Spark's stateful aggregation.

Spark keeps the open windows in its state store and writes each window once, when the
watermark has passed its end. The watermark only moves between micro-batches, so how late a
row may be would depend on where the stream is cut. Rows therefore carry ``seen_dt``, the
greatest event time that had arrived before them (:mod:`pagepulse.streaming.events`). It
decides lateness row by row, and never lets in a row whose window Spark has closed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.timecols import duration_seconds, floor_time
from pagepulse.functions.windows import sliding_windows


@dataclass
class StreamWindows:
    """Assigns windows to the rows of a stream; operators take it as their ``lateness``."""

    delay: str

    def occurrences(self, rows: DataFrame, size, slide=None) -> DataFrame:
        """Each row in every window that holds it and was open when it arrived."""
        size_s, delay_s = duration_seconds(size), duration_seconds(self.delay)
        slide_s = duration_seconds(slide) if slide is not None else size_s
        copies = sliding_windows(rows.withColumn("_pane", floor_time(F.col("dt"), slide_s)), "_pane", size_s, slide_s).drop("_pane")
        is_open = F.col("seen_dt").isNull() | (F.col("window_end") > F.col("seen_dt") - F.make_dt_interval(secs=F.lit(delay_s)))
        # A window ends at most its size after its rows, so this watermark is never ahead of the delay.
        return copies.where(is_open).withWatermark("window_end", f"{delay_s + size_s} seconds")
