"""Which late rows a streaming window still accepts, decided exactly in batch.

A streaming aggregate with watermark delay ``d`` ignores a row for every window
that has already closed when the row arrives: the row ``r`` is dropped from a
window ending at ``e`` when some row that arrived strictly before it carried an
event time ``>= e + d``. Spark's micro-batch watermark makes the same decision at
batch granularity; this module makes it per arrival, independent of how the
stream is cut into batches, so a backfill or a replay gives the final result a
row-at-a-time stream would converge to.

The decision needs no global ordering of the rows. Let ``F(T)`` be the earliest
arrival among rows with event time ``>= T``. Then ``r`` is dropped from the
window ending at ``e`` exactly when ``F(e + d) < arrival(r)``. ``F`` only has to
be known at the window ends plus delay that occur, so it is a small table (at
most one row per occupied or probed minute), computed by one aggregate and a
suffix minimum, and joined to the window occurrences by an equi-join that
adaptive execution broadcasts once it sees its size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.timecols import duration_seconds, floor_time
from pagepulse.functions.windows import sliding_windows


@dataclass
class Lateness:
    """Arrival-order lateness over the events ``ev``.

    ``delay`` is the watermark delay; ``event_col`` and ``arrival_col`` name the
    event time and the arrival time. The table of earliest arrivals is built from
    all of ``ev``, before any filter an operator applies, because the watermark of
    a stream advances with every arriving row.
    """

    ev: DataFrame
    delay: object
    event_col: str = "dt"
    arrival_col: str = "received_at"
    _tables: dict = field(default_factory=dict, repr=False)

    @property
    def delay_seconds(self) -> int:
        return duration_seconds(self.delay)

    def cells(self, grid_seconds: int) -> DataFrame:
        """``_t, _cell_first``: per occupied grid step of event time, the earliest
        arrival among its rows (one map-side combined aggregate)."""
        if grid_seconds not in self._tables:
            self._tables[grid_seconds] = (
                self.ev.select(floor_time(F.col(self.event_col), grid_seconds).alias("_t"),
                               F.col(self.arrival_col).alias("_a"))
                .groupBy("_t").agg(F.min("_a").alias("_cell_first")))
        return self._tables[grid_seconds]

    def first_arrivals(self, grid_seconds: int, size_s: int, slide_s: int) -> DataFrame:
        """``_t, _first``: for each grid time ``T`` that a window end plus delay can
        take, the earliest arrival among rows with event time ``>= T``.

        The probed times follow from the occupied steps alone (a step's rows lie
        in one pane, whose windows end at the next ``size / slide`` slide
        boundaries), so only occupied steps and their probes are ranked: the table
        is bounded by the distinct minutes that hold data, however far apart stray
        event times lie, and the suffix minimum runs over that small table.
        """
        cells = self.cells(grid_seconds)
        pane = floor_time(F.col("_t"), slide_s)
        ends = F.explode(F.sequence(F.lit(1), F.lit(size_s // slide_s))).alias("_k")
        probes = (cells.select(pane.alias("_p"), ends)
                  .select((F.col("_p") + F.make_dt_interval(
                      secs=F.col("_k") * slide_s + self.delay_seconds)).alias("_t"))
                  .withColumn("_cell_first", F.lit(None).cast("timestamp")))
        points = (cells.unionByName(probes)
                  .groupBy("_t").agg(F.min("_cell_first").alias("_cell_first")))
        suffix = Window.orderBy(F.desc("_t")).rowsBetween(Window.unboundedPreceding, 0)
        return points.select("_t", F.min("_cell_first").over(suffix).alias("_first"))

    def occurrences(self, rows: DataFrame, size, slide=None, keep_late: bool = False) -> DataFrame:
        """Each row copied into every window of ``size`` every ``slide`` (tumbling
        when ``slide`` is None) that contains it and still accepts it. Adds
        ``window_start`` and ``window_end``. With ``keep_late`` the refused copies
        stay, marked by a ``late`` column."""
        size_s = duration_seconds(size)
        slide_s = duration_seconds(slide) if slide is not None else size_s
        grid = math.gcd(slide_s, self.delay_seconds) or slide_s
        windows = sliding_windows(rows.withColumn("_pane", floor_time(F.col(self.event_col), slide_s)),
                                  "_pane", size_s, slide_s).drop("_pane")
        probe = windows.withColumn(
            "_t", F.col("window_end") + F.make_dt_interval(secs=F.lit(self.delay_seconds)))
        first = self.first_arrivals(grid, size_s, slide_s)
        accepted = F.col("_first").isNull() | (F.col("_first") >= F.col(self.arrival_col))
        joined = probe.join(first, "_t", "left")
        if keep_late:
            return joined.withColumn("late", ~accepted).drop("_t", "_first")
        return joined.filter(accepted).drop("_t", "_first")
