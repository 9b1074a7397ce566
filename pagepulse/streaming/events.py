"""The stored event stream: each micro-batch of arriving events, written once.

All other streaming queries read from here, so the input is decoded once. Every row gets
``seen_dt``, the greatest event time among the rows that arrived before it, whatever batch
they came in. That decides how late a row is (:mod:`pagepulse.streaming.windows`) without
regard to where the stream is cut. The greatest times so far are carried from batch to batch
in a small table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagepulse.functions.timecols import floor_time
from pagepulse.streaming.sinks import read_written, write_once, written_numbers

_CLOCK = "last long, before long, top long"


def with_seen_time(ev: DataFrame, last: int | None = None, before: int | None = None, top: int | None = None) -> DataFrame:
    """Add ``seen_dt``, the greatest ``dt`` of the rows with an earlier ``received_at``.

    ``last`` is the latest arrival of all earlier batches in microseconds, ``top`` their
    greatest ``dt`` and ``before`` that of the rows that arrived before ``last``. Hours are
    compared with hours, seconds within an hour and rows within a second, so no task orders
    more than these.
    """
    past = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1])
    second, hour = floor_time(F.col("received_at"), 1), floor_time(F.col("_second"), 3600)
    seconds = ev.groupBy(second.alias("_second")).agg(F.max("dt").alias("_max")).withColumn("_hour", hour)
    hours = (seconds.groupBy("_hour").agg(F.max("_max").alias("_max"))
             .select("_hour", F.max("_max").over(past("_hour").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier")))
    earlier = F.max("_max").over(past("_hour", "_second").rowsBetween(Window.unboundedPreceding, -1))
    seconds = seconds.join(hours, "_hour").select("_second", F.greatest("_earlier", earlier).alias("_earlier"))
    here = F.max("dt").over(past("_second", F.unix_micros("received_at")).rangeBetween(Window.unboundedPreceding, -1))
    carried = F.timestamp_micros(F.when(F.unix_micros("received_at") > F.lit(last), F.lit(top)).otherwise(F.lit(before)).cast("long"))
    return (ev.withColumn("_second", second).join(seconds, "_second").withColumn("seen_dt", F.greatest("_earlier", here, carried))
            .drop("_second", "_earlier"))


@dataclass
class EventLog:
    """The stored stream below ``root``. ``columns`` is the schema of the arriving events,
    which have at least ``dt`` and ``received_at``."""

    spark: SparkSession
    root: str
    columns: T.StructType

    @property
    def schema(self) -> T.StructType:
        return T.StructType([*self.columns.fields, T.StructField("seen_dt", T.TimestampType()), T.StructField("is_end", T.BooleanType())])

    @property
    def folder(self) -> str:
        return f"{self.root}/events"

    def clock(self, number: int) -> tuple[int | None, int | None, int | None]:
        """What :func:`with_seen_time` needs to know of the batches up to ``number``."""
        if number < 0:
            return None, None, None
        return tuple(self.spark.read.schema(_CLOCK).parquet(f"{self.root}/clock/{number:012d}").first())

    def append(self, batch: DataFrame, number: int) -> None:
        """Store a micro-batch; one that is run again changes nothing. Batches are numbered from 0."""
        if number in written_numbers(self.spark, self.folder):
            return
        last, before, top = self.clock(number - 1)
        batch = batch.select(self.columns.names).persist()
        try:
            rows = with_seen_time(batch, last, before, top).withColumn("is_end", F.lit(False)).select(self.schema.names)
            arrived, time = F.unix_micros("received_at"), F.unix_micros("dt")
            # Taken from the batch itself, as its rows with their seen time cost a shuffle.
            latest = F.lit(batch.agg(F.max(arrived)).first()[0]).cast("long")
            carried = F.when(latest > F.lit(last), F.lit(top)).otherwise(F.lit(before)).cast("long")
            new = batch.where("received_at is not null").agg(
                F.max(arrived).alias("last"), F.greatest(F.max(F.when(arrived < latest, time)), carried).alias("before"), F.max(time).alias("top"))
            # Rows of a partition that lags behind do not turn back the clock.
            later = F.col("last") > F.lit(last) if last is not None else F.col("last").isNotNull()
            write_once(new.select(F.greatest("last", F.lit(last).cast("long")).alias("last"),
                                  F.when(later, F.col("before")).otherwise(F.lit(before)).cast("long").alias("before"),
                                  F.greatest("top", F.lit(top).cast("long")).alias("top")), f"{self.root}/clock", number)
            write_once(rows, self.folder, number)
        finally:
            batch.unpersist()

    def end(self) -> None:
        """Close all windows of a finished input.

        Adds a bot's event two days after all others, marked by ``is_end``. Its own windows never close.
        """
        numbers = written_numbers(self.spark, self.folder)
        top = self.clock(numbers[-1])[2] if numbers else None
        if top is None:
            return
        values = {"dt": F.timestamp_micros(F.lit(top)) + F.expr("INTERVAL 2 DAYS"), "user_is_bot": F.lit(True), "is_end": F.lit(True)}
        values["received_at"] = values["dt"]
        row = self.spark.range(1).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in self.schema])
        write_once(row, self.folder, numbers[-1] + 1)

    def stream(self) -> DataFrame:
        """The stored events as a stream, the end mark included."""
        return self.spark.readStream.schema(self.schema).parquet(f"{self.folder}/*")

    def table(self) -> DataFrame:
        """All events stored so far."""
        return read_written(self.spark, self.folder, self.schema).where("not is_end")


def arrival_spans(ev: DataFrame, count: int) -> Iterator[DataFrame]:
    """``ev`` cut into ``count`` equal spans of arrival time, in order. An empty table is one span."""
    ends = ev.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).first()
    if ends["first"] is None:
        yield ev
        return
    span = (ends["last"] - ends["first"]) / count + timedelta(microseconds=1)
    for i in range(count):
        arrived = F.col("received_at")
        yield ev.where((arrived >= F.lit(ends["first"] + span * i)) & (arrived < F.lit(ends["first"] + span * (i + 1))))
