"""Streaming queries that fill tables from the stored events, and publish alerts from these tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from pagepulse.operators.alerts import alert_messages
from pagepulse.session import ensure_state_on_disk
from pagepulse.streaming.events import EventLog
from pagepulse.streaming.sinks import read_written, write_once


@dataclass(frozen=True)
class StreamTable:
    """A table with a query of its own.

    ``build`` makes its rows from the stream of events. ``complete``, if given, is applied to
    each micro-batch of these rows, together with the stored events of their windows; it can do
    what a stream cannot, such as rank sample titles. ``alerts`` selects the rows that are
    published to ``topic``; with ``stamped`` messages carry the time at which they are sent.
    """

    build: Callable[[DataFrame], DataFrame]
    complete: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    topic: str | None = None
    alerts: Callable[[DataFrame], DataFrame] = field(default=lambda rows: rows)
    stamped: bool = False


@dataclass
class StreamTables:
    """``tables`` filled from ``log``, each query with its own checkpoint below the log's root.

    Alerts go to ``sink`` with ``options``: files below the root, one folder for each table, or
    Kafka.
    """

    log: EventLog
    tables: dict[str, StreamTable]
    sink: str = "parquet"
    options: dict[str, str] | None = None

    @property
    def spark(self) -> SparkSession:
        return self.log.spark

    def schema(self, name: str) -> StructType:
        table, events = self.tables[name], self.log.table()
        rows = table.build(events.withColumn("is_end", F.lit(False)))
        return (table.complete(rows, events) if table.complete else rows).schema

    def read(self, name: str) -> DataFrame:
        """What a table holds so far."""
        return read_written(self.spark, self.folder(name), self.schema(name))

    def folder(self, name: str) -> str:
        return f"{self.log.root}/tables/{name}"

    def messages(self, name: str) -> DataFrame:
        """The alerts that were published to files."""
        return self.spark.read.schema("topic string, source string, value string").parquet(f"{self.log.root}/topics/{name}")

    def _fill(self, name: str) -> DataStreamWriter:
        table = self.tables[name]

        def write(rows: DataFrame, number: int) -> None:
            if table.complete and "window_start" in rows.columns:
                rows = rows.persist()
                # The stored events of these windows only, so that most files are passed over.
                span = rows.agg(F.min("window_start"), F.max("window_end")).first()
                events = self.log.table().where((F.col("dt") >= F.lit(span[0])) & (F.col("dt") < F.lit(span[1])))
                write_once(table.complete(rows, events), self.folder(name), number)
                rows.unpersist()
            else:
                write_once(table.complete(rows, self.log.table()) if table.complete else rows, self.folder(name), number)

        return self._query(table.build(self.log.stream()), name).foreachBatch(write)

    def _publish(self, name: str) -> DataStreamWriter:
        table = self.tables[name]
        rows = self.spark.readStream.schema(self.schema(name)).parquet(f"{self.folder(name)}/*")
        messages = alert_messages({name: table.alerts(rows)}, {name: table.topic}, F.current_timestamp() if table.stamped else None)
        options = {"path": f"{self.log.root}/topics/{name}"} if self.options is None else self.options
        return self._query(messages, f"{name}-alerts").format(self.sink).options(**options)

    def _query(self, rows: DataFrame, name: str) -> DataStreamWriter:
        ensure_state_on_disk(self.spark)
        return rows.writeStream.queryName(name).option("checkpointLocation", f"{self.log.root}/checkpoints/{name}")

    def run_available(self) -> None:
        """Take in all events stored so far, then publish the alerts that they raise."""
        run_together([self._fill(name).trigger(availableNow=True) for name in self.tables])
        run_together([self._publish(name).trigger(availableNow=True) for name, table in self.tables.items() if table.topic])

    def run(self, arrivals: Iterable[DataStreamWriter], every: str = "10 seconds") -> None:
        """Run until a query ends: ``arrivals``, which store new events, and all tables and topics."""
        queries = [*arrivals, *map(self._fill, self.tables), *(self._publish(n) for n, t in self.tables.items() if t.topic)]
        run_together([query.trigger(processingTime=every) for query in queries], until_one_ends=True)


def run_together(writers: list[DataStreamWriter], until_one_ends: bool = False) -> None:
    """Run queries until all have ended, or one; if one fails, stop the others and raise its failure."""
    running = []
    try:
        for writer in writers:
            running.append(writer.start())
        while any(query.isActive for query in running) and (not until_one_ends or all(query.isActive for query in running)):
            for query in running:
                # Raises the failure of a query that has failed.
                query.awaitTermination(1 if until_one_ends else 0.2)
        for query in running:
            if not query.isActive:
                query.awaitTermination()
    finally:
        for query in running:
            query.stop()
