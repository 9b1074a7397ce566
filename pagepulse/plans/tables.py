"""Jobs that write their result as a stored, keyed table and return it as read back.

Each table has a layout: its key, the order of rows within files, and for the
per-domain page table a partitioning by event date, so a date-bounded lookup
reads only the dates it asks for. Tables that are rebuilt whole get a new folder.
Reports are upserted into one lasting table: each run adds a write batch
(``batch_id=N``), and of each key the latest batch's row counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.numeric import round_ratio
from pagepulse.operators import activity
from pagepulse.plans import jobs
from pagepulse.session import table_dir, work_dir
from pagepulse.streaming.sinks import new_batch_id, publish, replace_table, upsert_batch

EVENT_DATE = "event_date"


@dataclass(frozen=True)
class Layout:
    """How a table is stored: key, sort order within files (a leading ``-`` sorts
    a column descending), date partitioning."""

    key: tuple[str, ...]
    sort: tuple = ()
    by_date: bool = False


LAYOUTS = {
    "page_events": Layout(("user_name", "dt"), ("user_name", "-dt")),
    "page_events_lossless": Layout(("user_name", "dt", "page_id"), ("user_name", "-dt", "page_id")),
    "pages_by_id": Layout(("page_id",), ("page_id",)),
    "pages_by_domain": Layout(("domain", "dt", "page_id"), ("domain", "-dt", "page_id"), by_date=True),
    "bot_activity_metrics": Layout(("window_start",), ("window_start",)),
    "language_activity": Layout(("window_start", "domain"), ("domain", "window_start")),
    "hourly_activity": Layout(("hour", "domain"), ("hour", "domain")),
    "editor_behavior_patterns": Layout(("user_name",), ("user_name",)),
}


def write_batch(df: DataFrame, table: str, folder: str, batch_id: int = 0) -> None:
    """Write ``df`` as one write batch of ``table`` in its stored layout."""
    layout = LAYOUTS[table]
    out = df
    partition_by: tuple[str, ...] = ()
    if layout.by_date:
        out = out.withColumn(EVENT_DATE, F.to_date("dt"))
        partition_by = (EVENT_DATE,)
    if layout.sort:
        order = [F.desc(c[1:]) if c.startswith("-") else F.col(c) for c in layout.sort]
        out = out.sortWithinPartitions(*((EVENT_DATE,) if layout.by_date else ()), *order)
    upsert_batch(out, folder, batch_id, partition_by=partition_by)


def read_batch(spark: SparkSession, folder: str, batch_id: int = 0) -> DataFrame:
    """One write batch as written, without the layout's helper columns."""
    return spark.read.parquet(f"{folder}/batch_id={batch_id}").drop(EVENT_DATE)


def stored(spark: SparkSession, df: DataFrame, table: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` as ``table`` and return what was written, columns in order."""
    folder = folder or work_dir(spark, table)
    write_batch(df, table, folder)
    return read_batch(spark, folder).select(*df.columns)


def upserted(spark: SparkSession, df: DataFrame, table: str, folder: str) -> DataFrame:
    """Upsert ``df`` into the lasting ``table`` at ``folder`` and return its rows as stored.

    The run is a write batch of its own, so rows of earlier runs stay under their keys;
    :func:`pagepulse.streaming.sinks.read_upserted` reads the whole table.
    """
    batch = new_batch_id()
    write_batch(df, table, folder, batch)
    return read_batch(spark, folder, batch).select(*df.columns)


def page_events_table(spark: SparkSession, base: str) -> DataFrame:
    """The per-user page history, written keyed by ``(user_name, dt)``, newest
    first within a user."""
    return stored(spark, jobs.page_events_table(spark, base), "page_events")


def page_events_table_lossless(spark: SparkSession, base: str) -> DataFrame:
    """The per-user page history keyed by ``(user_name, dt, page_id)``."""
    return stored(spark, jobs.page_events_table_lossless(spark, base), "page_events_lossless")


def pages_by_id_table(spark: SparkSession, base: str) -> DataFrame:
    """The page lookup table, written keyed by ``page_id``."""
    return stored(spark, jobs.pages_by_id_table(spark, base), "pages_by_id")


def pages_by_domain_table(spark: SparkSession, base: str) -> DataFrame:
    """The per-domain page table, partitioned by event date and ordered by ``dt``
    descending then ``page_id`` within a domain."""
    return stored(spark, jobs.pages_by_domain_table(spark, base), "pages_by_domain")


def page_history_merge(spark: SparkSession, base: str) -> DataFrame:
    """The merged per-user table, written in place of the last one (the exported
    history itself is left as it is)."""
    merged = jobs.page_history_merge(spark, base).sortWithinPartitions("user_name", F.desc("dt"))
    return replace_table(merged, table_dir(spark, base, "merged_page_events"))


def bot_activity_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute bot activity; the table ``bot_activity_metrics`` is written
    without the numeric share, which is derived again from the stored counts."""
    table = stored(spark, jobs.bot_activity_minutes(spark, base).drop("bot_activity"),
                   "bot_activity_metrics")
    share = round_ratio(F.col("bot_count") * 100, F.col("bot_count") + F.col("human_count"))
    return table.select("window_start", "window_end", "bot_count", "human_count",
                        share.alias("bot_activity"), "bot_activity_percentage")


def language_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per-domain, per-minute activity upserted into ``language_activity``, with
    the trend computed over the stored rows."""
    table = upserted(spark, jobs.language_activity(spark, base), "language_activity",
                     table_dir(spark, base, "language_activity"))
    return activity.language_trend(table)


def hourly_activity(spark: SparkSession, base: str) -> DataFrame:
    """The hourly report of the last six complete hours, upserted into
    ``hourly_activity`` keyed by ``(hour, domain)``."""
    return upserted(spark, jobs.hourly_activity(spark, base), "hourly_activity",
                    table_dir(spark, base, "hourly_activity"))


def hourly_activity_backfill(spark: SparkSession, base: str) -> DataFrame:
    """The hourly report for every hour, upserted into ``hourly_activity``."""
    return upserted(spark, jobs.hourly_activity_backfill(spark, base), "hourly_activity",
                    table_dir(spark, base, "hourly_activity"))


def editor_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Editor profiles, upserted into ``editor_behavior_patterns`` keyed by
    ``user_name``."""
    return upserted(spark, jobs.editor_patterns(spark, base), "editor_behavior_patterns",
                    table_dir(spark, base, "editor_behavior_patterns"))


def alert_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every alert encoded as a JSON message and published, with no key, to its
    topic; returns the published ``topic, source, value`` rows."""
    folder = work_dir(spark, "alert_topics")
    publish(jobs.alert_messages(spark, base), "parquet", folder)
    return spark.read.parquet(folder).select("topic", "source", "value")
