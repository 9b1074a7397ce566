"""The batch jobs over the stored per-user page table.

The store is the exported page history upserted with the newly decoded events.
The hourly job writes the report of the last six complete hours; the editor job
writes behaviour profiles over all history. Result tables are upserted by key:
each run writes its rows as a new batch folder, and readers resolve the latest
row per key (:func:`pagepulse.streaming.sinks.read_upserted`), so a rerun or a
partial failure never duplicates or loses a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators import reports, tables
from pagepulse.plans import jobs
from pagepulse.plans.tables import upserted
from pagepulse.session import table_dir, work_dir


def page_store(spark: SparkSession, base: str) -> DataFrame:
    """The stored per-user page table after merging the new events into it."""
    return tables.page_history_merge(jobs.page_history(spark, base),
                                     tables.page_events_table(jobs.page_creations(spark, base)))


def hourly_report_rows(store: DataFrame, as_of) -> DataFrame:
    """The hourly activity report over the store's last six complete hours."""
    return reports.hourly_activity(store, as_of)


def editor_profile_rows(store: DataFrame) -> DataFrame:
    """Editor behaviour profiles over every row of the store."""
    return reports.editor_patterns(store)


def hourly_report_batch(spark: SparkSession, base: str, as_of=jobs.STORE_AS_OF,
                        out: str | None = None) -> DataFrame:
    """Upsert the hourly report of the store into the ``hourly_activity`` table, keyed by
    ``(hour, domain)``, and return the run's rows as read back. ``out`` names another
    folder for the table."""
    return upserted(spark, hourly_report_rows(page_store(spark, base), as_of), "hourly_activity",
                    out or table_dir(spark, base, "hourly_activity"))


def editor_profile_batch(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Upsert editor profiles of the store into ``editor_behavior_patterns``, keyed by
    ``user_name``, and return the run's rows as read back. ``out`` names another folder
    for the table."""
    return upserted(spark, editor_profile_rows(page_store(spark, base)), "editor_behavior_patterns",
                    out or table_dir(spark, base, "editor_behavior_patterns"))


def batch_reports_job(spark: SparkSession, base: str, as_of=jobs.STORE_AS_OF) -> DataFrame:
    """Build both reports from one reading of the store, fixing the clock once.

    The store is materialised once as a table in the work folder, so both reports
    read the merged rows instead of recomputing the merge. The two writes are
    independent: when the second fails the first stays written. Returns
    ``table_name, rows``.
    """
    root = work_dir(spark, "batch_reports")
    store_path = f"{root}/page_events"
    tables.sorted_for_write("page_events", page_store(spark, base)).write.parquet(store_path)
    store = spark.read.parquet(store_path)
    hourly = upserted(spark, hourly_report_rows(store, as_of), "hourly_activity",
                      table_dir(spark, base, "hourly_activity"))
    editors = upserted(spark, editor_profile_rows(store), "editor_behavior_patterns",
                       table_dir(spark, base, "editor_behavior_patterns"))
    return (hourly.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("hourly_activity").alias("table_name"), "rows")
            .unionByName(editors.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit("editor_behavior_patterns").alias("table_name"), "rows")))
