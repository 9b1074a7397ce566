"""Sinks: keyed upserts on Parquet and topic publishing.

Parquet has no in-place update, so a keyed table is a folder of write batches:
each run of a batch job overwrites its own ``batch_id=N`` folder, and readers keep
the latest batch's row per key. Batches of a stream are written once: a batch that
is run again after a failure finds its rows in place (:func:`write_once`).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagepulse.operators.tables import latest_per_key


def upsert_batch(df: DataFrame, folder: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as write batch ``batch_id`` of the keyed table at ``folder``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{folder}/batch_id={int(batch_id)}")


def new_batch_id() -> int:
    """A number for the write batch of a job's run, larger than those of earlier runs."""
    return time.time_ns() // 1000


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every written row of a keyed table, with its ``batch_id``."""
    return spark.read.option("basePath", folder).parquet(f"{folder}/batch_id=*")


def read_upserted(spark: SparkSession, folder: str, key: tuple[str, ...]) -> DataFrame:
    """The keyed table: for each key, the row of the latest write batch."""
    rows = read_batches(spark, folder)
    columns = tuple(c for c in rows.columns if c != "batch_id")
    return latest_per_key(rows, key, ("batch_id",), columns)


def publish(messages: DataFrame, fmt: str = "parquet", path: str | None = None,
            options: dict | None = None) -> None:
    """Publish ``topic, value`` (and optional ``key``) messages.

    With ``fmt="kafka"`` the rows go to Spark's Kafka sink, each to the topic named
    in its ``topic`` column and with no key when ``key`` is NULL. Any other format
    appends them to ``path``, partitioned by topic.
    """
    if fmt == "kafka":
        messages.select("topic", F.col("value").cast("string").alias("value")).write.format("kafka") \
            .options(**(options or {})).save()
        return
    messages.write.mode("append").partitionBy("topic").format(fmt).options(**(options or {})).save(path)


def _file_system(spark: SparkSession, path: str):
    """Spark's own access to the store that holds ``path``, and the path as it takes it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def written_numbers(spark: SparkSession, folder: str) -> list[int]:
    """The numbers that :func:`write_once` has written to ``folder``, in order."""
    files, path = _file_system(spark, folder)
    return sorted(int(f.getPath().getName()) for f in files.listStatus(path)) if files.exists(path) else []


def write_once(df: DataFrame, folder: str, number: int) -> bool:
    """Write ``df`` as ``number`` of ``folder`` unless that is there already; tells whether it wrote.

    Rows are written aside and then renamed, so readers see all of them or none.
    """
    spark = df.sparkSession
    if number in written_numbers(spark, folder):
        return False
    aside = f"{folder}-unfinished/{uuid.uuid4().hex}"
    df.write.parquet(aside)
    _put_in_place(spark, aside, folder, number)
    return True


def write_parts_once(df: DataFrame, folder: str, number: str) -> None:
    """Write the rows of each value of the column ``number`` as that number of ``folder``.

    Like :func:`write_once` for each, but computed together.
    """
    spark, done = df.sparkSession, written_numbers(df.sparkSession, folder)
    aside = f"{folder}-unfinished/{uuid.uuid4().hex}"
    df.repartition(number).write.partitionBy(number).parquet(aside)
    files, path = _file_system(spark, aside)
    names = [f.getPath().getName() for f in files.listStatus(path)]
    for found in sorted(int(name.removeprefix(f"{number}=")) for name in names if name.startswith(f"{number}=")):
        if found not in done:
            _put_in_place(spark, f"{aside}/{number}={found}", folder, found)


def _put_in_place(spark: SparkSession, aside: str, folder: str, number: int) -> None:
    files, target = _file_system(spark, f"{folder}/{number:012d}")
    files.mkdirs(target.getParent())
    if not files.rename(_file_system(spark, aside)[1], target):
        raise OSError(f"cannot rename {aside} to {target}")


def read_written(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All rows that :func:`write_once` has written to ``folder``."""
    if not written_numbers(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/*")


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` in place of the table in ``folder`` and return it as read back.

    Every version gets the next number and :func:`read_current` takes the last, so readers see
    the old table or the new one. Versions that were replaced stay until they are removed by hand.
    """
    number = max(written_numbers(df.sparkSession, folder), default=-1) + 1
    write_once(df, folder, number)
    return read_current(df.sparkSession, folder, df.schema)


def read_current(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The last version that :func:`replace_table` has written; without one no rows."""
    numbers = written_numbers(spark, folder)
    return spark.read.schema(schema).parquet(f"{folder}/{numbers[-1]:012d}") if numbers else spark.createDataFrame([], schema)
