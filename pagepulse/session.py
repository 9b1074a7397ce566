"""Spark session settings and the shared work folder.

Jobs write intermediate and result tables below the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster; a
machine-local temporary folder is only chosen when Spark runs in local mode and
nothing was configured.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# The state of streaming queries, such as open windows, grows with the input. RocksDB keeps it
# on disk, and all of an executor's stores share a fixed amount of memory.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# Session settings every job relies on: UTC for all time arithmetic, adaptive
# execution for runtime re-planning (partition coalescing towards 128 MB per
# task, skew splits and size-checked broadcast joins), and input splits of at
# most 256 MB. On a cluster, set spark.sql.shuffle.partitions generously (about
# shuffle bytes / 128 MB at the largest stage); adaptive execution coalesces the
# excess, so small stages do not pay for it.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    **STATE_CONF,
}


def build_session(master: str | None = None, app_name: str = "pagepulse",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin what results depend on: hours, days and ISO text are UTC everywhere, and a
    JSON object may repeat a key, of which the last one counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def ensure_state_on_disk(spark: SparkSession) -> None:
    """Keep the state of queries that start from now on out of the executors' heap, whatever session runs them."""
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    unset and Spark runs locally, a temporary folder is created and registered; on
    a cluster an unset value is an error, because executors need shared storage.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="pagepulse-")
    sc.setCheckpointDir(root)
    return root


def table_dir(spark: SparkSession, base: str, name: str) -> str:
    """The lasting folder of result table ``name`` for the input tables in ``base``."""
    source = hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/pagepulse/tables/{source}/{name}"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/pagepulse/{name}-{uuid.uuid4().hex[:12]}"
