"""The feed ingestion job: captured frames to published page events.

One pass over the frames classifies each one; events are published to the event
topic as keyless JSON messages, rejects go to a quarantine table with their
payload and reason, and canary messages are dropped. The job returns how many
frames had each outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.plans import jobs
from pagepulse.schemas import EVENTS_TOPIC
from pagepulse.session import work_dir
from pagepulse.sources import feed, topic
from pagepulse.streaming.sinks import publish

OUTCOMES = ("event", "rejected", "canary", "not_message")


def feed_ingest_job(spark: SparkSession, base: str, out: str | None = None,
                    topic_format: str = "parquet", topic_options: dict | None = None) -> DataFrame:
    """Ingest every captured frame; returns ``outcome, frames`` for all four outcomes.

    The classified frames are written once to the work folder, and the events,
    the quarantine and the counts are all read from that table, so the frames are
    parsed a single time. Messages and quarantined frames are added to what ``out``
    already holds; without ``out`` they go to the work folder too.
    """
    work = work_dir(spark, "feed_ingest")
    root = out or work
    frames = jobs.feed_frames(spark, base)
    classified = feed.classify_feed_payloads(feed.frame_payloads(frames))
    outcome = F.when(F.col("payload").isNull(), F.lit("not_message")).otherwise(F.col("outcome"))
    classified.withColumn("outcome", outcome).write.parquet(f"{work}/frames")
    landed = spark.read.parquet(f"{work}/frames")

    events = landed.filter(F.col("outcome") == "event")
    publish(topic.topic_messages(events, EVENTS_TOPIC), topic_format, f"{root}/topics", topic_options)
    (landed.filter(F.col("outcome") == "rejected").select("frame_id", "payload", "reason")
     .write.mode("append").parquet(f"{root}/quarantine"))

    counts = landed.groupBy("outcome").agg(F.count(F.lit(1)).alias("frames"))
    all_outcomes = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return (all_outcomes.join(counts, "outcome", "left")
            .select("outcome", F.coalesce("frames", F.lit(0)).cast("long").alias("frames")))
