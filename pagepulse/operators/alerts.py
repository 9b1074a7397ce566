"""Alert feeds: the alert outputs in common shapes, and their topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.schemas import BOT_TOPIC, NEWS_TOPIC, SPAM_TOPIC

# The topic each alert source publishes to.
ALERT_TOPICS = {
    "activity_spikes": NEWS_TOPIC,
    "keyword_bursts": NEWS_TOPIC,
    "bot_share_alerts": BOT_TOPIC,
    "bot_floods": BOT_TOPIC,
    "title_length_alerts": SPAM_TOPIC,
    "title_pattern_alerts": SPAM_TOPIC,
    "suspicious_user_alerts": SPAM_TOPIC,
}


def alert_json(df: DataFrame, alert_time=None):
    """The row as a JSON object: NULL fields omitted, timestamps as ISO-8601 UTC
    text, arrays and structs nested. ``alert_time`` (a timestamp column or literal)
    is added as a field when given."""
    cols = [F.col(c) for c in df.columns]
    if alert_time is not None:
        cols.append(F.lit(alert_time).cast("timestamp").alias("alert_time"))
    return F.to_json(F.struct(*cols), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})


def alert_messages(alerts: dict[str, DataFrame], topics: dict[str, str] = ALERT_TOPICS,
                   alert_time=None) -> DataFrame:
    """``topic, source, value`` for every alert row: ``value`` encodes the whole
    row, ``source`` names the query that raised it, and ``topic`` routes it.
    Repeated alert rows give repeated messages."""
    parts = [df.select(F.lit(topics[name]).alias("topic"), F.lit(name).alias("source"),
                       alert_json(df, alert_time).alias("value"))
             for name, df in alerts.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def breaking_news_alerts(spikes: DataFrame, bursts: DataFrame) -> DataFrame:
    """Spikes and keyword bursts in one shape: ``alert_type, window_start,
    window_end, subject, magnitude, sample_pages``."""
    return (spikes.select("alert_type", "window_start", "window_end",
                          F.col("domain").alias("subject"),
                          F.col("pages_last_5min").alias("magnitude"), "sample_pages")
            .unionByName(bursts.select("alert_type", "window_start", "window_end",
                                       F.col("keyword").alias("subject"),
                                       F.col("occurrences").alias("magnitude"), "sample_pages")))


def bot_alerts(share: DataFrame, floods: DataFrame, share_col: str = "bot_activity") -> DataFrame:
    """Bot-share minutes and bot floods in one shape: ``alert_type, window_start,
    window_end, user_name, measure``."""
    return (share.select(F.lit("bot_share").alias("alert_type"), "window_start", "window_end",
                         F.lit(None).cast("string").alias("user_name"),
                         F.col(share_col).cast("double").alias("measure"))
            .unionByName(floods.select(F.lit("bot_flood").alias("alert_type"), "window_start",
                                       "window_end", "user_name",
                                       F.col("bot_pages").cast("double").alias("measure"))))


def spam_alerts(title_alerts: DataFrame, user_alerts: DataFrame) -> DataFrame:
    """Title alerts (low, medium) and suspicious-author alerts (high) in one shape:
    ``severity, user_name, domain, page_title, dt, window_start, window_end,
    pages``."""
    ts_null = F.lit(None).cast("timestamp")
    return (title_alerts.select("severity", "user_name", "domain", "page_title", "dt",
                                ts_null.alias("window_start"), ts_null.alias("window_end"),
                                F.lit(None).cast("long").alias("pages"))
            .unionByName(user_alerts.select("severity", "user_name",
                                            F.lit(None).cast("string").alias("domain"),
                                            F.lit(None).cast("string").alias("page_title"),
                                            ts_null.alias("dt"), "window_start", "window_end",
                                            F.col("total_pages_created").alias("pages"))))


def alert_incidents(alerts: DataFrame) -> DataFrame:
    """Merge alerts whose windows overlap or touch into incidents.

    ``alerts`` has ``alert_type, subject, window_start, window_end, measure``. Output
    ``alert_type, subject, started_at, ended_at, alerts, peak``; a NULL subject is a subject of
    its own. A subject has few alerts for each window position, so the sequence of one subject
    grows with the covered time, not with the events.
    """
    order = Window.partitionBy("alert_type", "subject").orderBy("window_start", "window_end")
    reached = F.max("window_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = alerts.withColumn("_new", F.coalesce(F.col("window_start") > reached, F.lit(True)).cast("int"))
    numbered = marked.withColumn("_incident", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("alert_type", "subject", "_incident")
            .agg(F.min("window_start").alias("started_at"), F.max("window_end").alias("ended_at"),
                 F.count(F.lit(1)).alias("alerts"), F.max("measure").alias("peak"))
            .drop("_incident"))
