"""Schemas, table keys and fixed names shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields of a page event, in message order.
EVENT_FIELDS = ("page_title", "page_id", "user_name", "user_is_bot",
                "user_edit_count", "domain", "dt")

EVENT_SCHEMA = T.StructType([
    T.StructField("page_title", T.StringType()),
    T.StructField("page_id", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_is_bot", T.BooleanType()),
    T.StructField("user_edit_count", T.IntegerType()),
    T.StructField("domain", T.StringType()),
    T.StructField("dt", T.TimestampType()),
])

# Page events as the event topic delivers them: the seven fields plus arrival time.
ARRIVING_EVENT_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields + [T.StructField("received_at", T.TimestampType())])

TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("record_key", T.BinaryType()),
    T.StructField("record_value", T.BinaryType()),
])

# Column order and keys of the stored tables.
PAGE_EVENTS_COLUMNS = ("user_name", "page_id", "user_is_bot", "dt", "domain", "page_title")
PAGES_BY_ID_COLUMNS = ("page_id", "page_title", "domain", "user_name", "user_is_bot", "dt")
PAGES_BY_DOMAIN_COLUMNS = ("domain", "dt", "page_id", "page_title", "user_name", "user_is_bot")

TABLE_KEYS = {
    "page_events": ("user_name", "dt"),
    "pages_by_id": ("page_id",),
    "pages_by_domain": ("domain", "dt", "page_id"),
    "bot_activity_metrics": ("window_start",),
    "language_activity": ("window_start", "domain"),
    "hourly_activity": ("hour", "domain"),
    "editor_behavior_patterns": ("user_name",),
}

# Topics of the event bus.
EVENTS_TOPIC = "new-pages"
NEWS_TOPIC = "breaking-news-alerts"
BOT_TOPIC = "bot-alerts"
SPAM_TOPIC = "spam-alerts"
