"""The event topic: decoding its records into page events and encoding events for it.

Records hold a UTF-8 JSON object with the seven event fields. Decoding parses each
value once into a Variant and reads the fields with JSON type checks, so a quoted
number or a string flag becomes NULL instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.text import (is_json_object_text, json_field_bool, json_field_int,
                                      json_field_string, json_field_type)
from pagepulse.functions.rows import evaluate_once
from pagepulse.functions.timecols import parse_iso_timestamp
from pagepulse.schemas import EVENT_FIELDS, EVENTS_TOPIC, TOPIC_RECORD_SCHEMA

_REQUIRED = ("page_id", "user_name", "domain", "dt")


def _decoded(records: DataFrame) -> DataFrame:
    text = F.col("record_value").cast("string")
    v = F.col("_v")
    valid_utf8 = F.is_valid_utf8(F.col("_text"))
    missing = None
    for name in _REQUIRED:
        t = json_field_type(v, f"$.{name}")
        cond = t.isNull() | (t == "VOID")
        missing = cond if missing is None else (missing | cond)
    dt = parse_iso_timestamp(json_field_string(v, "$.dt"))
    reason = (F.when(~(valid_utf8 & is_json_object_text(F.col("_text"), v)), F.lit("invalid_json"))
              .when(missing, F.lit("missing_field"))
              .when(dt.isNull(), F.lit("bad_time")))
    parsed = (records
              .withColumn("_text", text)
              .withColumn("_v", F.when(valid_utf8, F.try_parse_json(F.col("_text")))))
    return evaluate_once(parsed,
                         reason.alias("reason"),
                         json_field_string(v, "$.page_title").alias("page_title"),
                         _text(v, "$.page_id").alias("page_id"),
                         _text(v, "$.user_name").alias("user_name"),
                         json_field_bool(v, "$.user_is_bot").alias("user_is_bot"),
                         json_field_int(v, "$.user_edit_count").alias("user_edit_count"),
                         _text(v, "$.domain").alias("domain"),
                         dt.alias("dt")).drop("_v", "_text")


def _text(v: Column, path: str) -> Column:
    """A required text field: the JSON string, or the JSON text of another scalar."""
    return F.coalesce(json_field_string(v, path), F.try_variant_get(v, path, "string"))


def decode_topic_events(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed page events from topic records, one per decodable record (repeats kept).

    A record is rejected when its value is not a UTF-8 JSON object, lacks
    ``page_id``, ``user_name``, ``domain`` or ``dt`` (or holds null there), or when
    ``dt`` is not an ISO-8601 date-time. ``keep`` names extra record columns to
    carry along, such as ``log_time``.
    """
    return (_decoded(records)
            .filter(F.col("reason").isNull())
            .select("partition_id", "record_offset", *EVENT_FIELDS, *keep))


def arriving_events(records: DataFrame) -> DataFrame:
    """Decoded events of a topic (stream or table) with the record's append time
    as arrival time ``received_at``, as the streaming queries take them."""
    return (decode_topic_events(records, keep=("log_time",))
            .withColumnRenamed("log_time", "received_at")
            .drop("partition_id", "record_offset"))


def topic_rejects(records: DataFrame) -> DataFrame:
    """Quarantine rows ``partition_id, record_offset, log_time, reason`` for records
    that cannot be decoded: ``invalid_json``, else ``missing_field``, else
    ``bad_time``."""
    return (_decoded(records)
            .filter(F.col("reason").isNotNull())
            .select("partition_id", "record_offset", "log_time", "reason"))


def event_json(ev: DataFrame) -> Column:
    """The JSON message of an event: its seven fields, ``dt`` as ISO-8601 UTC text
    with microseconds; NULL fields are omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in EVENT_FIELDS]),
                     {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})


def encode_events(ev: DataFrame) -> DataFrame:
    """``page_id, value``: one JSON message per event for the event topic."""
    return ev.select("page_id", event_json(ev).alias("value"))


def topic_messages(ev: DataFrame, topic: str = EVENTS_TOPIC) -> DataFrame:
    """Events as keyless topic messages ``topic, key, value``, ready for a Kafka or
    file sink."""
    return ev.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                     event_json(ev).alias("value"))


def read_event_stream(spark: SparkSession, fmt: str = "kafka", options: dict | None = None,
                      path: str | None = None, schema=TOPIC_RECORD_SCHEMA) -> DataFrame:
    """Subscribe to the event topic as a streaming DataFrame of raw records.

    With ``fmt="kafka"`` the options are passed to Spark's Kafka source (for
    example ``kafka.bootstrap.servers`` and ``subscribe``) and the records are
    renamed to the topic-record columns. Any other format reads landed records
    from ``path`` (topic-record columns unless another schema is given).
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        raw = reader.load()
        return raw.select(F.col("partition").alias("partition_id"),
                          F.col("offset").alias("record_offset"),
                          F.col("timestamp").alias("log_time"),
                          F.col("key").alias("record_key"),
                          F.col("value").alias("record_value"))
    return reader.schema(schema).load(path)
