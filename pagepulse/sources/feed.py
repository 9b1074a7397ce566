"""Captured server-sent-event frames of the public feed, and their decoding.

A frame is the text of one SSE event without its closing blank line. Message
frames carry a JSON document per page creation; the jobs keep seven of its fields.
Everything here is built-in Spark SQL: higher-order functions split a frame into
its field lines, and the payload is parsed once into a Variant whose fields are
read with type checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.text import (is_json_object_text, json_field_bool, json_field_int,
                                      json_field_string, json_field_type)
from pagepulse.functions.rows import evaluate_once
from pagepulse.functions.timecols import parse_iso_timestamp

# Domains whose messages are test traffic of the feed, skipped silently.
CANARY_DOMAINS = ("canary",)

# SSE field lines: `name: value` or `name:value`; at most one space after the
# colon is dropped; a line starting with `:` is a comment; a line with no colon
# is a field name with an empty value.
_FIELDS = """
transform(
  filter(split(frame, '\\n', -1), l -> NOT startswith(l, ':')),
  l -> named_struct(
    'name', CASE WHEN instr(l, ':') = 0 THEN l ELSE substr(l, 1, instr(l, ':') - 1) END,
    'value', CASE WHEN instr(l, ':') = 0 THEN ''
                  WHEN substr(l, instr(l, ':') + 1, 1) = ' ' THEN substr(l, instr(l, ':') + 2)
                  ELSE substr(l, instr(l, ':') + 1) END))
"""


def frame_payloads(frames: DataFrame) -> DataFrame:
    """``frame_id`` and the frame's message payload, NULL for frames that carry none."""
    fields = F.expr(_FIELDS)
    event_type = F.coalesce(
        F.try_element_at(F.expr("transform(filter(_f, x -> x.name = 'event'), x -> x.value)"),
                         F.lit(-1)),
        F.lit("message"))
    data = F.expr("transform(filter(_f, x -> x.name = 'data'), x -> x.value)")
    payload = F.when((F.col("_type") == "message") & (F.size("_data") > 0),
                     F.array_join("_data", "\n"))
    return (frames.select("frame_id", fields.alias("_f"))
            .select("frame_id", event_type.alias("_type"), data.alias("_data"))
            .select("frame_id", payload.alias("payload")))


def sse_message_payloads(frames: DataFrame) -> DataFrame:
    """``frame_id, payload`` for every ``message`` frame that has data lines.

    The frame type is the value of its last ``event`` line (``message`` when it has
    none); the payload joins the values of its ``data`` lines with a newline. Text
    is kept byte for byte.
    """
    return frame_payloads(frames).filter(F.col("payload").isNotNull())


def _classified_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload once and attach the seven event fields and a reject reason."""
    v = F.col("_v")
    dt_text = json_field_string(v, "$.dt")
    parsed = payloads.withColumn("_v", F.try_parse_json("payload"))
    required = [json_field_type(v, p) for p in ("$.meta.id", "$.meta.domain",
                                                "$.performer.user_text", "$.dt")]
    missing = None
    for t in required:
        cond = t.isNull() | (t == "VOID")
        missing = cond if missing is None else (missing | cond)
    dt = parse_iso_timestamp(dt_text)
    reason = (F.when(~is_json_object_text(F.col("payload"), v), F.lit("invalid_json"))
              .when(missing, F.lit("missing_field"))
              .when(dt.isNull(), F.lit("bad_time")))
    return evaluate_once(
        parsed,
        reason.alias("reason"),
        json_field_string(v, "$.page_title").alias("page_title"),
        _text(v, "$.meta.id").alias("page_id"),
        _text(v, "$.performer.user_text").alias("user_name"),
        json_field_bool(v, "$.performer.user_is_bot").alias("user_is_bot"),
        json_field_int(v, "$.performer.user_edit_count").alias("user_edit_count"),
        _text(v, "$.meta.domain").alias("domain"),
        dt.alias("dt"),
    ).drop("_v")


def _text(v, path):
    """A required text field: the JSON string, or the JSON text of another scalar."""
    return F.coalesce(json_field_string(v, path), F.try_variant_get(v, path, "string"))


def classify_feed_payloads(payloads: DataFrame,
                           drop_domains: tuple[str, ...] = CANARY_DOMAINS) -> DataFrame:
    """Every payload with its outcome: ``event``, ``rejected`` or ``canary``."""
    c = _classified_payloads(payloads)
    outcome = (F.when(F.col("reason").isNotNull(), F.lit("rejected"))
               .when(F.col("domain").isin(*drop_domains), F.lit("canary"))
               .otherwise(F.lit("event")))
    return c.withColumn("outcome", outcome)


def normalize_feed_events(payloads: DataFrame,
                          drop_domains: tuple[str, ...] = CANARY_DOMAINS) -> DataFrame:
    """Flat typed page events from feed payloads.

    A payload is rejected when it is not a JSON object, lacks ``meta.id``,
    ``meta.domain``, ``performer.user_text`` or ``dt``, or when ``dt`` is not an
    ISO-8601 date-time; messages of a canary domain are skipped. Optional fields
    that are absent, null or of the wrong JSON type become NULL.
    """
    return (classify_feed_payloads(payloads, drop_domains)
            .filter(F.col("outcome") == "event")
            .select("frame_id", "page_title", "page_id", "user_name", "user_is_bot",
                    "user_edit_count", "domain", "dt"))


def feed_rejects(payloads: DataFrame) -> DataFrame:
    """Quarantine rows ``frame_id, payload, reason`` for payloads that cannot become
    page events: ``invalid_json``, else ``missing_field``, else ``bad_time``."""
    return (_classified_payloads(payloads)
            .filter(F.col("reason").isNotNull())
            .select("frame_id", "payload", "reason"))


def feed_outcomes(frames: DataFrame, drop_domains: tuple[str, ...] = CANARY_DOMAINS) -> DataFrame:
    """One row per frame with its outcome: ``event``, ``rejected``, ``canary`` or
    ``not_message`` (comments, other event types, frames without data). One pass
    over the frames, no join."""
    classified = classify_feed_payloads(frame_payloads(frames), drop_domains)
    outcome = F.when(F.col("payload").isNull(), F.lit("not_message")).otherwise(F.col("outcome"))
    return classified.select("frame_id", outcome.alias("outcome"))
