"""Request validation edge cases and the laws of ingestion and encoding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pagepulse.plans import jobs, ingest
from pagepulse.sources import feed, topic

NOW = dt.datetime(2026, 2, 14, 11, 30, tzinfo=dt.timezone.utc)
REQ_SCHEMA = ("request_id long, requested_at timestamp, endpoint string, path_value string, from_param string, "
              "to_param string, limit_param string, domain_param string, hours_param string, min_pages_param string")


def test_api_status_codes(spark, base):
    status = jobs.api_lookup_batch(spark, base)
    v = jobs.api_request_validation(spark, base)
    joined = status.join(v, "request_id")
    assert status.count() == jobs.api_requests(spark, base).count()
    assert joined.filter((F.col("outcome") == "invalid") & (F.col("status") != 422)).count() == 0
    assert joined.filter((F.col("outcome") == "bad_range") & (F.col("status") != 400)).count() == 0
    assert joined.filter((F.col("status") != 200) & (F.col("result_rows") != 0)).count() == 0
    users = jobs.user_pages_requests(spark, base).groupBy("request_id").count()
    check = users.join(status, "request_id").filter(F.col("count") != F.col("result_rows"))
    assert check.count() == 0
    editors = jobs.active_editors_requests(spark, base).groupBy("request_id").count()
    check = editors.join(status, "request_id").filter(F.col("count") != F.col("result_rows"))
    assert check.count() == 0


def test_feed_outcomes_partition_frames(spark, base):
    frames = jobs.feed_frames(spark, base)
    counts = {r.outcome: r.frames for r in ingest.feed_ingest_job(spark, base).collect()}
    assert set(counts) == {"event", "rejected", "canary", "not_message"}
    assert sum(counts.values()) == frames.count()
    assert counts["event"] == jobs.normalize_feed_events(spark, base).count()
    assert counts["rejected"] == jobs.feed_rejects(spark, base).count()


def test_feed_frame_parsing(spark):
    # Made-up frames: a comment, an explicit type, several data lines and a non-message event.
    frames = spark.createDataFrame([
        (1, ":keep-alive"),
        (2, "event: message\nid: 1\ndata: {\"a\":\ndata:1}"),
        (3, "data:  two spaces"),
        (4, "event: error\ndata: x"),
        (5, "event: message"),
    ], "frame_id long, frame string")
    got = {r.frame_id: r.payload for r in feed.sse_message_payloads(frames).collect()}
    assert got == {2: "{\"a\":\n1}", 3: " two spaces"}


def test_feed_rejects_reasons(spark):
    # Made-up payloads, each breaking one rule.
    good = '{"meta":{"id":"i","domain":"d"},"performer":{"user_text":"u"},"dt":"2026-02-14T00:00:00Z"}'
    payloads = spark.createDataFrame([
        (1, good), (2, '{"meta":{"id":"i"'), (3, '{"meta":{"domain":"d"},"performer":{"user_text":"u"},"dt":"2026-02-14T00:00:00Z"}'),
        (4, good.replace("2026-02-14T00:00:00Z", "14/02/2026 00:00:00")), (5, good.replace('"d"}', '"canary"}')),
        (6, good.replace('"u"}', '"u","user_edit_count":"12","user_is_bot":"true"}')),
    ], "frame_id long, payload string")
    reasons = {r.frame_id: r.reason for r in feed.feed_rejects(payloads).collect()}
    assert reasons == {2: "invalid_json", 3: "missing_field", 4: "bad_time"}
    events = {r.frame_id: r for r in feed.normalize_feed_events(payloads).collect()}
    assert set(events) == {1, 6}
    assert events[6].user_edit_count is None and events[6].user_is_bot is None


def test_encode_decode_round_trip(spark, base):
    ev = jobs.page_creations(spark, base).select("page_title", "page_id", "user_name", "user_is_bot",
                                                 "user_edit_count", "domain", "dt")
    complete = ev.filter(F.col("user_name").isNotNull() & F.col("domain").isNotNull())
    encoded = topic.encode_events(complete).select(
        F.lit(0).alias("partition_id"), F.monotonically_increasing_id().alias("record_offset"),
        F.current_timestamp().alias("log_time"), F.col("value").cast("binary").alias("record_value"))
    decoded = topic.decode_topic_events(encoded).drop("partition_id", "record_offset")
    assert decoded.exceptAll(complete).count() == 0 and complete.exceptAll(decoded).count() == 0


def test_topic_records_split_exactly(spark, base):
    records = jobs.topic_records(spark, base)
    assert (jobs.decode_topic_events(spark, base).count() + jobs.topic_rejects(spark, base).count()
            == records.count())
