"""The streaming jobs give the backfill results wherever the stream is cut, across stops and repeated batches."""

from __future__ import annotations

import datetime as dt
import json
from bisect import bisect_left

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from compare import spark_rows
from datasets import data_dir

from pagepulse.operators import bots, tables
from pagepulse.operators.lateness import Lateness
from pagepulse.plans import jobs, streams
from pagepulse.session import work_dir
from pagepulse.sources import topic
from pagepulse.streaming.events import EventLog, arrival_spans
from pagepulse.streaming.queries import StreamTable, StreamTables, run_together
from pagepulse.streaming.sinks import read_written, write_once

STREAMS = ["bot_activity_stream", "bot_floods_stream", "keyword_bursts_stream", "activity_spikes_stream", "suspicious_users_stream",
           "title_alerts_stream", "language_dashboard_stream", "bot_monitor_stream", "breaking_news_stream", "spam_detector_stream"]


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def app(spark, odd):
    """All tables, from a replay that stops and resumes twice."""
    everything = streams.ALERT_TABLES | streams.ACTIVITY_TABLES | streams._page_stream_tables()
    return streams.replay(jobs.page_creations(spark, odd), "everything", everything, spans=3)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_equals_backfill(spark, odd, app, name, monkeypatch):
    monkeypatch.setattr(streams, "replay", lambda *_: app)
    assert spark_rows(getattr(streams, name)(spark, odd)) == spark_rows(getattr(jobs, name)(spark, odd))


def test_page_tables_keep_every_event_once(spark, odd, app):
    events = jobs.page_creations(spark, odd)
    for name, pick in streams.PAGE_TABLES.items():
        assert spark_rows(pick(app.read(name))) == spark_rows(pick(events))


def test_alerts_are_published_once(app):
    users = app.messages("suspicious_users")
    assert users.count() == app.read("suspicious_users").count() > 0
    assert json.loads(users.first().value)["severity"] == "high"
    assert app.messages("bot_activity_metrics").count() == bots.bot_share_alerts(app.read("bot_activity_metrics")).count()
    spike = json.loads(app.messages("activity_spikes").first().value)
    assert {"alert_time", "sample_pages", "window_start"} <= spike.keys()


def test_seen_time_for_any_cut(spark):
    start = dt.datetime(2026, 2, 14)
    # Arrivals made up for the test: equal ones, some hours apart, event times in any order.
    arrivals = [0, 0, 1, 1, 1, 3, 3600, 3600, 3601, 90_000, 90_000, 90_000]
    times = [5, 9, 2, 30, 7, 1, 20, 80, 3, 4, 100, 6]
    rows = [(start + dt.timedelta(seconds=t), start + dt.timedelta(seconds=a), i) for i, (t, a) in enumerate(zip(times, arrivals, strict=True))]
    wanted = {i: max(times[:bisect_left(arrivals, a)], default=None) for i, a in enumerate(arrivals)}
    events = spark.createDataFrame(rows, "dt timestamp, received_at timestamp, id int")
    for cuts in ([], [4], [1, 3, 4, 8, 10], range(1, 12)):
        log = EventLog(spark, work_dir(spark, "cuts"), events.schema)
        for number, (a, b) in enumerate(zip([0, *cuts], [*cuts, 12], strict=True)):
            log.append(events.where(F.col("id").between(a, b - 1)), number)
            log.append(events, number)  # the batch is run again after a failure
        found = {r.id: r.seen_dt and int((r.seen_dt - start).total_seconds()) for r in log.table().collect()}
        assert found == wanted


def test_written_once_and_read_whole(spark):
    folder = work_dir(spark, "once")
    schema = spark.range(3).schema
    assert read_written(spark, folder, schema).count() == 0
    assert [write_once(spark.range(n), folder, number) for n, number in ((3, 0), (9, 0), (2, 5))] == [True, False, True]
    assert read_written(spark, folder, schema).count() == 5


def failing(rows, number):
    raise ValueError("made up for the test")


def test_one_failure_ends_all_queries(spark):
    slow = lambda name: spark.readStream.format("rate").load().writeStream.queryName(name).trigger(processingTime="1 second")
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        run_together([slow("fine").foreachBatch(lambda rows, _: None), slow("broken").foreachBatch(failing)])
    assert not spark.streams.active


def test_state_is_kept_on_disk_in_any_session(spark, odd):
    other = spark.newSession()
    other.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    app = streams.replay(jobs.page_creations(other, odd), "state", {"bot_floods": streams.ALERT_TABLES["bot_floods"]}, spans=1)
    offsets = other.read.text(f"{app.log.root}/checkpoints/bot_floods/offsets").where("value like '%stateStore.providerClass%'").collect()
    assert offsets and all("RocksDBStateStoreProvider" in row.value for row in offsets)


def test_restart_after_a_failure_loses_nothing(spark, odd):
    parts = list(arrival_spans(jobs.page_creations(spark, odd), 2))
    log = EventLog(spark, work_dir(spark, "restart"), parts[0].schema)
    log.append(parts[0], 0)
    floods = streams.ALERT_TABLES["bot_floods"]
    with pytest.raises(StreamingQueryException):
        StreamTables(log, {"bot_floods": StreamTable(floods.build, lambda *_: failing(*_))}).run_available()
    log.append(parts[1], 1)
    log.end()
    app = StreamTables(log, {"bot_floods": floods})
    app.run_available()
    assert spark_rows(app.read("bot_floods")) == spark_rows(jobs.bot_floods_stream(spark, odd))


def test_stream_of_no_events(spark, odd):
    app = streams.replay(jobs.page_creations(spark, odd).where("false"), "no-events", streams.ALERT_TABLES)
    assert streams.topic_alerts(app).count() == 0


# ---------------------------------------------------------------- the event topic

def expected_alerts(events):
    """All alerts of the topic's events, computed from the whole table."""
    late = lambda delay: Lateness(events, delay)
    spikes = jobs.news.activity_spikes(jobs.news.domain_page_counts(events, lateness=late(jobs.SPIKE_DELAY)))
    bursts = jobs.news.keyword_bursts(events, lateness=late(jobs.BURST_DELAY))
    shares = bots.bot_share_alerts(bots.bot_activity_minutes(events, lateness=late(jobs.BOT_MINUTE_DELAY)))
    floods = bots.bot_floods(events, lateness=late(jobs.FLOOD_DELAY))
    titles = jobs.spam.title_length_alerts(events).unionByName(jobs.spam.title_pattern_alerts(events))
    users = jobs.spam.suspicious_user_alerts(jobs.spam.user_activity_windows(events, lateness=late(jobs.AUTHOR_DELAY)))
    parts = [spikes.selectExpr("'breaking-news-alerts'", "'activity_spike'", "domain", "window_start", "double(pages_last_5min)"),
             bursts.selectExpr("'breaking-news-alerts'", "'keyword_burst'", "keyword", "window_start", "double(occurrences)"),
             shares.selectExpr("'bot-alerts'", "'bot_share'", "string(null)", "window_start", "double(bot_activity)"),
             floods.selectExpr("'bot-alerts'", "'bot_flood'", "user_name", "window_start", "double(bot_pages)"),
             titles.selectExpr("'spam-alerts'", "severity", "page_id", "dt", "double(null)"),
             users.selectExpr("'spam-alerts'", "'high'", "user_name", "window_start", "double(total_pages_created)")]
    return sum((spark_rows(part) for part in parts[1:]), spark_rows(parts[0]))


def test_topic_alerts_for_any_batches(spark, base):
    records = jobs.topic_records(spark, base)
    expected = expected_alerts(topic.arriving_events(records))
    assert spark_rows(streams.topic_alerts_job(spark, base)) == expected
    root = work_dir(spark, "topic-in-parts")
    app = StreamTables(EventLog(spark, root, streams._topic_events_schema()), streams.ALERT_TABLES)
    for part in arrival_spans(records.withColumn("received_at", F.col("log_time")), 3):
        part.drop("received_at").write.mode("append").parquet(f"{root}/records")
        run_together([q.trigger(availableNow=True) for q in streams.topic_arrivals(topic.read_event_stream(spark, "parquet", path=f"{root}/records"), app.log)])
        app.run_available()
    app.log.end()
    app.run_available()
    assert spark_rows(streams.topic_alerts(app)) == expected
    assert spark.read.parquet(f"{root}/rejects").count() == topic.topic_rejects(records).count()


def test_event_store_counts(spark, base):
    counts = {r.table_name: r.rows for r in streams.event_store_stream(spark, base).collect()}
    decoded = jobs.decode_topic_events(spark, base)
    assert counts == {"rejects": jobs.topic_rejects(spark, base).count(), "pages_by_id": decoded.select("page_id").distinct().count(),
                      "page_events": decoded.select("user_name", "dt").distinct().count(),
                      "pages_by_domain": decoded.select("domain", "dt", "page_id").distinct().count()}


def test_older_records_do_not_replace_newer_ones(spark):
    columns = "page_id string, user_name string, user_is_bot boolean, dt timestamp, domain string, page_title string, received_at timestamp, partition_id int, record_offset long"
    at = dt.datetime(2026, 2, 14)
    row = lambda title, seconds, partition: ("p", "u", False, at, "d", title, at + dt.timedelta(seconds=seconds), partition, 0)
    batches = [spark.createDataFrame([row(*x)], columns) for x in (("new", 9, 0), ("old", 3, 1))]
    for name in streams.PAGE_TABLES:
        kept = [streams._latest_record(b, name) for b in batches]
        assert streams._latest_record(kept[0].unionByName(kept[1]), name).first().page_title == "new"


def test_event_tables_restart(spark, odd):
    events = jobs.page_creations(spark, odd)
    assert {r.table_name: r.rows for r in streams.event_tables_restart(spark, odd).collect()} == {
        "page_events": tables.page_events_table(events).count(), "pages_by_id": tables.pages_by_id_table(events).count(),
        "pages_by_domain": tables.pages_by_domain_table(events).count()}


def test_alert_messages_published(spark, base):
    from pagepulse.plans import tables as stored_tables
    published = stored_tables.alert_messages(spark, base)
    assert published.count() == jobs.alert_messages(spark, base).count()
    row = published.filter("source = 'bot_floods'").first()
    assert row.topic == "bot-alerts" and json.loads(row.value)["bot_pages"] > 50


def test_early_alerts_are_sound(spark, odd):
    updates = streams.early_alert_updates(spark, odd)
    words = updates.filter(F.col("alert_type") == "keyword_burst")
    assert words.filter(F.col("magnitude") < 5).count() == 0
    final = jobs.keyword_bursts(spark, odd).select("window_start", F.col("keyword").alias("subject"), "occurrences")
    peak = words.groupBy("window_start", "subject").agg(F.max("magnitude").alias("m"))
    joined = peak.join(final, ["window_start", "subject"], "left")
    assert joined.filter(F.col("occurrences").isNull() | (F.col("m") > F.col("occurrences"))).count() == 0
    spikes = updates.filter(F.col("alert_type") == "activity_spike")
    assert spikes.count() > 0 and spikes.filter(F.col("magnitude") < 3).count() == 0
