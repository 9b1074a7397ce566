"""The streaming jobs.

Arriving events are stored once, with what decides their lateness
(:mod:`pagepulse.streaming.events`). Each table of the application then has a query of its
own that reads them (:mod:`pagepulse.streaming.queries`). The jobs here replay a stored table
in the order of arrival, stopping and resuming all queries in between, or subscribe to the
event topic. Results equal the backfills of :mod:`pagepulse.plans.jobs`, wherever the stream
is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from pagepulse.operators import activity, alerts, bots, news, spam, tables
from pagepulse.operators.tables import latest_per_key
from pagepulse.plans import jobs
from pagepulse.plans.tables import stored, upserted
from pagepulse.schemas import (ARRIVING_EVENT_SCHEMA, BOT_TOPIC, NEWS_TOPIC, PAGE_EVENTS_COLUMNS, PAGES_BY_DOMAIN_COLUMNS,
                               PAGES_BY_ID_COLUMNS, SPAM_TOPIC, TABLE_KEYS)
from pagepulse.session import ensure_state_on_disk, ensure_utc, table_dir, work_dir
from pagepulse.sources import topic
from pagepulse.sources.tables import row_counts
from pagepulse.streaming.events import EventLog, arrival_spans
from pagepulse.streaming.queries import StreamTable, StreamTables, run_together
from pagepulse.streaming.sinks import upsert_batch
from pagepulse.streaming.windows import StreamWindows

# Spans of arrival time that a replay is cut into; the results do not depend on it.
REPLAY_SPANS = 2

BOT_MINUTES, FLOODS, USERS, DASHBOARD, SPIKES, BURSTS = map(StreamWindows, (
    jobs.BOT_MINUTE_DELAY, jobs.FLOOD_DELAY, jobs.AUTHOR_DELAY, jobs.DASHBOARD_DELAY, jobs.SPIKE_DELAY, jobs.BURST_DELAY))


def _title_alerts(events: DataFrame) -> DataFrame:
    return spam.title_length_alerts(events).unionByName(spam.title_pattern_alerts(events))


def _arrived(events: DataFrame) -> DataFrame:
    return events.where("not is_end").drop("is_end", "seen_dt")


#: The tables with alerts and activity. Those with a topic publish their alerts there.
ALERT_TABLES = {
    "activity_spikes": StreamTable(lambda ev: news.live_activity_spikes(ev, SPIKES), lambda rows, ev: news.with_spike_titles(rows, ev, SPIKES),
                                   NEWS_TOPIC, stamped=True),
    "keyword_bursts": StreamTable(lambda ev: news.frequent_keywords(ev, lateness=BURSTS),
                                  lambda rows, ev: news.with_keyword_titles(rows, ev, lateness=BURSTS), NEWS_TOPIC, stamped=True),
    "bot_activity_metrics": StreamTable(lambda ev: bots.bot_activity_minutes(ev, lateness=BOT_MINUTES), topic=BOT_TOPIC, alerts=bots.bot_share_alerts),
    "bot_floods": StreamTable(lambda ev: bots.bot_floods(ev, lateness=FLOODS), topic=BOT_TOPIC),
    "title_alerts": StreamTable(_title_alerts, topic=SPAM_TOPIC),
    "suspicious_users": StreamTable(lambda ev: spam.suspicious_user_alerts(spam.user_activity_windows(ev, lateness=USERS)), topic=SPAM_TOPIC),
}
ACTIVITY_TABLES = {"language_activity": StreamTable(lambda ev: activity.language_activity(ev, lateness=DASHBOARD))}

#: How each page table picks its rows from all that its stream has written.
PAGE_TABLES = {"page_events": tables.page_events_table, "pages_by_id": tables.pages_by_id_table, "pages_by_domain": tables.pages_by_domain_table}


PAGE_COLUMNS = {"page_events": PAGE_EVENTS_COLUMNS, "pages_by_id": PAGES_BY_ID_COLUMNS, "pages_by_domain": PAGES_BY_DOMAIN_COLUMNS}


def _page_stream_tables() -> dict[str, StreamTable]:
    """Tables that take every row as it arrives, without a shuffle. Few rows are ever replaced."""
    return {name: StreamTable(lambda ev, columns=columns: _arrived(ev).select(*columns, "received_at")) for name, columns in PAGE_COLUMNS.items()}


# ---------------------------------------------------------------- running

def replay(ev: DataFrame, name: str, wanted: dict[str, StreamTable], spans: int = REPLAY_SPANS) -> StreamTables:
    """Stream a stored table in order of arrival until all its windows have closed.

    Every query stops after each span of arrivals and resumes from its checkpoint with the next.
    """
    spark = ev.sparkSession
    app = StreamTables(EventLog(spark, work_dir(spark, name), ev.schema), wanted)
    parts = list(arrival_spans(ev, spans))
    for number, part in enumerate(parts):
        app.log.append(part, number)
        if number == len(parts) - 1:
            app.log.end()
        app.run_available()
    return app


def _replayed(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    app = replay(jobs.page_creations(spark, base), names[0], {n: (ALERT_TABLES | ACTIVITY_TABLES)[n] for n in names})
    return [app.read(n) for n in names]


def topic_arrivals(records: DataFrame, log: EventLog) -> list[DataStreamWriter]:
    """Queries that decode the records of the event topic into ``log`` and put rejected ones aside."""
    checkpoint = lambda rows, name: rows.writeStream.queryName(name).option("checkpointLocation", f"{log.root}/checkpoints/{name}")
    events = topic.decode_topic_events(records, keep=("log_time",)).withColumnRenamed("log_time", "received_at")
    return [checkpoint(events, "arrivals").foreachBatch(log.append),
            checkpoint(topic.topic_rejects(records), "rejects").format("parquet").option("path", f"{log.root}/rejects")]


def read_topic(records: DataFrame, app: StreamTables) -> StreamTables:
    """Take in what the topic holds now and close all windows, as at the end of the topic."""
    run_together([query.trigger(availableNow=True) for query in topic_arrivals(records, app.log)])
    app.log.end()
    app.run_available()
    return app


def live_app(spark: SparkSession, records: DataFrame, root: str, sink: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Run every query of the application on a live topic until one ends.

    ``records`` is a stream of :func:`pagepulse.sources.topic.read_event_stream`. Tables and
    checkpoints lie below ``root``, from which a restart resumes. If a query fails, all others
    are stopped and its failure is raised.
    """
    app = StreamTables(EventLog(spark, root, _topic_events_schema()), ALERT_TABLES | ACTIVITY_TABLES | _page_stream_tables(), sink, options)
    app.run(topic_arrivals(records, app.log))


def _topic_events_schema() -> StructType:
    """Events with their arrival and their place in the topic."""
    return StructType([*ARRIVING_EVENT_SCHEMA.fields, StructField("partition_id", IntegerType()), StructField("record_offset", LongType())])


def _topic_stream(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    # Spark streams a table that is a single file only if its path is a pattern.
    return topic.read_event_stream(spark, "parquet", path=f"{base}/{{topic_records}}.parquet")


# ---------------------------------------------------------------- single streams

def bot_activity_minutes_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute bot and human counts with the bot share, each minute written once."""
    return _replayed(spark, base, "bot_activity_metrics")[0]


def bot_activity_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute bot and human counts, kept in the table ``bot_activity_metrics`` with the share as text only."""
    return _kept(spark, base, bot_activity_minutes_stream(spark, base).drop("bot_activity"), "bot_activity_metrics")


def _kept(spark: SparkSession, base: str, rows: DataFrame, table: str) -> DataFrame:
    """``rows`` upserted into a lasting table."""
    return upserted(spark, rows, table, table_dir(spark, base, table))


def bot_floods_stream(spark: SparkSession, base: str) -> DataFrame:
    """Bots that create too many pages within ten minutes, published as bot alerts."""
    return _replayed(spark, base, "bot_floods")[0]


def keyword_bursts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Words in many new titles within ten minutes, published as news alerts."""
    return _replayed(spark, base, "keyword_bursts")[0]


def activity_spikes_stream(spark: SparkSession, base: str) -> DataFrame:
    """Domains with an unusually busy five minutes, published as news alerts."""
    return _replayed(spark, base, "activity_spikes")[0]


def suspicious_users_stream(spark: SparkSession, base: str) -> DataFrame:
    """Authors who create many pages at once, published as spam alerts."""
    return _replayed(spark, base, "suspicious_users")[0]


def title_alerts_stream(spark: SparkSession, base: str) -> DataFrame:
    """Pages with a suspicious title, published as spam alerts."""
    return _replayed(spark, base, "title_alerts")[0]


def language_dashboard_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per-domain, per-minute activity of the stream, kept in the table ``language_activity``. The
    trend is computed on read, so it is right whatever was upserted last."""
    return activity.language_trend(_kept(spark, base, _replayed(spark, base, "language_activity")[0], "language_activity"))


def bot_monitor_stream(spark: SparkSession, base: str) -> DataFrame:
    """The per-minute bot table and bot floods; both publish to the bot topic."""
    minutes, floods = _replayed(spark, base, "bot_activity_metrics", "bot_floods")
    _kept(spark, base, minutes.drop("bot_activity"), "bot_activity_metrics")
    return alerts.bot_alerts(bots.bot_share_alerts(minutes), floods)


def breaking_news_stream(spark: SparkSession, base: str) -> DataFrame:
    """Activity spikes and keyword bursts; both publish to the news topic."""
    return alerts.breaking_news_alerts(*_replayed(spark, base, "activity_spikes", "keyword_bursts"))


def spam_detector_stream(spark: SparkSession, base: str) -> DataFrame:
    """Title and author alerts; both publish to the spam topic."""
    return alerts.spam_alerts(*_replayed(spark, base, "title_alerts", "suspicious_users"))


# ---------------------------------------------------------------- the event topic

def topic_alerts(app: StreamTables) -> DataFrame:
    """``topic, alert_type, subject, event_time, measure`` of every alert in the tables of ``app``."""
    spikes, bursts, minutes, floods, titles, users = map(app.read, ALERT_TABLES)
    columns = lambda of, rows, kind, subject, time, measure: rows.select(
        F.lit(of).alias("topic"), kind.alias("alert_type"), subject.cast("string").alias("subject"), F.col(time).alias("event_time"),
        measure.cast("double").alias("measure"))
    news_rows = alerts.breaking_news_alerts(spikes, bursts)
    bot_rows = alerts.bot_alerts(bots.bot_share_alerts(minutes), floods)
    return (columns(NEWS_TOPIC, news_rows, F.col("alert_type"), F.col("subject"), "window_start", F.col("magnitude"))
            .unionByName(columns(BOT_TOPIC, bot_rows, F.col("alert_type"), F.col("user_name"), "window_start", F.col("measure")))
            .unionByName(columns(SPAM_TOPIC, titles, F.col("severity"), F.col("page_id"), "dt", F.lit(None)))
            .unionByName(columns(SPAM_TOPIC, users, F.col("severity"), F.col("user_name"), "window_start", F.col("total_pages_created"))))


def topic_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    """Subscribe to the event topic and publish every alert to its own topic; returns all alerts."""
    app = StreamTables(EventLog(spark, work_dir(spark, "topic-alerts"), _topic_events_schema()), ALERT_TABLES)
    return topic_alerts(read_topic(_topic_stream(spark, base), app))


# ---------------------------------------------------------------- page tables

def event_tables_restart(spark: SparkSession, base: str) -> DataFrame:
    """Keep the page tables current from the stream, across stops and restarts, then write each
    with one row for each key. Returns ``table_name, rows``."""
    app = replay(jobs.page_creations(spark, base), "event-tables", _page_stream_tables())
    return row_counts(spark, {name: stored(spark, pick(app.read(name)), name) for name, pick in PAGE_TABLES.items()})


def _latest_record(rows: DataFrame, name: str) -> DataFrame:
    """The rows of a page table: the last record of each key by append time, of equals the greatest
    page id, partition and offset."""
    order = [c for c in ("received_at", "page_id", "partition_id", "record_offset") if c not in TABLE_KEYS[name]]
    return latest_per_key(rows, TABLE_KEYS[name], tuple(order), tuple(dict.fromkeys([*PAGE_COLUMNS[name], *order])))


def event_store_stream(spark: SparkSession, base: str) -> DataFrame:
    """Decode the topic's records as a stream and keep the three page tables and the
    quarantine current. Returns ``table_name, rows`` of the final tables."""
    wanted = {name: StreamTable(_arrived, lambda rows, _, name=name: _latest_record(rows, name)) for name in PAGE_TABLES}
    app = StreamTables(EventLog(spark, work_dir(spark, "event-store"), _topic_events_schema()), wanted)
    records = _topic_stream(spark, base)
    read_topic(records, app)
    rejects = spark.read.schema(topic.topic_rejects(records).schema).parquet(f"{app.log.root}/rejects")
    return row_counts(spark, {name: _latest_record(app.read(name), name) for name in PAGE_TABLES} | {"rejects": rejects})


# ---------------------------------------------------------------- the whole application

def app_sinks(app: StreamTables) -> dict[str, DataFrame]:
    """The application's tables and alert feeds, by sink name."""
    titles, minutes = app.read("title_alerts"), app.read("bot_activity_metrics")
    pages = {name: pick(app.read(name)) for name, pick in PAGE_TABLES.items()}
    same = {name: app.read(name) for name in ("language_activity", "activity_spikes", "keyword_bursts", "bot_floods")}
    return pages | same | {
        "bot_activity_metrics": minutes,
        "bot_share": bots.bot_share_alerts(minutes),
        "spam_low": titles.filter(F.col("severity") == "low"),
        "spam_medium": titles.filter(F.col("severity") == "medium"),
        "spam_high": app.read("suspicious_users"),
    }


def streaming_app(spark: SparkSession, base: str) -> DataFrame:
    """Every streaming query of the application from one event stream, one checkpoint each.
    Returns ``sink, rows``: the final row count of every sink."""
    app = replay(jobs.page_creations(spark, base), "streaming-app", ALERT_TABLES | ACTIVITY_TABLES | _page_stream_tables(), spans=1)
    return row_counts(spark, app_sinks(app), label="sink")


# ---------------------------------------------------------------- early alerts

def early_alert_updates(spark: SparkSession, base: str) -> DataFrame:
    """Update-mode early alerts, as Spark's own streaming aggregation emits them.

    Five-minute domain buckets and ten-minute keyword counts are kept in Spark's
    state store with their watermarks and re-emitted whenever they change while
    their window is open. Each trigger upserts the changed buckets and re-checks
    the spike rule on the hours they touch, reading only buckets within an hour
    of them; keyword windows re-alert whenever their count still passes the
    floor. Output ``batch_id, alert_type,
    window_start, window_end, subject, magnitude``: every emitted update.
    """
    ensure_state_on_disk(spark)
    root, ev = work_dir(spark, "early_alert_updates"), jobs.page_creations(spark, base)
    log = EventLog(spark, root, ev.schema)
    events = _arrived(log.stream())

    buckets = (events.withWatermark("dt", jobs.SPIKE_DELAY)
               .groupBy(F.window("dt", "5 minutes"), "domain").agg(F.count(F.lit(1)).alias("new_page_count"))
               .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                       "domain", "new_page_count"))
    words = news.title_keywords(events.withWatermark("dt", jobs.BURST_DELAY), keep=())
    bursts = (words.groupBy(F.window("dt", "10 minutes"), "word").agg(F.count(F.lit(1)).alias("occurrences"))
              .filter(F.col("occurrences") >= 5)
              .select(F.lit("keyword_burst").alias("alert_type"), F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), F.col("word").alias("subject"),
                      F.col("occurrences").alias("magnitude")))

    def on_buckets(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, f"{root}/buckets", batch_id)
        span = batch.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi")).first()
        if span["lo"] is None:
            return
        hour = F.expr("INTERVAL 1 HOUR")
        nearby = (spark.read.option("basePath", f"{root}/buckets").parquet(f"{root}/buckets/batch_id=*")
                  .filter(F.col("window_start").between(F.lit(span["lo"]) - hour, F.lit(span["hi"]) + hour)))
        current = latest_per_key(nearby, ("window_start", "domain"), ("batch_id",),
                                 ("window_start", "window_end", "domain", "new_page_count"))
        touched = batch.select("domain", "window_start").distinct()
        spikes = news.activity_spikes(current.withColumn("sample_pages", F.array()))
        near = spikes.join(touched, (spikes["domain"].eqNullSafe(touched["domain"]))
                           & (touched["window_start"] >= spikes["window_start"])
                           & (touched["window_start"] < spikes["window_end"]), "left_semi")
        upsert_batch(near.select(F.lit("activity_spike").alias("alert_type"), "window_start", "window_end",
                                 F.col("domain").alias("subject"), F.col("pages_last_5min").alias("magnitude")),
                     f"{root}/alerts_spikes", batch_id)

    def on_bursts(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, f"{root}/alerts_bursts", batch_id)

    changed = [rows.writeStream.outputMode("update").option("checkpointLocation", f"{root}/{folder}").foreachBatch(take).trigger(availableNow=True)
               for rows, folder, take in ((buckets, "ck_buckets", on_buckets), (bursts, "ck_bursts", on_bursts))]
    for number, part in enumerate(arrival_spans(ev, REPLAY_SPANS)):
        log.append(part, number)
        run_together(changed)
    parts = []
    for name in ("alerts_spikes", "alerts_bursts"):
        parts.append(spark.read.option("basePath", f"{root}/{name}").parquet(f"{root}/{name}/batch_id=*"))
    return parts[0].unionByName(parts[1]).select("batch_id", "alert_type", "window_start", "window_end",
                                                 "subject", "magnitude")
