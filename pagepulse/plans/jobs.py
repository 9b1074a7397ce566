"""Jobs over a folder of stored tables: each takes ``(spark, base)`` and returns the
result as a DataFrame.

``base`` is a folder holding ``page_creations.parquet`` (decoded page events, with
arrival time), ``page_history.parquet`` (the exported per-user page table),
``topic_records.parquet`` (raw event-topic records), ``feed_frames.parquet``
(captured feed frames) and ``api_requests.parquet`` (the read API's request log).
Nothing is collected: every job is one lazy plan, so Catalyst prunes columns and
pushes filters into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.operators import activity, alerts, bots, lookups, news, reports, spam, tables
from pagepulse.operators.lateness import Lateness
from pagepulse.schemas import EVENT_FIELDS
from pagepulse.sources import feed, topic
from pagepulse.sources.tables import read_table

# Report time of the hourly report, the domain list and their relatives when no
# other is given: a fixed clock makes reruns reproducible.
REPORT_AS_OF = "2026-02-15T12:30:00+00:00"
# Report time of the batch job over the stored table, where stored and new
# events meet.
STORE_AS_OF = "2026-02-14T08:30:00+00:00"

# Watermark delays of the streaming queries.
SPIKE_DELAY = "1 hour"
BURST_DELAY = "10 minutes"
BOT_MINUTE_DELAY = "1 minute"
FLOOD_DELAY = "10 minutes"
DASHBOARD_DELAY = "2 minutes"
AUTHOR_DELAY = "2 minutes"


# ---------------------------------------------------------------- inputs

def page_creations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "page_creations")


def page_history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "page_history")


def topic_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "topic_records")


def feed_frames(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_frames")


def api_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_requests")


# ---------------------------------------------------------------- activity

def language_activity(spark, base):
    return activity.language_activity(page_creations(spark, base))


def language_activity_approx(spark, base):
    return activity.language_activity(page_creations(spark, base), exact=False)


def language_trend(spark, base):
    return activity.language_trend(activity.language_activity(page_creations(spark, base)))


def domain_snapshot(spark, base, as_of=REPORT_AS_OF):
    return lookups.domain_snapshot(language_trend(spark, base), as_of)


def domain_snapshot_hourly(spark, base, as_of=REPORT_AS_OF):
    hourly = activity.language_trend(
        activity.language_activity(page_creations(spark, base), size="1 hour"))
    return lookups.domain_snapshot(hourly, as_of)


# ---------------------------------------------------------------- spam

def user_activity_windows(spark, base):
    return spam.user_activity_windows(page_creations(spark, base))


def user_activity_windows_approx(spark, base):
    return spam.user_activity_windows(page_creations(spark, base), exact=False)


def title_length_alerts(spark, base):
    return spam.title_length_alerts(page_creations(spark, base))


def title_pattern_alerts(spark, base):
    return spam.title_pattern_alerts(page_creations(spark, base))


def suspicious_user_alerts(spark, base):
    return spam.suspicious_user_alerts(user_activity_windows(spark, base))


def suspicious_user_alerts_approx(spark, base):
    return spam.suspicious_user_alerts(user_activity_windows_approx(spark, base))


def spam_alerts(spark, base):
    ev = page_creations(spark, base)
    titles = spam.title_length_alerts(ev).unionByName(spam.title_pattern_alerts(ev))
    return alerts.spam_alerts(titles, spam.suspicious_user_alerts(spam.user_activity_windows(ev)))


# ---------------------------------------------------------------- news

def domain_page_counts(spark, base):
    return news.domain_page_counts(page_creations(spark, base))


def activity_spikes(spark, base):
    return news.activity_spikes(domain_page_counts(spark, base))


def title_keywords(spark, base):
    return news.title_keywords(page_creations(spark, base))


def keyword_bursts(spark, base):
    return news.keyword_bursts(page_creations(spark, base))


def breaking_news_alerts(spark, base):
    ev = page_creations(spark, base)
    return alerts.breaking_news_alerts(news.activity_spikes(news.domain_page_counts(ev)),
                                       news.keyword_bursts(ev))


# ---------------------------------------------------------------- bots

def bot_activity_minutes(spark, base):
    return bots.bot_activity_minutes(page_creations(spark, base))


def bot_share_alerts(spark, base):
    return bots.bot_share_alerts(bot_activity_minutes(spark, base))


def bot_share_alerts_80(spark, base):
    return bots.bot_share_alerts(bot_activity_minutes(spark, base), threshold_pct=80.0)


def bot_floods(spark, base):
    return bots.bot_floods(page_creations(spark, base))


def bot_alerts(spark, base):
    ev = page_creations(spark, base)
    return alerts.bot_alerts(bots.bot_share_alerts(bots.bot_activity_minutes(ev)), bots.bot_floods(ev))


def alert_incidents(spark, base):
    """News, bot and author alerts merged into incidents with their duration and peak."""
    window = ("window_start", "window_end")
    news_rows = breaking_news_alerts(spark, base).select("alert_type", "subject", *window, F.col("magnitude").cast("double").alias("measure"))
    bot_rows = bot_alerts(spark, base).select("alert_type", F.col("user_name").alias("subject"), *window, "measure")
    users = suspicious_user_alerts(spark, base).select(F.lit("suspicious_user").alias("alert_type"), F.col("user_name").alias("subject"), *window,
                                                       F.col("total_pages_created").cast("double").alias("measure"))
    return alerts.alert_incidents(news_rows.unionByName(bot_rows).unionByName(users))


def alert_messages(spark, base):
    ev = page_creations(spark, base)
    return alerts.alert_messages(_all_alerts(ev))


def _all_alerts(ev: DataFrame) -> dict[str, DataFrame]:
    return {
        "activity_spikes": news.activity_spikes(news.domain_page_counts(ev)),
        "keyword_bursts": news.keyword_bursts(ev),
        "bot_share_alerts": bots.bot_share_alerts(bots.bot_activity_minutes(ev)),
        "bot_floods": bots.bot_floods(ev),
        "title_length_alerts": spam.title_length_alerts(ev),
        "title_pattern_alerts": spam.title_pattern_alerts(ev),
        "suspicious_user_alerts": spam.suspicious_user_alerts(spam.user_activity_windows(ev)),
    }


# ---------------------------------------------------------------- reports

def recent_complete_hours(spark, base, as_of=REPORT_AS_OF):
    return reports.recent_complete_hours(page_creations(spark, base), as_of).select(*EVENT_FIELDS, "hour")


def hourly_stats(spark, base, as_of=REPORT_AS_OF):
    return reports.hourly_stats(page_creations(spark, base), as_of)


def hourly_stats_approx(spark, base, as_of=REPORT_AS_OF):
    return reports.hourly_stats(page_creations(spark, base), as_of, exact=False)


def hourly_top_authors(spark, base, as_of=REPORT_AS_OF):
    return reports.hourly_top_authors(page_creations(spark, base), as_of)


def hourly_activity(spark, base, as_of=REPORT_AS_OF):
    return reports.hourly_activity(page_creations(spark, base), as_of)


def hourly_activity_backfill(spark, base):
    return reports.hourly_activity_backfill(page_creations(spark, base))


def editor_gaps(spark, base):
    return reports.editor_gaps(page_creations(spark, base))


def editor_stats(spark, base):
    return reports.editor_stats(page_creations(spark, base))


def editor_stats_approx(spark, base):
    return reports.editor_stats(page_creations(spark, base), exact=False)


def editor_specialization(spark, base):
    return reports.editor_specialization(page_creations(spark, base))


def editor_patterns(spark, base):
    return reports.editor_patterns(page_creations(spark, base))


def editor_patterns_approx(spark, base):
    return reports.editor_patterns(page_creations(spark, base), exact=False)


# ---------------------------------------------------------------- ingestion

def sse_message_payloads(spark, base):
    return feed.sse_message_payloads(feed_frames(spark, base))


def normalize_feed_events(spark, base):
    return feed.normalize_feed_events(sse_message_payloads(spark, base))


def feed_rejects(spark, base):
    return feed.feed_rejects(sse_message_payloads(spark, base))


def encode_events(spark, base):
    return topic.encode_events(page_creations(spark, base))


def decode_topic_events(spark, base):
    return topic.decode_topic_events(topic_records(spark, base))


def topic_rejects(spark, base):
    return topic.topic_rejects(topic_records(spark, base))


# ---------------------------------------------------------------- page tables

def page_events_table(spark, base):
    return tables.page_events_table(page_creations(spark, base))


def page_events_table_lossless(spark, base):
    return tables.page_events_table_lossless(page_creations(spark, base))


def pages_by_id_table(spark, base):
    return tables.pages_by_id_table(page_creations(spark, base))


def pages_by_domain_table(spark, base):
    return tables.pages_by_domain_table(page_creations(spark, base))


def page_history_merge(spark, base):
    return tables.page_history_merge(page_history(spark, base),
                                     tables.page_events_table(page_creations(spark, base)))


# ---------------------------------------------------------------- lookups

def api_request_validation(spark, base):
    return lookups.validate_requests(api_requests(spark, base))


def _validated(spark, base):
    return lookups.validate_requests(api_requests(spark, base))


def domain_snapshot_requests(spark, base):
    return lookups.domain_snapshot_requests(_validated(spark, base), api_requests(spark, base),
                                            language_trend(spark, base))


def user_pages_requests(spark, base):
    return lookups.user_pages_requests(_validated(spark, base), page_events_table(spark, base))


def page_details_requests(spark, base):
    return lookups.page_details_requests(_validated(spark, base), pages_by_id_table(spark, base))


def domain_pages_requests(spark, base):
    return lookups.domain_pages_requests(_validated(spark, base), pages_by_domain_table(spark, base))


def hourly_report_requests(spark, base):
    return lookups.hourly_report_requests(_validated(spark, base), api_requests(spark, base),
                                          hourly_activity_backfill(spark, base))


def active_editors_requests(spark, base):
    return lookups.active_editors_requests(_validated(spark, base), editor_patterns(spark, base))


def api_lookup_batch(spark, base):
    validated = _validated(spark, base)
    requested = api_requests(spark, base)
    ev = page_creations(spark, base)
    answers = {
        lookups.ROUTE_DOMAINS: lookups.domain_snapshot_requests(
            validated, requested, activity.language_trend(activity.language_activity(ev))),
        lookups.ROUTE_USER_PAGES: lookups.user_pages_requests(validated, tables.page_events_table(ev)),
        lookups.ROUTE_PAGE: lookups.page_details_requests(validated, tables.pages_by_id_table(ev)),
        lookups.ROUTE_DOMAIN_PAGES: lookups.domain_pages_requests(validated,
                                                                  tables.pages_by_domain_table(ev)),
        lookups.ROUTE_HOURLY: lookups.hourly_report_requests(validated, requested,
                                                             reports.hourly_activity_backfill(ev)),
    }
    editor_counts = lookups.editor_floor_counts(validated, reports.editor_patterns(ev))
    return lookups.api_lookup_batch(validated, answers, editor_counts)


# ---------------------------------------------------------------- streams, final results

def _late(ev, delay):
    return Lateness(ev, delay)


def bot_activity_stream(spark, base):
    """Final per-minute bot activity of the stream, late rows excluded."""
    ev = page_creations(spark, base)
    return (bots.bot_activity_minutes(ev, lateness=_late(ev, BOT_MINUTE_DELAY))
            .drop("bot_activity"))


def bot_activity_minutes_stream_final(spark, base):
    """Final per-minute bot activity of the stream, with the numeric share."""
    ev = page_creations(spark, base)
    return bots.bot_activity_minutes(ev, lateness=_late(ev, BOT_MINUTE_DELAY))


def bot_floods_stream(spark, base):
    ev = page_creations(spark, base)
    return bots.bot_floods(ev, lateness=_late(ev, FLOOD_DELAY))


def keyword_bursts_stream(spark, base):
    ev = page_creations(spark, base)
    return news.keyword_bursts(ev, lateness=_late(ev, BURST_DELAY))


def activity_spikes_stream(spark, base):
    ev = page_creations(spark, base)
    return news.activity_spikes(news.domain_page_counts(ev, lateness=_late(ev, SPIKE_DELAY)))


def suspicious_users_stream(spark, base):
    ev = page_creations(spark, base)
    return spam.suspicious_user_alerts(
        spam.user_activity_windows(ev, lateness=_late(ev, AUTHOR_DELAY)))


def title_alerts_stream(spark, base):
    ev = page_creations(spark, base)
    return spam.title_length_alerts(ev).unionByName(spam.title_pattern_alerts(ev))


def language_dashboard_stream(spark, base):
    ev = page_creations(spark, base)
    return activity.language_trend(activity.language_activity(ev, lateness=_late(ev, DASHBOARD_DELAY)))


def bot_monitor_stream(spark, base):
    ev = page_creations(spark, base)
    minutes = bots.bot_activity_minutes(ev, lateness=_late(ev, BOT_MINUTE_DELAY))
    return alerts.bot_alerts(bots.bot_share_alerts(minutes),
                             bots.bot_floods(ev, lateness=_late(ev, FLOOD_DELAY)))


def breaking_news_stream(spark, base):
    ev = page_creations(spark, base)
    spikes = news.activity_spikes(news.domain_page_counts(ev, lateness=_late(ev, SPIKE_DELAY)))
    bursts = news.keyword_bursts(ev, lateness=_late(ev, BURST_DELAY))
    return alerts.breaking_news_alerts(spikes, bursts)


def spam_detector_stream(spark, base):
    ev = page_creations(spark, base)
    titles = spam.title_length_alerts(ev).unionByName(spam.title_pattern_alerts(ev))
    users = spam.suspicious_user_alerts(spam.user_activity_windows(ev, lateness=_late(ev, AUTHOR_DELAY)))
    return alerts.spam_alerts(titles, users)


# ---------------------------------------------------------------- lateness monitoring

# The windowed streaming queries: window size, slide, watermark delay, and
# whether only bot rows enter them.
STREAM_WINDOWS = (
    ("bot_activity_metrics", "1 minute", None, BOT_MINUTE_DELAY, False),
    ("bot_floods", "10 minutes", "1 minute", FLOOD_DELAY, True),
    ("keyword_bursts", "10 minutes", None, BURST_DELAY, False),
    ("activity_spikes", "5 minutes", None, SPIKE_DELAY, False),
    ("suspicious_users", "5 minutes", "1 minute", AUTHOR_DELAY, False),
    ("language_activity", "1 minute", None, DASHBOARD_DELAY, False),
)


def late_row_report(spark, base):
    """Per streaming query and hour of event time: how many row-window
    occurrences the query's watermark leaves out, of all occurrences.

    Output ``query, hour, occurrences, dropped``; a data team watches it to tune
    watermark delays instead of losing late pages silently.
    """
    ev = page_creations(spark, base)
    parts = []
    for name, size, slide, delay, bots_only in STREAM_WINDOWS:
        rows = ev.filter(F.col("user_is_bot")) if bots_only else ev
        occ = Lateness(ev, delay).occurrences(rows.select("dt", "received_at", "user_is_bot"), size, slide,
                                              keep_late=True)
        parts.append(occ.groupBy(F.lit(name).alias("query"),
                                 F.date_trunc("hour", "dt").alias("hour"))
                     .agg(F.count(F.lit(1)).alias("occurrences"),
                          F.count_if("late").alias("dropped")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
