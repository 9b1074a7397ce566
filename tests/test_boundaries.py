"""Both sides of every threshold, ties and NULLs, on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagepulse.operators import activity, bots, news, reports, spam, tables
from pagepulse.schemas import ARRIVING_EVENT_SCHEMA

T0 = dt.datetime(2026, 2, 14, 0, 0, 0)


def events(spark, rows):
    """Rows of (offset seconds, user, is_bot, domain, title, page_id, edit_count)."""
    data = []
    for i, r in enumerate(rows):
        sec, user, bot, domain, title = r[:5]
        pid = r[5] if len(r) > 5 else f"p{i:05d}"
        edits = r[6] if len(r) > 6 else None
        t = T0 + dt.timedelta(seconds=sec)
        data.append((title, pid, user, bot, edits, domain, t, t + dt.timedelta(seconds=1)))
    return spark.createDataFrame(data, ARRIVING_EVENT_SCHEMA)


def test_bucket_edges(spark):
    ev = events(spark, [(299, "u", False, "d", "x"), (300, "u", False, "d", "y")])
    rows = news.domain_page_counts(ev).orderBy("window_start").collect()
    assert [r.new_page_count for r in rows] == [1, 1]


@pytest.mark.parametrize("counts, alert", [((1, 1, 1, 9), True), ((1, 1, 1, 8), False),
                                            ((1, 1, 100), False), ((9, 1, 1, 1), True)])
def test_spike_ratio(spark, counts, alert):
    rows = []
    for b, n in enumerate(counts):
        rows += [(b * 300 + i, "u", False, "d", f"t{b}") for i in range(n)]
    spikes = news.activity_spikes(news.domain_page_counts(events(spark, rows)))
    hour = spikes.filter(F.col("window_start") == F.lit(T0)).collect()
    assert bool(hour) == alert
    if alert:
        assert hour[0].pages_last_5min == max(counts)


def test_keyword_floor(spark):
    four = events(spark, [(i, "u", False, "d", "Fox") for i in range(4)])
    five = events(spark, [(i, "u", False, "d", "Fox") for i in range(5)])
    once = events(spark, [(0, "u", False, "d", "fox fox fox fox fox")])
    assert news.keyword_bursts(four).count() == 0
    assert news.keyword_bursts(five).count() == 1
    assert news.keyword_bursts(once).first().occurrences == 5


def test_bot_share(spark):
    one_in_eight = events(spark, [(0, "b", True, "d", "x")] + [(i, "h", False, "d", "x") for i in range(7)])
    assert bots.bot_activity_minutes(one_in_eight).first().bot_activity_percentage == "12.5%"
    only_null = events(spark, [(0, "n", None, "d", "x")])
    r = bots.bot_activity_minutes(only_null).first()
    assert (r.bot_count, r.human_count, r.bot_activity) == (0, 0, None)
    low = events(spark, [(0, "b", True, "d", "x")] + [(i % 60, "h", False, "d", "x") for i in range(124)])
    high = events(spark, [(0, "b", True, "d", "x")] + [(i % 60, "h", False, "d", "x") for i in range(99)])
    assert bots.bot_activity_minutes(low).first().bot_activity == 0.8
    assert bots.bot_share_alerts(bots.bot_activity_minutes(low)).count() == 0
    assert bots.bot_share_alerts(bots.bot_activity_minutes(high)).count() == 1


def test_bot_floods(spark):
    fifty = events(spark, [(i % 60, "b", True, "d", "x") for i in range(50)])
    fifty_one = events(spark, [(i % 60, "b", True, "d", "x") for i in range(51)])
    human = events(spark, [(i % 60, "h", False, "d", "x") for i in range(51)])
    assert bots.bot_floods(fifty).count() == 0
    assert bots.bot_floods(fifty_one).count() == 10
    assert bots.bot_floods(human).count() == 0


def test_trend_skips_empty_minutes(spark):
    rows = ([(0, "u", False, "d", "x")] * 3 + [(60, "u", False, "d", "x")] * 5
            + [(300, "u", False, "d", "x")] * 2)
    trend = activity.language_trend(activity.language_activity(events(spark, rows)))
    assert [r.trend for r in trend.orderBy("window_start").collect()] == [0, 2, -3]


@pytest.mark.parametrize("title, low", [("abc", True), ("abcd", False), ("x" * 39, False), ("x" * 40, True),
                                         (None, False), ("", True)])
def test_title_length(spark, title, low):
    assert (spam.title_length_alerts(events(spark, [(0, "u", False, "d", title)])).count() == 1) == low


@pytest.mark.parametrize("title, medium", [
    ("http://x", True), ("Census 2024", True), ("1 2 3 4", True), ("a1b2c3d4e5f6g7", True),
    ("HTTP://x", False), ("Route 123", False), ("1_2_3_4", False), ("a1b2c3d4e5f6", False)])
def test_title_patterns(spark, title, medium):
    assert (spam.title_pattern_alerts(events(spark, [(0, "u", False, "d", title)])).count() == 1) == medium


def _suspicious(spark, rows):
    return spam.suspicious_user_alerts(spam.user_activity_windows(events(spark, rows)))


def test_suspicious_busy_humans(spark):
    ten = [(i, "h", False, "d", "x") for i in range(10)]
    eleven = [(i, "h", False, "d", "x") for i in range(11)]
    bot = [(i, "b", True, "d", "x") for i in range(11)]
    null_flag = [(i, "n", None, "d", "x") for i in range(11)]
    assert _suspicious(spark, ten).count() == 0
    assert _suspicious(spark, eleven).count() == 5
    assert _suspicious(spark, bot).count() == 0
    assert _suspicious(spark, null_flag).count() == 0


@pytest.mark.parametrize("edits, bot, alert", [(2, False, True), (2, True, True), (3, False, False),
                                                (None, False, False)])
def test_suspicious_newcomers(spark, edits, bot, alert):
    rows = [(0, "n", bot, "d1", "x", "p1", edits), (1, "n", bot, "d2", "y", "p2", edits)]
    assert (_suspicious(spark, rows).count() > 0) == alert


def test_recent_hours_edges(spark):
    at = [(4 * 3600 + 59 * 60 + 59), 5 * 3600, 10 * 3600 + 59 * 60 + 59, 11 * 3600]
    ev = events(spark, [(s, "u", False, "d", "x") for s in at])
    got = reports.recent_complete_hours(ev, T0 + dt.timedelta(hours=11, minutes=30)).count()
    assert got == 2


@pytest.mark.parametrize("bots_n, humans_n, ratio", [(3, 0, 3.0), (1, 3, 0.33), (0, 0, 0.0)])
def test_bot_human_ratio(spark, bots_n, humans_n, ratio):
    rows = ([(3600 + i, f"b{i}", True, "d", "x") for i in range(bots_n)]
            + [(3600 + i, f"h{i}", False, "d", "x") for i in range(humans_n)]
            + [(3600, "z", None, "d", "x")])
    got = reports.hourly_stats(events(spark, rows), T0 + dt.timedelta(hours=3)).first()
    assert got.bot_human_ratio == ratio


def test_top_authors_ties_by_name(spark):
    rows = [(3600 + i, f"user{i:02d}", False, "d", "x") for i in range(11)]
    top = reports.hourly_top_authors(events(spark, rows), T0 + dt.timedelta(hours=3)).first().top_authors
    assert [a.name for a in top] == [f"user{i:02d}" for i in range(10)]


def test_editor_gap_mean_and_floor(spark):
    rows = [(s, "e", False, "d", "x") for s in (0, 10, 30, 60, 100)] + [(s, "f", False, "d", "x") for s in range(4)]
    stats = reports.editor_stats(events(spark, rows)).collect()
    assert [(r.user_name, r.avg_gap_seconds) for r in stats] == [("e", 25.0)]


def test_editor_gaps_cross_segments(spark):
    rows = [(s, "e", False, "d", "x") for s in (0, 10, 130, 3700)]
    gaps = reports.editor_gaps(events(spark, rows)).orderBy("dt").collect()
    assert [g.time_diff for g in gaps] == [None, 10, 120, 3570]


def test_specialization_tie_and_null(spark):
    tie = [(0, "e", False, "b.example", "x"), (1, "e", False, "a.example", "x")]
    assert reports.editor_specialization(events(spark, tie)).first().specialization == "a.example"
    null_tie = [(0, "e", False, None, "x"), (1, "e", False, "z.example", "x")]
    assert reports.editor_specialization(events(spark, null_tie)).first().specialization == "z.example"
    null_wins = [(0, "e", False, None, "x"), (1, "e", False, None, "x"), (2, "e", False, "z", "x")]
    assert reports.editor_specialization(events(spark, null_wins)).first().specialization is None


def test_page_tables_keys(spark):
    same_second = [(0, "u", False, "d", "x", "p1"), (0, "u", False, "d", "y", "p2")]
    ev = events(spark, same_second)
    assert tables.page_events_table(ev).count() == 1
    assert tables.page_events_table(ev).first().page_id == "p2"
    assert tables.pages_by_id_table(ev).count() == 2
    assert tables.pages_by_domain_table(ev).count() == 2
    assert tables.page_events_table_lossless(ev).count() == 2


def test_merge_is_idempotent(spark):
    stored = tables.page_events_table(events(spark, [(0, "u", False, "d", "old", "p1"), (5, "v", False, "d", "x")]))
    new = tables.page_events_table(events(spark, [(0, "u", False, "d", "new", "p9")]))
    once = tables.page_history_merge(stored, new)
    twice = tables.page_history_merge(once, new)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.filter(F.col("user_name") == "u").first().page_title == "new"
