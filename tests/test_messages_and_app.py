"""Alert messages decode back to their alert rows; the keyword stream and the
whole streaming application agree with independent computations."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

from datasets import data_dir
from compare import spark_rows

from pagepulse.operators import alerts as alert_ops
from pagepulse.plans import jobs, streams

STOP = {"a", "an", "the", "file", "and", "of", "in", "out", "on"}


def _json_value(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=dt.timezone.utc).isoformat(timespec="microseconds").replace("+00:00", "Z")
    if isinstance(v, list):
        return [_json_value(x) for x in v]
    if hasattr(v, "asDict"):
        return {k: _json_value(x) for k, x in v.asDict().items() if x is not None}
    return v


def test_alert_messages_decode_to_rows(spark, base):
    sources = jobs._all_alerts(jobs.page_creations(spark, base))
    messages = alert_ops.alert_messages(sources).collect()
    by_source = defaultdict(Counter)
    for m in messages:
        assert m.topic == alert_ops.ALERT_TOPICS[m.source]
        by_source[m.source][json.dumps(json.loads(m.value), sort_keys=True)] += 1
    for name, df in sources.items():
        expected = Counter(json.dumps({k: _json_value(v) for k, v in r.asDict().items() if v is not None},
                                      sort_keys=True) for r in df.collect())
        assert by_source[name] == expected, name


def test_keyword_stream_matches_python(spark):
    base = data_dir("odd")
    rows = jobs.page_creations(spark, base).select("page_id", "dt", "domain", "page_title", "received_at").collect()
    order = sorted(rows, key=lambda r: r.received_at)
    seen, best, prev_arrival, current = {}, None, None, None
    for r in order:
        if r.received_at != prev_arrival:
            best, prev_arrival = current, r.received_at
        seen[id(r)] = best
        current = r.dt if current is None else max(current, r.dt)
    groups = defaultdict(list)
    for r in rows:
        if r.page_title is None:
            continue
        start = r.dt.replace(minute=r.dt.minute - r.dt.minute % 10, second=0, microsecond=0)
        end = start + dt.timedelta(minutes=10)
        m = seen[id(r)]
        if m is not None and end <= m - dt.timedelta(minutes=10):
            continue
        for pos, word in enumerate(r.page_title.lower().split(" ")):
            if len(word) > 2 and word not in STOP:
                groups[(start, word)].append((r.dt, r.page_id, pos, r.page_title, r.domain))
    expected = Counter()
    for (start, word), occ in groups.items():
        if len(occ) >= 5:
            occ.sort(key=lambda o: (o[0], o[1], o[2]))
            expected[(start.isoformat(), (start + dt.timedelta(minutes=10)).isoformat(), "keyword_burst", word,
                      len(occ), tuple(sorted({o[4] for o in occ if o[4] is not None})),
                      tuple(o[3] for o in occ[:3]))] += 1
    assert spark_rows(streams.keyword_bursts_stream(spark, base)) == expected


def test_streaming_app_counts(spark, base):
    counts = {r.sink: r.rows for r in streams.streaming_app(spark, base).collect()}
    minutes = jobs.bot_activity_minutes_stream_final(spark, base)
    expected = {
        "page_events": jobs.page_events_table(spark, base).count(),
        "pages_by_id": jobs.pages_by_id_table(spark, base).count(),
        "pages_by_domain": jobs.pages_by_domain_table(spark, base).count(),
        "bot_activity_metrics": minutes.count(),
        "language_activity": jobs.language_dashboard_stream(spark, base).count(),
        "activity_spikes": jobs.activity_spikes_stream(spark, base).count(),
        "keyword_bursts": jobs.keyword_bursts_stream(spark, base).count(),
        "bot_share": minutes.filter("bot_activity > 0.8").count(),
        "bot_floods": jobs.bot_floods_stream(spark, base).count(),
        "spam_low": jobs.title_length_alerts(spark, base).count(),
        "spam_medium": jobs.title_pattern_alerts(spark, base).count(),
        "spam_high": jobs.suspicious_users_stream(spark, base).count(),
    }
    assert counts == expected
