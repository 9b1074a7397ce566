"""Incidents against a plain merge of intervals."""

from __future__ import annotations

from collections import defaultdict

from datasets import data_dir

from pagepulse.operators.alerts import alert_incidents
from pagepulse.plans import jobs

COLUMNS = "alert_type string, subject string, window_start timestamp, window_end timestamp, measure double"


def merged(rows):
    groups, found = defaultdict(list), []
    for r in rows:
        groups[r.alert_type, r.subject].append((r.window_start, r.window_end, r.measure))
    for (kind, subject), spans in groups.items():
        open_spans = []
        for start, end, measure in sorted(spans, key=lambda s: s[:2]):
            if open_spans and start <= max(s[1] for s in open_spans):
                open_spans.append((start, end, measure))
                continue
            if open_spans:
                found.append((kind, subject, open_spans))
            open_spans = [(start, end, measure)]
        found.append((kind, subject, open_spans))
    return {(k, s, min(x[0] for x in o), max(x[1] for x in o), len(o), max(x[2] for x in o)) for k, s, o in found}


def test_touching_windows_form_one_incident(spark):
    spans = [("10:00", "11:00", 3.0), ("10:05", "11:05", 7.0), ("11:05", "12:05", 4.0), ("12:10", "13:10", 5.0)]
    alerts = spark.sql("SELECT * FROM VALUES " + ", ".join(
        f"('spike', {subject}, timestamp'2026-02-14 {a}', timestamp'2026-02-14 {b}', {m}D)"
        for subject in ("'a'", "'A'", "NULL") for a, b, m in spans) + " AS t(alert_type, subject, window_start, window_end, measure)")
    found = alert_incidents(alerts)
    assert found.count() == 6
    assert {(r.alerts, r.peak) for r in found.collect()} == {(3, 7.0), (1, 5.0)}
    assert {tuple(r) for r in found.collect()} == merged(alerts.collect())
    assert alert_incidents(spark.createDataFrame([], COLUMNS)).count() == 0


def test_every_alert_is_in_one_incident(spark):
    odd = data_dir("odd")
    total = jobs.breaking_news_alerts(spark, odd).count() + jobs.bot_alerts(spark, odd).count() + jobs.suspicious_user_alerts(spark, odd).count()
    assert sum(r.alerts for r in jobs.alert_incidents(spark, odd).collect()) == total
