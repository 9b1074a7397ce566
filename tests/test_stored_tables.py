"""Jobs that write a table return exactly the rows of their transform, and the
per-domain table is laid out by event date."""

from __future__ import annotations

import os

import pytest

from compare import spark_rows

from pagepulse.plans import jobs, tables

NAMES = ["page_events_table", "page_events_table_lossless", "pages_by_id_table", "pages_by_domain_table",
         "page_history_merge", "bot_activity_minutes", "language_trend", "hourly_activity",
         "hourly_activity_backfill", "editor_patterns"]


@pytest.mark.parametrize("name", NAMES)
def test_stored_equals_transform(spark, base, name):
    assert spark_rows(getattr(tables, name)(spark, base)) == spark_rows(getattr(jobs, name)(spark, base))


def test_domain_table_partitioned_by_date(spark, base, tmp_path):
    folder = str(tmp_path / "pages_by_domain")
    tables.stored(spark, jobs.pages_by_domain_table(spark, base), "pages_by_domain", folder)
    dates = sorted(d for d in os.listdir(f"{folder}/batch_id=0") if d.startswith("event_date="))
    assert dates == ["event_date=2026-02-14", "event_date=2026-02-15"]
