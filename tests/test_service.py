"""Scheduled reports against single runs, and lookups against a search of all events that had arrived."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from datasets import data_dir

from pagepulse.operators import history, reports, tables
from pagepulse.plans import jobs, service
from pagepulse.session import work_dir
from pagepulse.streaming.sinks import written_numbers


def test_answers_go_on_past_late_pages(spark):
    start = dt.datetime(2026, 2, 14)
    after = lambda seconds: start + dt.timedelta(seconds=seconds)
    # Pages made up for the test: of each 40, all but the first arrive a day late.
    rows = [("u", after(i), f"{i:05d}", after(i if i % 40 == 0 else 90_000 + i), None) for i in range(4000)]
    pages = history.newest_first(spark.createDataFrame(rows, "owner string, dt timestamp, page_id string, valid_from timestamp, valid_to timestamp"), "owner", 50)
    asked = [(1, "u", after(3999), None, after(9999), 30), (2, "u", after(3999), after(100), after(1000), 1000), (3, "u", after(99_999), None, after(50), 5),
             (4, "none", after(5), None, after(50), 5), (5, "u", after(-1), None, after(50), 5)]
    requests = spark.createDataFrame(asked, "request_id int, owner string, at timestamp, from_ts timestamp, to_ts timestamp, row_limit int")
    found = defaultdict(list)
    for r in history.newest_pages_at(requests, pages, "owner", lambda df: service.written(df, "test")).orderBy("request_id", "rank").collect():
        found[r.request_id].append(int(r.page_id))
    assert found == {1: [3960 - 40 * i for i in range(30)], 2: list(range(1000, 100, -40)), 3: [50, 49, 48, 47, 46]}


def test_scheduled_reports_equal_single_runs(spark):
    base = data_dir("odd")
    stored, events = jobs.page_history(spark, base), jobs.page_creations(spark, base)
    runs = [dt.datetime(2026, 2, 14, 3, tzinfo=dt.UTC) + dt.timedelta(hours=3 * i) for i in range(4)]
    folder, expected = work_dir(spark, "scheduled"), {}
    for run in runs:
        store = tables.page_history_merge(stored, tables.page_events_table(events.where(F.col("received_at") < F.lit(run))))
        expected |= {(r.hour, r.domain): r for r in reports.hourly_activity(store, run).collect()}
    for part in (runs[:1], runs[:3], runs[3:], runs):
        service.run_hourly_reports(spark, base, part, folder)
    found = service.read_hourly_reports(spark, folder)
    assert {(r.hour, r.domain): r for r in found.collect()} == expected
    assert len(written_numbers(spark, folder)) == 4


def test_all_due_runs_and_no_change_when_repeated(spark):
    base = data_dir("odd")
    first = spark_rows(service.hourly_report_schedule(spark, base))
    hours = {row[0] for row in first}
    assert len(hours) > 200
    assert spark_rows(service.hourly_report_schedule(spark, base)) == first
    assert service.due_runs(jobs.page_creations(spark, base).where("false")) == []
