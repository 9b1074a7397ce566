"""Physical-plan checks: filters and projections reach the scan, top-k is limited
before the shuffle, and no query runs Python code per row."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from pagepulse.operators import history
from pagepulse.plans import jobs, streams

INPUTS = {"page_creations", "page_history", "topic_records", "feed_frames", "api_requests"}
JOBS = sorted(n for n, f in vars(jobs).items()
              if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
              and n not in INPUTS)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_range_is_pushed_to_the_scan(spark, base):
    plan = plan_of(jobs.recent_complete_hours(spark, base))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(dt" in plan and "LessThan(dt" in plan


def test_scan_reads_only_needed_columns(spark, base):
    plan = plan_of(jobs.bot_activity_minutes(spark, base))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "user_is_bot" in read_schema and "page_title" not in read_schema and "user_edit_count" not in read_schema


@pytest.mark.parametrize("name", ["hourly_top_authors", "hourly_activity", "hourly_activity_backfill", "domain_page_counts", "keyword_bursts",
                                  "user_pages_requests"])
def test_top_k_is_limited_before_the_shuffle(spark, base, name):
    plan = plan_of(getattr(jobs, name)(spark, base))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_domain_page_lookups_meet_only_their_blocks(spark, base):
    joins = [line for line in plan_of(jobs.domain_pages_requests(spark, base)).split("\n") if "Join" in line]
    assert any("_block" in line for line in joins)
    assert not any("NestedLoop" in line or "Cartesian" in line for line in joins)


def test_lookup_counts_need_no_nested_loop(spark, base):
    assert "NestedLoop" not in plan_of(jobs.api_lookup_batch(spark, base))


@pytest.mark.parametrize("name", JOBS)
def test_no_python_per_row(spark, base, name):
    plan = plan_of(getattr(jobs, name)(spark, base))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def shuffles(df):
    return plan_of(df).count("Exchange hashpartitioning")


def test_page_rows_of_a_stream_are_stored_without_a_shuffle(spark, base):
    events = jobs.page_creations(spark, base).withColumn("is_end", F.lit(False)).withColumn("seen_dt", F.col("dt"))
    for table in streams._page_stream_tables().values():
        assert table.complete is None and shuffles(table.build(events)) == 0


def test_versions_of_rows_are_shuffled_once(spark, base):
    events = jobs.page_creations(spark, base)
    versions = history.row_versions(events, ("page_id",), ("dt", "user_name", "domain", "page_title"), ("page_id", "dt", "user_name", "domain", "page_title"))
    assert shuffles(versions) == 1
