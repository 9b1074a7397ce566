"""Result tables keep the rows of earlier runs, and odd input neither stops jobs nor passes as right."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pagepulse.functions.text import is_json_object_text
from pagepulse.plans import batch, tables
from pagepulse.session import ensure_utc, table_dir, work_dir
from pagepulse.streaming.events import EventLog
from pagepulse.streaming.sinks import read_current, read_upserted, replace_table


def test_report_runs_add_up_in_one_table(spark, base):
    folder = work_dir(spark, "report-runs")
    early, late = "2026-02-14T02:30:00+00:00", "2026-02-14T08:30:00+00:00"
    first = batch.hourly_report_batch(spark, base, early, folder).collect()
    second = batch.hourly_report_batch(spark, base, late, folder).collect()
    table = read_upserted(spark, folder, ("hour", "domain"))
    assert len({r.hour for r in first} | {r.hour for r in second}) == 12
    assert Counter(table.select("hour", "domain", "pages_created").collect()) == Counter((r.hour, r.domain, r.pages_created) for r in first + second)
    before = Counter(table.drop("top_authors").collect())
    batch.hourly_report_batch(spark, base, late, folder)
    assert Counter(read_upserted(spark, folder, ("hour", "domain")).drop("top_authors").collect()) == before


@pytest.mark.parametrize(("job", "name", "key"), [
    (tables.hourly_activity, "hourly_activity", ("hour", "domain")),
    (tables.editor_patterns, "editor_behavior_patterns", ("user_name",)),
    (tables.language_trend, "language_activity", ("window_start", "domain")),
])
def test_jobs_share_a_lasting_table(spark, base, job, name, key):
    rows = job(spark, base).select(*key).collect()
    stored = read_upserted(spark, table_dir(spark, base, name), key)
    count = stored.count()
    assert set(rows) <= set(stored.select(*key).collect())
    job(spark, base)
    assert read_upserted(spark, table_dir(spark, base, name), key).count() == count


def test_json_objects_only(spark):
    ensure_utc(spark)
    # Texts made up for the test, some with something behind the object.
    texts = {'{"a": 1}': True, ' {"a": {"b": [1]}} \n': True, '{"a": 1, "a": 2}': True, "{}": True, '{"a": 1} junk}': False, '{"a": 1}{}': False,
             '{"a": 1}, {"b": 2}': False, '{"a": 1}] x [{}': False, '{"a": 1}} {"b": {}': False, '{"a": 1}, null}': False, "[{}]": False, '{"a": ': False, "1": False}
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = table.select("text", is_json_object_text(F.col("text"), F.try_parse_json("text")).alias("ok")).collect()
    assert {r.text: bool(r.ok) for r in found} == texts


def test_unreadable_progress_is_an_error(spark, tmp_path):
    ev = spark.createDataFrame([], "dt timestamp, received_at timestamp")
    log = EventLog(spark, str(tmp_path), ev.schema)
    log.append(ev, 0)
    for part in (tmp_path / "clock").glob("*/*.parquet"):
        part.write_bytes(b"damaged for the test")
        part.with_name(f".{part.name}.crc").unlink()
    with pytest.raises(Exception, match="(?i)parquet"):
        log.append(ev, 1)


def test_readers_see_one_version_of_a_table(spark):
    folder, schema = work_dir(spark, "versions"), spark.range(1).schema
    assert read_current(spark, folder, schema).count() == 0
    replace_table(spark.range(3), folder)
    before = read_current(spark, folder, schema)
    assert replace_table(spark.range(5), folder).count() == 5
    assert (before.count(), read_current(spark, folder, schema).count()) == (3, 5)
