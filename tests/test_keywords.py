"""Keyword tokens and bursts against a plain-Python count over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from pagepulse.operators import news
from pagepulse.plans import jobs

from compare import spark_rows

STOP = {"a", "an", "the", "file", "and", "of", "in", "out", "on"}


def python_tokens(rows):
    out = Counter()
    for r in rows:
        if r.page_title is None:
            continue
        for pos, word in enumerate(r.page_title.lower().split(" ")):
            if len(word) > 2 and word not in STOP:
                out[(r.page_id, r.dt.isoformat(), r.domain, r.page_title, word, pos)] += 1
    return out


def test_title_keywords_match_python(spark, base):
    ev = jobs.page_creations(spark, base)
    rows = ev.select("page_id", "dt", "domain", "page_title").collect()
    expected = python_tokens(rows)
    actual = Counter()
    for r in news.title_keywords(ev).collect():
        actual[(r.page_id, r.dt.isoformat(), r.domain, r.page_title, r.word, r.position)] += 1
    assert actual == expected


def test_keyword_bursts_match_python(spark, base):
    ev = jobs.page_creations(spark, base)
    rows = ev.select("page_id", "dt", "domain", "page_title").collect()
    groups = defaultdict(list)
    for r in rows:
        if r.page_title is None:
            continue
        start = r.dt.replace(minute=r.dt.minute - r.dt.minute % 10, second=0, microsecond=0)
        for pos, word in enumerate(r.page_title.lower().split(" ")):
            if len(word) > 2 and word not in STOP:
                groups[(start, word)].append((r.dt, r.page_id, pos, r.page_title, r.domain))
    expected = Counter()
    for (start, word), occ in groups.items():
        if len(occ) < 5:
            continue
        occ.sort(key=lambda o: (o[0], o[1], o[2]))
        domains = tuple(sorted({o[4] for o in occ if o[4] is not None}))
        expected[(start.isoformat(), (start + dt.timedelta(minutes=10)).isoformat(), "keyword_burst", word,
                  len(occ), domains, tuple(o[3] for o in occ[:3]))] += 1
    actual = spark_rows(news.keyword_bursts(ev).withColumn("window_start", F.col("window_start"))
                        .withColumn("window_end", F.col("window_end")))
    normalized = Counter({(k[0].replace("+00:00", ""), k[1].replace("+00:00", ""), *k[2:]): v
                          for k, v in expected.items()})
    assert actual == normalized


def test_unicode_lowering(spark):
    # Made-up titles exercising the dotted capital I and the Greek final sigma.
    df = spark.createDataFrame([("p1", dt.datetime(2026, 2, 14), "x", "İSTANBUL ΟΔΟΣ Abc")],
                               "page_id string, dt timestamp, domain string, page_title string")
    words = [r.word for r in news.title_keywords(df).orderBy("position").collect()]
    assert words == ["i̇stanbul", "οδος", "abc"]
