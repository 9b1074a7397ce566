"""Properties: exact rounding, and keyed tables that ignore row order and
partitioning."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagepulse.functions.numeric import round_ratio
from pagepulse.operators import tables
from pagepulse.schemas import ARRIVING_EVENT_SCHEMA

from compare import spark_rows


def half_up(n: int, d: int) -> float:
    q = Fraction(100 * n, d)
    whole = int(q)
    return float(Fraction(whole + (1 if q - whole >= Fraction(1, 2) else 0), 100))


def test_round_ratio_is_exact(spark):
    pairs = [(n, d) for d in range(1, 120) for n in range(0, 3 * d, 7)] + [(23, 40), (1, 3), (2, 3), (5, 8)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r.n, r.d): r.q for r in df.select("n", "d", round_ratio(F.col("n"), F.col("d")).alias("q")).collect()}
    assert all(got[(n, d)] == half_up(n, d) for n, d in pairs)
    assert df.select(round_ratio(F.col("n"), F.lit(0)).alias("q")).filter("q is not null").count() == 0


rows = st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["u", "v", None]), st.sampled_from(["a", "b", None]),
                          st.integers(0, 3), st.integers(0, 4)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(rows, st.randoms())
def test_page_tables_ignore_order_and_partitioning(spark, data, rnd):
    t0 = dt.datetime(2026, 2, 14)
    events = [(f"t{title}", f"p{pid}", user, False, None, domain, t0 + dt.timedelta(seconds=sec),
               t0 + dt.timedelta(seconds=sec + pid))
              for sec, user, domain, pid, title in data]
    shuffled = events[:]
    rnd.shuffle(shuffled)
    a = spark.createDataFrame(events, ARRIVING_EVENT_SCHEMA).coalesce(1)
    b = spark.createDataFrame(shuffled, ARRIVING_EVENT_SCHEMA).repartition(5)
    for build in (tables.page_events_table, tables.pages_by_id_table, tables.pages_by_domain_table):
        assert spark_rows(build(a)) == spark_rows(build(b))


events = st.lists(st.tuples(st.integers(0, 1800), st.sampled_from([0, 1, 2, 5, 30, 200, 1500]),
                            st.booleans()), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(events)
def test_lateness_matches_python(spark, data):
    from collections import Counter

    from pagepulse.operators import bots
    from pagepulse.operators.lateness import Lateness
    t0 = dt.datetime(2026, 2, 14)
    rows = [(f"t{i}", f"p{i}", "u", bot, None, "d", t0 + dt.timedelta(seconds=sec),
             t0 + dt.timedelta(seconds=sec + late)) for i, (sec, late, bot) in enumerate(data)]
    ev = spark.createDataFrame(rows, ARRIVING_EVENT_SCHEMA)
    got = Counter((r.window_start, r.bot_count, r.human_count)
                  for r in bots.bot_activity_minutes(ev, lateness=Lateness(ev, "1 minute")).collect())
    counts: dict = {}
    for r in rows:
        seen = [s[6] for s in rows if s[7] < r[7]]
        start = r[6].replace(second=0)
        if seen and start + dt.timedelta(minutes=1) <= max(seen) - dt.timedelta(minutes=1):
            continue
        b, h = counts.get(start, (0, 0))
        counts[start] = (b + (1 if r[3] else 0), h + (0 if r[3] else 1))
    assert got == Counter((k, b, h) for k, (b, h) in counts.items())
