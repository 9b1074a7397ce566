"""Batch reports: hourly domain activity and editor behaviour profiles.

The hourly report finds its statistics and its top authors apart, so no task orders
all authors of a busy domain.
Editor profiles are one two-level aggregate (per author and domain, then per
author): the mean gap between an author's pages telescopes to
``(last - first) / (pages - 1)``, so no per-author sort is needed, and an author
holding a large share of all rows is combined map-side like any other.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.numeric import round_ratio
from pagepulse.functions.timecols import duration_seconds, floor_time

# Relative standard deviation of approximate distinct counts: authors per hour and
# domain can be many, so 0.02 keeps estimates well inside 10 % of the exact count.
AUTHOR_RSD = 0.02
# Domains per editor are few, where HyperLogLog++ is near exact at the default.
DOMAIN_RSD = 0.05

#: The hourly report with the time of the run that made it.
HOURLY_SCHEMA = ("hour timestamp, domain string, pages_created long, unique_authors long, bot_human_ratio double, "
                 "top_authors array<struct<name: string, pages: long, is_bot: boolean>>, run timestamp")


def _utc(ts) -> _dt.datetime:
    if isinstance(ts, str):
        ts = _dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    return ts.astimezone(_dt.timezone.utc)


def complete_hours(as_of, hours: int = 6) -> tuple[_dt.datetime, _dt.datetime]:
    """``(H - hours h, H)`` with H = ``as_of`` truncated to the UTC hour."""
    end = _utc(as_of).replace(minute=0, second=0, microsecond=0)
    return end - _dt.timedelta(hours=hours), end


def authored(ev: DataFrame) -> DataFrame:
    """Events that a per-author store can hold: the author is a key, so rows
    without one are left out."""
    return ev.filter(F.col("user_name").isNotNull())


def recent_complete_hours(ev: DataFrame, as_of, hours: int = 6) -> DataFrame:
    """Events of the last ``hours`` complete UTC hours before ``as_of``, labelled
    with their ``hour``. The range is a pair of literals on ``dt``, so it reaches
    the Parquet scan as pushed filters."""
    lo, hi = complete_hours(as_of, hours)
    return (authored(ev).filter((F.col("dt") >= F.lit(lo)) & (F.col("dt") < F.lit(hi)))
            .withColumn("hour", floor_time(F.col("dt"), 3600)))


def _author_pages(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("hour", "domain", "user_name", "user_is_bot")
            .agg(F.count(F.lit(1)).alias("pages")))


def _stats_columns(exact: bool, rsd: float):
    authors = (F.count_distinct("user_name") if exact
               else F.approx_count_distinct("user_name", rsd))
    bots = F.coalesce(F.sum(F.when(F.col("user_is_bot"), F.col("pages"))), F.lit(0))
    humans = F.coalesce(F.sum(F.when(~F.col("user_is_bot"), F.col("pages"))), F.lit(0))
    return [F.sum("pages").alias("pages_created"), authors.alias("unique_authors"),
            bots.alias("_bots"), humans.alias("_humans")]


def _ratio():
    return round_ratio(F.col("_bots"), F.greatest(F.col("_humans"), F.lit(1))).alias("bot_human_ratio")


def _hourly_stats(rows: DataFrame, exact: bool, rsd: float) -> DataFrame:
    # A sketch takes the events as they are; only an exact count needs them grouped by author.
    pages = _author_pages(rows) if exact else rows.withColumn("pages", F.lit(1))
    return (pages.groupBy("hour", "domain").agg(*_stats_columns(exact, rsd))
            .select("hour", "domain", "pages_created", "unique_authors", _ratio()))


def _ranked_authors(rows: DataFrame) -> DataFrame:
    flag_order = F.when(F.col("user_is_bot") == F.lit(False), 0).when(F.col("user_is_bot"), 1).otherwise(2)
    rank = Window.partitionBy("hour", "domain").orderBy(F.desc("pages"), F.asc("user_name"), flag_order)
    return _author_pages(rows).withColumn("_rank", F.row_number().over(rank))


def _top_authors(rows: DataFrame, k: int) -> DataFrame:
    """``hour, domain, top_authors``. Spark cuts each group to ``k`` rows before it shuffles them."""
    entry = F.struct(F.col("_rank"), F.col("user_name").alias("name"), F.col("pages"),
                     F.col("user_is_bot").alias("is_bot"))
    top = F.transform(F.array_sort(F.collect_list(entry)), lambda a: F.struct(
        a["name"].alias("name"), a["pages"].alias("pages"), a["is_bot"].alias("is_bot")))
    return (_ranked_authors(rows).filter(F.col("_rank") <= k).groupBy("hour", "domain")
            .agg(top.alias("top_authors")))


def hourly_stats(ev: DataFrame, as_of, hours: int = 6, exact: bool = True,
                 rsd: float = AUTHOR_RSD) -> DataFrame:
    """Per hour and domain of the recent complete hours: pages, distinct authors and
    the bot-to-human page ratio (``bots / max(humans, 1)`` to 2 decimals)."""
    return _hourly_stats(recent_complete_hours(ev, as_of, hours), exact, rsd)


def hourly_top_authors(ev: DataFrame, as_of, hours: int = 6, k: int = 10) -> DataFrame:
    """Per hour and domain: the ``k`` authors with most pages, ranked by pages, then
    name, then flag (false, true, NULL), as ``array<struct<name, pages, is_bot>>``."""
    return _top_authors(recent_complete_hours(ev, as_of, hours), k)


def hourly_report(rows: DataFrame, k: int = 10, exact: bool = True,
                  rsd: float = AUTHOR_RSD) -> DataFrame:
    """The hourly report over rows already labelled with ``hour``.

    Statistics and top ``k`` authors are found apart and joined, one row per hour and
    domain on either side, so that no task ever sorts all authors of a busy domain.
    """
    stats, top = _hourly_stats(rows, exact, rsd).alias("s"), _top_authors(rows, k).alias("t")
    same = F.col("s.hour").eqNullSafe(F.col("t.hour")) & F.col("s.domain").eqNullSafe(F.col("t.domain"))
    return stats.join(top, same).select("s.*", "t.top_authors")


def hourly_activity(ev: DataFrame, as_of, hours: int = 6, k: int = 10, exact: bool = True,
                    rsd: float = AUTHOR_RSD) -> DataFrame:
    """The hourly activity report for the last ``hours`` complete hours."""
    return hourly_report(recent_complete_hours(ev, as_of, hours), k, exact, rsd)


def hourly_activity_backfill(ev: DataFrame, k: int = 10, exact: bool = True,
                             rsd: float = AUTHOR_RSD) -> DataFrame:
    """The hourly activity report for every hour in the data."""
    rows = authored(ev).withColumn("hour", floor_time(F.col("dt"), 3600))
    return hourly_report(rows, k, exact, rsd)


def editor_gaps(ev: DataFrame, segment="1 minute") -> DataFrame:
    """Seconds since the same author's previous page, for every page event.

    Output ``user_name, page_id, dt, prev_dt, time_diff``. Rows of an author are
    ordered by ``dt`` then ``page_id``; both times are cut to whole seconds before
    subtracting. An author's rows are split into time segments so that no single
    task sorts a prolific author's whole history: the previous row is found within
    the segment, and a segment's first row takes the last time of the author's
    previous non-empty segment from a small per-segment table.
    """
    seg_s = duration_seconds(segment)
    rows = authored(ev).select("user_name", "page_id", "dt",
                               floor_time(F.col("dt"), seg_s).alias("_seg"))
    inner = Window.partitionBy("user_name", "_seg").orderBy("dt", "page_id")
    with_prev = rows.withColumn("_prev", F.lag("dt").over(inner))
    seg_last = rows.groupBy("user_name", "_seg").agg(F.max("dt").alias("_last"))
    seg_prev = seg_last.select(
        "user_name", "_seg",
        F.lag("_last").over(Window.partitionBy("user_name").orderBy("_seg")).alias("_seg_prev"))
    prev_dt = F.coalesce(F.col("_prev"), F.col("_seg_prev"))
    return (with_prev.join(seg_prev, ["user_name", "_seg"], "left")
            .select("user_name", "page_id", "dt", prev_dt.alias("prev_dt"),
                    (F.unix_seconds("dt") - F.unix_seconds(prev_dt)).alias("time_diff")))


def _single_pages(ev: DataFrame) -> DataFrame:
    """Each page event in the form of :func:`_per_author_domain`, for sketches that need no grouping."""
    second = F.unix_seconds("dt")
    return authored(ev).select("user_name", "domain", F.lit(1).alias("_n"), second.alias("_first"),
                               second.alias("_last"), F.expr("shiftleft(1, hour(dt))").alias("_hours"))


def _per_author_domain(ev: DataFrame) -> DataFrame:
    hour_bit = F.expr("shiftleft(1, hour(dt))")
    return (authored(ev).groupBy("user_name", "domain")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.min(F.unix_seconds("dt")).alias("_first"),
                 F.max(F.unix_seconds("dt")).alias("_last"),
                 F.bit_or(hour_bit).alias("_hours")))


def _specialization():
    order = F.struct(-F.col("_n"), F.col("domain").isNull(), F.col("domain"))
    return F.min_by("domain", order).alias("specialization")


def _profile(per_domain: DataFrame, min_pages: int, exact: bool, rsd: float,
             with_specialization: bool) -> DataFrame:
    domains = (F.count("domain") if exact else F.approx_count_distinct("domain", rsd))
    aggs = [F.sum("_n").alias("total_pages"), F.min("_first").alias("_f"),
            F.max("_last").alias("_l"), domains.alias("unique_domains"),
            F.bit_or("_hours").alias("_h")]
    if with_specialization:
        aggs.append(_specialization())
    hours = F.expr("filter(sequence(0, 23), h -> ((_h >> h) & 1) = 1)")
    gap = F.when(F.col("total_pages") > 1,
                 (F.col("_l") - F.col("_f")) / (F.col("total_pages") - 1))
    cols = ["user_name", "total_pages", gap.alias("avg_gap_seconds"), "unique_domains",
            hours.alias("activity_hours")]
    if with_specialization:
        cols.append("specialization")
    return (per_domain.groupBy("user_name").agg(*aggs)
            .filter(F.col("total_pages") >= min_pages).select(*cols))


def editor_stats(ev: DataFrame, min_pages: int = 5, exact: bool = True,
                 rsd: float = DOMAIN_RSD) -> DataFrame:
    """Per author with at least ``min_pages`` pages: page count, mean gap between
    pages in whole seconds, distinct non-NULL domains and active hours of day."""
    pages = _per_author_domain(ev) if exact else _single_pages(ev)
    return _profile(pages, min_pages, exact, rsd, with_specialization=False)


def editor_specialization(ev: DataFrame) -> DataFrame:
    """Each author's most frequent domain; ties go to the smallest domain, and a
    NULL domain loses every tie."""
    counts = authored(ev).groupBy("user_name", "domain").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy("user_name").agg(_specialization())


def editor_patterns(ev: DataFrame, min_pages: int = 5, exact: bool = True,
                    rsd: float = DOMAIN_RSD) -> DataFrame:
    """The editor behaviour profile: :func:`editor_stats` plus ``specialization``,
    as one two-level aggregate."""
    return _profile(_per_author_domain(ev), min_pages, exact, rsd, with_specialization=True)
