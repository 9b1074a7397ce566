"""Breaking-news detection: per-domain activity spikes and keyword bursts.

Counts and samples are computed separately and joined: counts are hash
aggregates with map-side combining, and samples are a per-group top-k
(``row_number() <= k``), which Spark plans as a partial group limit before the
shuffle, so a hot domain or word never sends more than ``k`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.numeric import round_ratio
from pagepulse.functions.timecols import duration_seconds
from pagepulse.functions.windows import sliding_windows, tumbling_window

# Words too common to mark a news topic: dropped from title keywords.
STOP_WORDS = ("a", "an", "the", "file", "and", "of", "in", "out", "on")

SPIKE_COLUMNS = ("window_start", "window_end", "alert_type", "domain", "pages_last_5min", "avg_pages_per_5min", "spike_ratio", "sample_pages")


def _first_k(rows: DataFrame, group: list[str], order: list, value: str, k: int,
             alias: str) -> DataFrame:
    """``group..., alias``: the ``value`` of each group's first ``k`` rows in ``order``."""
    ranked = (rows.withColumn("_rn", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
              .filter(F.col("_rn") <= k))
    return (ranked.groupBy(*group)
            .agg(F.array_sort(F.collect_list(F.struct("_rn", F.col(value).alias("_v")))).alias("_s"))
            .select(*group, F.transform("_s", lambda s: s["_v"]).alias(alias)))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where NULL matches NULL (a NULL domain is a group)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else (cond & c)
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def _in_windows(ev: DataFrame, size, lateness) -> DataFrame:
    """Each row with its tumbling window; with ``lateness`` only if it came before that closed."""
    if lateness is not None:
        return lateness.occurrences(ev, size)
    start, end = tumbling_window(F.col("dt"), size)
    return ev.withColumn("window_start", start).withColumn("window_end", end)


def _first_titles(rows: DataFrame, samples: int) -> DataFrame:
    """The titles of each bucket's first ``samples`` rows."""
    return _first_k(rows, ["window_start", "domain"],
                    [F.col("dt").asc_nulls_last(), F.col("page_id").asc_nulls_last(), F.col("page_title").asc_nulls_last()],
                    "page_title", samples, "sample_pages")


def domain_page_counts(ev: DataFrame, size="5 minutes", samples: int = 2,
                       lateness=None) -> DataFrame:
    """Pages per domain and tumbling bucket, with the bucket's first titles.

    Output ``window_start, window_end, domain, new_page_count, sample_pages``;
    samples are the titles of the first ``samples`` rows by ``dt``, ``page_id``,
    ``page_title`` (NULL last). A NULL domain is a group of its own. With
    ``lateness``, rows a stream would receive after their bucket closed are left
    out.
    """
    rows = _in_windows(ev, size, lateness)
    counts = rows.groupBy("window_start", "window_end", "domain").agg(
        F.count(F.lit(1)).alias("new_page_count"))
    return _join_null_safe(counts, _first_titles(rows, samples), ["window_start", "domain"]).select(
        "window_start", "window_end", "domain", "new_page_count", "sample_pages")


def activity_spikes(buckets: DataFrame, baseline="1 hour", slide="5 minutes",
                    min_ratio: float = 3.0) -> DataFrame:
    """Domains whose busiest bucket in a sliding hour is ``min_ratio`` times the
    hour's mean bucket.

    ``buckets`` are rows of :func:`domain_page_counts`. Each bucket enters every
    hour window containing its start. Per window and domain: ``pages_last_5min``
    is the largest bucket, the mean is over non-empty buckets, ``spike_ratio`` is
    largest / unrounded mean and ``avg_pages_per_5min`` the mean to 2 decimals;
    ``sample_pages`` come from the window's latest bucket.
    """
    spread = sliding_windows(buckets.withColumnRenamed("window_start", "_bucket")
                             .drop("window_end"), "_bucket", baseline, slide)
    per_hour = spread.groupBy("window_start", "window_end", "domain").agg(
        F.max("new_page_count").alias("pages_last_5min"),
        F.sum("new_page_count").alias("_total"),
        F.count(F.lit(1)).alias("_buckets"),
        F.max_by("sample_pages", "_bucket").alias("sample_pages"))
    return _spikes(per_hour, min_ratio).select(*SPIKE_COLUMNS)


def _spikes(per_hour: DataFrame, min_ratio: float) -> DataFrame:
    mean = F.col("_total").cast("double") / F.col("_buckets")
    return (per_hour.withColumn("spike_ratio", F.col("pages_last_5min") / mean).filter(F.col("spike_ratio") >= min_ratio)
            .withColumn("alert_type", F.lit("activity_spike"))
            .withColumn("avg_pages_per_5min", round_ratio(F.col("_total"), F.col("_buckets"))))


def live_activity_spikes(events: DataFrame, lateness, size="5 minutes", baseline="1 hour", min_ratio: float = 3.0) -> DataFrame:
    """:func:`activity_spikes` of a stream, without sample titles.

    Buckets are counted first. When one closes, a second aggregate takes it into its hours.
    ``latest`` is the start of the hour's latest bucket.
    """
    buckets = (lateness.occurrences(events, size).groupBy("window_start", "window_end", "domain")
               .agg(F.count(F.lit(1)).alias("new_page_count")))
    # The end of a bucket lies one bucket later than its start, and so do the hours found by it.
    one = F.make_dt_interval(secs=F.lit(duration_seconds(size)))
    per_hour = (buckets.groupBy(F.window("window_end", baseline, size).alias("_hour"), "domain")
                .agg(F.max("new_page_count").alias("pages_last_5min"), F.sum("new_page_count").alias("_total"),
                     F.count(F.lit(1)).alias("_buckets"), F.max("window_start").alias("latest")))
    return (_spikes(per_hour.withColumn("window_start", F.col("_hour.start") - one).withColumn("window_end", F.col("_hour.end") - one), min_ratio)
            .select(*[c for c in SPIKE_COLUMNS if c != "sample_pages"], "latest"))


def with_spike_titles(spikes: DataFrame, ev: DataFrame, lateness, size="5 minutes", samples: int = 2) -> DataFrame:
    """Add to rows of :func:`live_activity_spikes` the first titles of their latest bucket, from the stored events."""
    wanted = spikes.select(F.col("latest").alias("_start"), F.col("domain").alias("_domain")).distinct()
    rows = _in_windows(ev, size, lateness)
    rows = rows.join(wanted, (F.col("window_start") == F.col("_start")) & F.col("domain").eqNullSafe(F.col("_domain")), "left_semi")
    firsts = _first_titles(rows, samples).withColumnRenamed("window_start", "latest")
    return _join_null_safe(spikes, firsts, ["latest", "domain"]).select(*SPIKE_COLUMNS)


def title_keywords(ev: DataFrame, stop_words: tuple[str, ...] = STOP_WORDS, min_length: int = 3,
                   separator: str = " ", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per keyword occurrence in a title.

    The title is lower-cased (Unicode default mapping) and split at every single
    ``separator`` (a regular expression; a literal space by default), so runs of
    spaces give empty pieces and punctuation stays inside tokens. Tokens shorter
    than ``min_length`` code points and stop words are dropped. ``position`` is the
    token's 0-based index among all pieces. ``keep`` names extra columns to carry.
    """
    pieces = F.posexplode(F.split(F.lower(F.col("page_title")), separator, -1))
    return (ev.select("page_id", "dt", "domain", "page_title", *keep,
                      pieces.alias("position", "word"))
            .filter((F.length("word") >= min_length) & ~F.col("word").isin(*stop_words))
            .select("page_id", "dt", "domain", "page_title", "word", "position", *keep))


def keyword_bursts(ev: DataFrame, size="10 minutes", min_occurrences: int = 5, samples: int = 3,
                   lateness=None, stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """Keywords occurring at least ``min_occurrences`` times in a tumbling window,
    across all domains.

    Output ``window_start, window_end, alert_type, keyword, occurrences, domains,
    sample_pages``: every occurrence counts (repeats in a title and repeated rows
    too), ``domains`` is the sorted set of non-NULL domains, and samples are the
    titles of the first ``samples`` occurrences by ``dt``, ``page_id``, position.
    """
    bursts = frequent_keywords(ev, size, min_occurrences, lateness, stop_words)
    return with_keyword_titles(bursts, ev, size, samples, lateness, stop_words)


def _window_keywords(ev: DataFrame, size, lateness, stop_words: tuple[str, ...]) -> DataFrame:
    tokens = title_keywords(_in_windows(ev, size, lateness), stop_words=stop_words, keep=("window_start", "window_end"))
    return tokens.withColumnRenamed("word", "keyword")


def frequent_keywords(ev: DataFrame, size="10 minutes", min_occurrences: int = 5, lateness=None,
                      stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """:func:`keyword_bursts` without sample titles; ``ev`` may be a stream."""
    return (_window_keywords(ev, size, lateness, stop_words).groupBy("window_start", "window_end", "keyword")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.array_sort(F.collect_set("domain")).alias("domains"))
            .filter(F.col("occurrences") >= min_occurrences)
            .select("window_start", "window_end", F.lit("keyword_burst").alias("alert_type"), "keyword", "occurrences", "domains"))


def with_keyword_titles(bursts: DataFrame, ev: DataFrame, size="10 minutes", samples: int = 3, lateness=None,
                        stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """Add the titles of the first occurrences. Only words that are frequent are ranked."""
    words = _window_keywords(ev, size, lateness, stop_words).join(bursts.select("window_start", "keyword"), ["window_start", "keyword"], "left_semi")
    firsts = _first_k(words, ["window_start", "keyword"],
                      [F.col("dt").asc_nulls_last(), F.col("page_id").asc_nulls_last(), "position"],
                      "page_title", samples, "sample_pages")
    return (bursts.join(firsts, ["window_start", "keyword"], "left")
            .select("window_start", "window_end", "alert_type", "keyword", "occurrences", "domains", "sample_pages"))
