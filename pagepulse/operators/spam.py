"""Spam and vandalism detection: title rules and suspicious authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.timecols import duration_seconds, floor_time
from pagepulse.functions.windows import sliding_windows
from pagepulse.schemas import EVENT_FIELDS

# Title patterns of medium-severity spam, unanchored and case-sensitive: a link,
# a phone-like number, and seven or more digits on one line.
SPAM_TITLE_PATTERNS = (
    r"https?://\S+",
    r"\+?\d{1,4}?[-.\s]?\(?\d{1,3}?\)?[-.\s]?\d{1,4}[-.\s]?\d{1,4}",
    r"(\d.*){7,}",
)

# HyperLogLog sketch size for approximate distinct domains per author window.
DOMAIN_SKETCH_LG_K = 12


def user_activity_windows(ev: DataFrame, size="5 minutes", slide="1 minute", exact: bool = True,
                          lateness=None) -> DataFrame:
    """Per author and sliding window: pages, distinct domains and edit count.

    Output ``window_start, window_end, user_name, user_is_bot,
    total_pages_created, unique_domains_count, user_edit_count`` (the largest
    non-NULL edit count). NULL names and flags are groups of their own. In batch
    the rows are reduced to one row per minute pane and author first, carrying a
    set of domains (exact) or a mergeable HyperLogLog sketch (approximate), and
    the panes are merged per window.
    """
    keys = ["user_name", "user_is_bot"]
    if lateness is not None:
        occ = lateness.occurrences(ev, size, slide)
        group = occ.groupBy("window_start", "window_end", *keys)
        # There are few domains, and streams have no distinct counts.
        domains = (F.size(F.collect_set("domain")).cast("long") if exact
                   else F.hll_sketch_estimate(F.hll_sketch_agg("domain", DOMAIN_SKETCH_LG_K)))
        return group.agg(F.count(F.lit(1)).alias("total_pages_created"),
                         domains.alias("unique_domains_count"),
                         F.max("user_edit_count").alias("user_edit_count"))
    pane_domains = (F.collect_set("domain") if exact
                    else F.hll_sketch_agg("domain", DOMAIN_SKETCH_LG_K))
    panes = (ev.groupBy(floor_time(F.col("dt"), duration_seconds(slide)).alias("_pane"), *keys)
             .agg(F.count(F.lit(1)).alias("_n"), pane_domains.alias("_d"),
                  F.max("user_edit_count").alias("_e")))
    occ = sliding_windows(panes, "_pane", size, slide)
    merged = (F.size(F.array_distinct(F.flatten(F.collect_list("_d")))).cast("long") if exact
              else F.hll_sketch_estimate(F.hll_union_agg("_d", True)))
    return (occ.groupBy("window_start", "window_end", *keys)
            .agg(F.sum("_n").alias("total_pages_created"), merged.alias("unique_domains_count"),
                 F.max("_e").alias("user_edit_count")))


def title_length_alerts(ev: DataFrame, short: int = 3, long: int = 40) -> DataFrame:
    """Low severity: titles of at most ``short`` or at least ``long`` code points
    (the empty title included, NULL never)."""
    n = F.length("page_title")
    return (ev.filter((n <= short) | (n >= long))
            .select(*EVENT_FIELDS, F.lit("low").alias("severity")))


def title_pattern_alerts(ev: DataFrame, patterns: tuple[str, ...] = SPAM_TITLE_PATTERNS) -> DataFrame:
    """Medium severity: titles containing a match of any pattern, one row however
    many match."""
    cond = None
    for p in patterns:
        c = F.col("page_title").rlike(p)
        cond = c if cond is None else (cond | c)
    return ev.filter(cond).select(*EVENT_FIELDS, F.lit("medium").alias("severity"))


def suspicious_user_alerts(activity: DataFrame, max_pages: int = 10, max_domains: int = 1) -> DataFrame:
    """High severity: a human with more than ``max_pages`` pages in a window, or an
    author (bots too) on more than ``max_domains`` domains whose edit count is at
    most its page count, which marks a new account."""
    busy_human = (F.col("total_pages_created") > max_pages) & (F.col("user_is_bot") == F.lit(False))
    newcomer = ((F.col("unique_domains_count") > max_domains)
                & F.col("user_edit_count").isNotNull()
                & (F.col("user_edit_count") <= F.col("total_pages_created")))
    return (activity.filter(F.coalesce(busy_human, F.lit(False)) | F.coalesce(newcomer, F.lit(False)))
            .select("window_start", "window_end", "user_name", "user_is_bot",
                    "total_pages_created", "unique_domains_count", "user_edit_count",
                    F.lit("high").alias("severity")))
