"""Per-domain activity and its trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.numeric import round_ratio
from pagepulse.functions.windows import tumbling_window

# Relative standard deviation of approximate author counts. Author counts per
# domain can be large; at 0.02 the estimate stays within 10 % of the exact
# count with a wide margin.
AUTHOR_RSD = 0.02


def language_activity(ev: DataFrame, size="1 minute", exact: bool = True,
                      rsd: float = AUTHOR_RSD, lateness=None) -> DataFrame:
    """Pages, distinct authors and mean title length per domain and window.

    Output ``window_start, domain, new_page_count, unique_authors,
    average_title_length``. Authors are distinct non-NULL names, exact or
    estimated with HyperLogLog++; the mean title length counts code points of
    non-NULL titles and is rounded half away from zero to 2 decimals.
    """
    if lateness is not None:
        rows = lateness.occurrences(ev, size)
    else:
        start, end = tumbling_window(F.col("dt"), size)
        rows = ev.withColumn("window_start", start).withColumn("window_end", end)
    keys, title = ["window_start", "window_end", "domain"], F.length("page_title")
    if exact:
        # A row per author first: streams have no distinct counts.
        authors = F.count("user_name")
        rows = rows.groupBy(*keys, "user_name").agg(F.count(F.lit(1)).alias("_n"), F.sum(title).alias("_len"),
                                                    F.count("page_title").alias("_titles"))
    else:
        authors = F.approx_count_distinct("user_name", rsd)
        rows = rows.select(*keys, "user_name", F.lit(1).alias("_n"), title.alias("_len"),
                           F.col("page_title").isNotNull().cast("int").alias("_titles"))
    return (rows.groupBy(*keys)
            .agg(F.sum("_n").alias("new_page_count"), authors.alias("unique_authors"),
                 F.sum("_len").alias("_len"), F.sum("_titles").alias("_titles"))
            .select("window_start", "domain", "new_page_count", "unique_authors",
                    round_ratio(F.col("_len"), F.col("_titles")).alias("average_title_length")))


def language_trend(activity: DataFrame) -> DataFrame:
    """Add ``trend``: page count minus that of the domain's previous active window.

    Windows without rows are skipped, not read as zero; a domain's first window
    has trend 0. The activity table has one row per domain and window, so the
    per-domain sequence is bounded by the covered time span.
    """
    previous = F.lag("new_page_count").over(Window.partitionBy("domain").orderBy("window_start"))
    return activity.withColumn("trend", F.col("new_page_count")
                               - F.coalesce(previous, F.col("new_page_count")))
