"""Bot monitoring: per-minute bot share and bot floods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.numeric import percent_text, round_ratio
from pagepulse.functions.timecols import floor_time
from pagepulse.functions.windows import sliding_windows, tumbling_window
from pagepulse.functions.timecols import duration_seconds


def bot_activity_minutes(ev: DataFrame, size="1 minute", lateness=None) -> DataFrame:
    """Bot and human page counts per tumbling window over all domains.

    Output ``window_start, window_end, bot_count, human_count, bot_activity,
    bot_activity_percentage``. Rows with a NULL flag count in neither side;
    ``bot_activity`` is ``100 * bots / (bots + humans)`` to 2 decimals, NULL when
    both are 0, and the percentage is that number as text with ``%``.
    """
    if lateness is not None:
        rows = lateness.occurrences(ev, size)
    else:
        start, end = tumbling_window(F.col("dt"), size)
        rows = ev.withColumn("window_start", start).withColumn("window_end", end)
    counts = rows.groupBy("window_start", "window_end").agg(
        F.count_if(F.col("user_is_bot")).alias("bot_count"),
        F.count_if(~F.col("user_is_bot")).alias("human_count"))
    share = round_ratio(F.col("bot_count") * 100, F.col("bot_count") + F.col("human_count"))
    return (counts.withColumn("bot_activity", share)
            .withColumn("bot_activity_percentage", percent_text(F.col("bot_activity"))))


def bot_share_alerts(activity: DataFrame, threshold_pct: float = 0.8) -> DataFrame:
    """Minutes whose ``bot_activity`` (0-100 scale) exceeds ``threshold_pct``.

    The default 0.8 compares the 0-100 share with 0.8, so it alerts above 0.8
    percent; 80 alerts when bots create more than eighty percent of the pages.
    """
    return activity.filter(F.col("bot_activity") > threshold_pct)


def bot_floods(ev: DataFrame, size="10 minutes", slide="1 minute", max_pages: int = 50,
               lateness=None) -> DataFrame:
    """Bot accounts creating more than ``max_pages`` pages in a sliding window.

    Output ``window_start, window_end, user_name, bot_pages``. Only rows flagged
    as bots count. In batch the rows are first reduced to one count per minute
    pane and account, and only those pane counts are copied into the windows.
    """
    bots = ev.filter(F.col("user_is_bot"))
    if lateness is not None:
        occ = lateness.occurrences(bots, size, slide).withColumn("_n", F.lit(1))
    else:
        panes = (bots.groupBy(floor_time(F.col("dt"), duration_seconds(slide)).alias("_pane"),
                              "user_name")
                 .agg(F.count(F.lit(1)).alias("_n")))
        occ = sliding_windows(panes, "_pane", size, slide)
    return (occ.groupBy("window_start", "window_end", "user_name")
            .agg(F.sum("_n").alias("bot_pages"))
            .filter(F.col("bot_pages") > max_pages))
