"""Page tables as they stood at any time, and lookups answered from them.

A row of a keyed table counts from its arrival until a later row with the same key replaces
it. With both times stored, one table answers requests for every moment, and a page that
arrives after a request is never part of its answer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.functions.timecols import floor_time
from pagepulse.operators.tables import latest_per_key

#: Rows in a block of an owner's pages. Most requests ask for no more.
BLOCK_ROWS = 100


def row_versions(ev: DataFrame, key: tuple[str, ...], order_by: tuple[str, ...], columns: tuple[str, ...],
                 arrival: str = "received_at", together: tuple[str, ...] = ()) -> DataFrame:
    """``columns`` of each row that ever stood in the table, with ``valid_from`` and ``valid_to``.

    Of rows that arrive together, the greatest by ``order_by`` counts. ``valid_to`` is null
    for the rows that still stand. Rows are shuffled once, by the columns ``together`` of the
    key or else by all of it; further steps that group by these need no other shuffle.
    """
    at_once = latest_per_key(ev.repartition(*(together or key)).withColumnRenamed(arrival, "valid_from"), (*key, "valid_from"), order_by, (*columns, "valid_from"))
    later = Window.partitionBy(*key).orderBy("valid_from")
    return at_once.withColumn("valid_to", F.lead("valid_from").over(later))


def stood_at(time: Column) -> Column:
    return (F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))


def newest_first(versions: DataFrame, owner: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Number each owner's rows from the newest ``dt`` on and add their ``block`` of ``block_rows``.

    A number is that of rows in newer minutes and the place within the minute, so no task
    sorts all rows of an owner. ``versions`` may have the ``minute`` of ``dt`` already.
    """
    if "minute" not in versions.columns:
        versions = versions.withColumn("minute", floor_time(F.col("dt"), 60))
    newer = Window.partitionBy(owner).orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    minutes = (versions.groupBy(owner, "minute").agg(F.count(F.lit(1)).alias("_n"))
               .select(owner, "minute", F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_newer")))
    place = F.row_number().over(Window.partitionBy(owner, "minute").orderBy(F.desc("dt"), "page_id", "valid_from")) - 1
    return (versions.withColumn("_place", place).join(minutes, [owner, "minute"])
            .withColumn("block", F.floor((F.col("_newer") + F.col("_place")) / block_rows)).drop("minute", "_place", "_newer"))


def _first_blocks(requests: DataFrame, pages: DataFrame, owner: str) -> DataFrame:
    """Add the ``block`` where each request's answer can start; owners without rows drop out.

    Nothing newer than what had arrived by then needs to be looked at.
    """
    row, asked = F.lit(1).alias("_row"), F.lit(0).alias("_row")
    arrivals = pages.groupBy(owner, floor_time(F.col("valid_from"), 60).alias("_at")).agg(F.max("dt").alias("_top")).select("*", row)
    so_far = Window.partitionBy(owner).orderBy("_at", F.desc("_row")).rowsBetween(Window.unboundedPreceding, 0)
    known = (requests.select("*", floor_time(F.col("at"), 60).alias("_at"), asked).unionByName(arrivals, allowMissingColumns=True)
             .withColumn("_top", F.max("_top").over(so_far)).where("_row = 0 and _top is not null")
             .withColumn("to_ts", F.least("to_ts", "_top")).drop("_at", "_row", "_top"))
    blocks = pages.groupBy(owner, "block").agg(F.max("dt").alias("_dt")).select("*", row)
    # The last block that starts with a page newer than the request's range, or else the first.
    newer = Window.partitionBy(owner).orderBy(F.desc("_dt"), "_row", "block").rowsBetween(Window.unboundedPreceding, 0)
    return (known.select("*", F.col("to_ts").alias("_dt"), asked).unionByName(blocks, allowMissingColumns=True)
            .withColumn("block", F.coalesce(F.max("block").over(newer), F.lit(0))).where("_row = 0").drop("_dt", "_row"))


def newest_pages_at(requests: DataFrame, pages: DataFrame, owner: str, store: Callable[[DataFrame], DataFrame],
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each request's newest pages as they stood at its time: ``request_id, rank`` and the columns of ``pages``.

    ``requests`` has request_id, the ``owner`` column, ``at``, ``from_ts`` and ``to_ts`` (a null
    bound is open) and row_limit; ``pages`` is numbered by :func:`newest_first` with the same
    ``block_rows``. Pages are ordered by ``dt`` descending, then ``page_id``. An answer takes the
    blocks that hold ``row_limit`` rows and one more, unless many of their rows arrived too late
    for the request: only requests that are still short of rows then go on to further blocks,
    twice as many each time. ``store`` writes a DataFrame and
    reads it back.
    """
    asked = requests.select("request_id", owner, "at", "from_ts", "to_ts", "row_limit")
    waiting = store(_first_blocks(asked, pages.join(asked.select(owner).distinct(), owner, "left_semi"), owner)
                    .withColumn("found", F.lit(0)).withColumn("blocks", F.ceil(F.col("row_limit") / block_rows) + 1))
    starts = store(pages.groupBy(owner, "block").agg(F.max("dt").alias("_newest")))
    answers = None
    while True:
        wanted = waiting.withColumn("block", F.explode(F.sequence(F.col("block"), F.col("block") + F.col("blocks") - 1)))
        inside = stood_at(F.col("at")) & (F.col("dt") <= F.col("to_ts")) & (F.col("from_ts").isNull() | (F.col("dt") >= F.col("from_ts")))
        order = Window.partitionBy("request_id").orderBy(F.desc("dt"), "page_id")
        rows = (wanted.join(pages, [owner, "block"]).where(inside).withColumn("rank", F.row_number().over(order) + F.col("found"))
                .where("rank <= row_limit").select("request_id", "rank", *[c for c in pages.columns if c not in ("block", "valid_from", "valid_to")]))
        rows = store(rows)
        answers = rows if answers is None else answers.unionByName(rows)
        reached = rows.groupBy("request_id").agg(F.max("rank").alias("_reached"))
        waiting = store(waiting.join(reached, "request_id", "left").withColumn("found", F.coalesce("_reached", "found")).drop("_reached")
                        .where("found < row_limit").withColumn("block", F.col("block") + F.col("blocks"))
                        .withColumn("blocks", F.col("blocks") * 2).join(starts, [owner, "block"])
                        .where("from_ts is null or _newest >= from_ts").drop("_newest"))
        if waiting.isEmpty():
            return answers


def page_details_at(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """The page with each request's id as it stood at the request's time, the greatest stored id if several match.

    ``requests`` has request_id, page_id in small letters and ``at``; ``pages`` keeps each id in
    small letters as ``page_key``.
    """
    wanted = requests.select("request_id", F.col("page_id").alias("page_key"), "at")
    columns = [c for c in pages.columns if c not in ("page_key", "valid_from", "valid_to")]
    best = F.max(F.struct("page_id", *[c for c in columns if c != "page_id"])).alias("_page")
    return (wanted.join(pages, "page_key").where(stood_at(F.col("at"))).groupBy("request_id").agg(best)
            .select("request_id", F.lit(1).alias("rank"), *[F.col(f"_page.{c}").alias(c) for c in columns]))
