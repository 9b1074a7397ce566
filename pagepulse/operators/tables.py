"""Keyed page tables: one row per key, the last write winning.

A keyed store overwrites a row when the same key is written again. On a batch of
events that is "latest row per key", computed here as one aggregate of
``max(struct(order..., values...))``: Spark combines map-side before the shuffle,
so a key holding a large share of the rows (a bot flooding one second) costs no
more than any other key. The result does not depend on how the input is split or
ordered, which makes a replayed batch overwrite itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.schemas import PAGE_EVENTS_COLUMNS, PAGES_BY_DOMAIN_COLUMNS, PAGES_BY_ID_COLUMNS


def latest_per_key(df: DataFrame, key: tuple[str, ...], order_by: tuple[str, ...],
                   columns: tuple[str, ...]) -> DataFrame:
    """One row per distinct ``key``: the row greatest in ``order_by`` (NULL lowest).

    Remaining ties are broken by the other output columns, so the result is fully
    deterministic. Keys compare exactly; a NULL key value forms its own group.
    """
    tie_break = [c for c in columns if c not in key and c not in order_by]
    # Each column is held once, since all of this is shuffled.
    names = {c: f"_{i}" for i, c in enumerate((*order_by, *tie_break))}
    winner = F.max(F.struct(*[F.col(c).alias(name) for c, name in names.items()])).alias("_w")
    return (df.groupBy(*key).agg(winner)
            .select(*[F.col(c) if c in key else F.col(f"_w.{names[c]}").alias(c) for c in columns]))


def page_events_table(ev: DataFrame, arrival: str = "received_at",
                      key: tuple[str, ...] = ("user_name", "dt"), keep: tuple[str, ...] = ()) -> DataFrame:
    """The per-user page history: one row per ``(user_name, dt)``.

    The latest arrival wins, then the greatest ``page_id``, then the greatest
    ``(domain, page_title)``. Pages by one author within the same second overwrite
    each other under the default key; adding ``page_id`` to ``key`` keeps them all.
    Rows without an author are dropped, as the author is a key column. ``keep`` names
    further columns of ``ev`` to keep, such as the arrival, by which parts of a table
    that were built apart can be put together by the same function.
    """
    order = (arrival, "page_id", "domain", "page_title")
    order = tuple(c for c in order if c not in key)
    return latest_per_key(ev.filter(F.col("user_name").isNotNull()), key, order,
                          PAGE_EVENTS_COLUMNS + keep)


def page_events_table_lossless(ev: DataFrame, arrival: str = "received_at") -> DataFrame:
    """The per-user page history keyed by ``(user_name, dt, page_id)``."""
    return page_events_table(ev, arrival, key=("user_name", "dt", "page_id"))


def pages_by_id_table(ev: DataFrame, arrival: str = "received_at", keep: tuple[str, ...] = ()) -> DataFrame:
    """The page lookup table: one row per ``page_id``; the latest arrival wins, then
    the greatest ``(dt, user_name, domain, page_title)``."""
    return latest_per_key(ev, ("page_id",), (arrival, "dt", "user_name", "domain", "page_title"),
                          PAGES_BY_ID_COLUMNS + keep)


def pages_by_domain_table(ev: DataFrame, arrival: str = "received_at", keep: tuple[str, ...] = ()) -> DataFrame:
    """The per-domain page table: one row per ``(domain, dt, page_id)``; the latest
    arrival wins, then the greatest ``(user_name, page_title)``. Rows without a
    domain are dropped."""
    return latest_per_key(ev.filter(F.col("domain").isNotNull()), ("domain", "dt", "page_id"),
                          (arrival, "user_name", "page_title"), PAGES_BY_DOMAIN_COLUMNS + keep)


def page_history_merge(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert new page-table rows into the stored per-user table.

    Both inputs have the page-table columns. Stored repeats of a key collapse (the
    greatest ``page_id`` winning); where both sides hold a key, the new row
    replaces the stored one. Merging the same new rows twice changes nothing.
    """
    tagged = (stored.select(*PAGE_EVENTS_COLUMNS, F.lit(0).alias("_src"))
              .unionByName(new_rows.select(*PAGE_EVENTS_COLUMNS, F.lit(1).alias("_src"))))
    return latest_per_key(tagged, ("user_name", "dt"), ("_src", "page_id", "domain", "page_title"),
                          PAGE_EVENTS_COLUMNS)


def sorted_for_write(table: str, df: DataFrame) -> DataFrame:
    """Rows in the stored clustering order of a page table, within each file."""
    if table == "page_events":
        return df.sortWithinPartitions("user_name", F.desc("dt"))
    if table == "pages_by_domain":
        return df.sortWithinPartitions("domain", F.desc("dt"), "page_id")
    return df.sortWithinPartitions("page_id")
