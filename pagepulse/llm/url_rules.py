"""Allowing and blocking urls by rules on hosts and paths.

A host is sorted by its reversed labels, ``com.example.www.``, so a rule for a host is one
interval that holds all its subdomains, and intervals only nest. Urls and rules are sorted
together by that key; a sweep keeps the rules whose interval it is in on a stack.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# How much of a key can stand between two parts. A shortened key still is a border.
BORDER_CHARACTERS = 256
# Sorted urls for each border between two parts.
SAMPLES_A_PART = 30


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in small letters; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host from the last to the first, each with a full stop after it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


class ActiveRules:
    """The rules whose hosts hold the current one, from the shortest host to the longest."""

    def __init__(self):
        #: (host key, {path: (rule, verdict)}, lengths of these paths from the longest on)
        self.stack: list[tuple[str, dict[str, tuple[str, str]], list[int]]] = []

    def move_to(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def add(self, key: str, path: str, rule: tuple[str, str]) -> None:
        """Of equal rules the one that blocks counts."""
        self.move_to(key)
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}, []))
        _, paths, lengths = self.stack[-1]
        paths[path] = max(paths.get(path, rule), rule)
        if len(path) not in lengths:
            lengths.append(len(path))
            lengths.sort(reverse=True)

    def longest(self, path: str) -> tuple[str, str] | None:
        """The longest rule for a path, of equally long ones that with the longer host."""
        best, size = None, -1
        for key, paths, lengths in reversed(self.stack):
            for length in lengths:
                if len(key) + length <= size:
                    break
                if length <= len(path) and (found := paths.get(path[:length])):
                    best, size = found, len(key) + length
                    break
        return best


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge the urls of sorted parts; in each part a host's rules come before its urls."""
    rules, part = ActiveRules(), None
    for batch in batches:
        rows, names, verdicts = [], [], []
        columns = (batch[c].to_pylist() for c in ("part", "key", "path", "rule", "verdict"))
        for row, (at, key, path, rule, verdict) in enumerate(zip(*columns, strict=True)):
            if at != part:
                rules, part = ActiveRules(), at
            if rule is not None:
                rules.add(key, path, (rule, verdict))
                continue
            rules.move_to(key)
            name, verdict = rules.longest(path) or (None, None)
            rows.append(row)
            names.append(name)
            verdicts.append(verdict)
        own = batch.select(["id", "host", "path"]).take(pa.array(rows, pa.int64()))
        yield pa.record_batch([*own.columns, pa.array(names, pa.string()), pa.array(verdicts, pa.string())],
                              names=["id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", id_column: str = "page_id", default: str = "allow",
               parts: int | None = None) -> DataFrame:
    """``id, host, path, rule, verdict`` for each row of ``pages``; the longest fitting rule decides.

    ``rules`` has host, path and verdict (``allow`` or ``block``). A rule fits its host and
    all subdomains if the url's path starts with the rule's. Without one the ``default``
    holds and rule is null. Of equal rules with different verdicts the blocking one counts.
    Rules with a null host or verdict are left out; a null path is empty. A null url, or one
    without ``://``, has an empty host and path. Repeated pages are judged row by row, other
    columns are not read.

    Keys are cut into ``parts`` (as many as a shuffle has by default) at borders found in a
    sample of bounded size. Urls of a host that spans several parts are dealt to all of them,
    and a rule goes to every part that its interval meets.
    """
    spark = pages.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = pages.schema[id_column].dataType.simpleString()
    urls = pages.select(F.col(id_column).alias("id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    urls = urls.withColumn("key", host_key(F.col("host")))
    drawn = (urls.select(F.substring("key", 1, BORDER_CHARACTERS).alias("key"), F.rand(7).alias("draw"))
             .orderBy("draw").limit(SAMPLES_A_PART * parts).collect())
    sample = sorted(r.key for r in drawn)
    borders = [sample[len(sample) * i // parts] for i in range(1, parts)] if sample else []

    @F.arrow_udf("array<int>")
    def span(keys: pa.Array, ends: pa.Array) -> pa.Array:
        """The first and the last part that can hold keys from ``keys`` to ``ends``."""
        return pa.array([[bisect_left(borders, a), bisect_right(borders, b)] for a, b in zip(keys.to_pylist(), ends.to_pylist(), strict=True)],
                        pa.list_(pa.int32()))

    # An even share of a host's urls for each of its parts.
    dealt = urls.withColumn("span", span("key", "key")).withColumn(
        "part", (F.col("span")[0] + F.pmod(F.xxhash64("id", "path"), F.col("span")[1] - F.col("span")[0] + 1)).cast("int")).drop("span")
    lowered = F.translate("host", CAPITALS, SMALL)
    path = F.coalesce("path", F.lit(""))
    # After the full stop that ends a key comes the slash, so this is where its interval ends.
    after = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/"))
    spread = (rules.where("host is not null and verdict is not null")
              .select(lowered.alias("host"), path.alias("path"), host_key(lowered).alias("key"), F.concat(lowered, path).alias("rule"), "verdict")
              .withColumn("span", span("key", after)).withColumn("part", F.explode(F.sequence(F.col("span")[0], F.col("span")[1]))).drop("span"))
    return (spread.unionByName(dealt, allowMissingColumns=True).repartitionById(parts, "part")
            .sortWithinPartitions("part", "key", F.col("rule").isNull())
            .mapInArrow(sweep, f"id {kind}, host string, path string, rule string, verdict string")
            .select(F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))
