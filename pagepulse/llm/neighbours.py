"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation turns unit vectors, and each goes to the signed axis nearest to
it. Near vectors often share an axis; a query also looks at its next nearest axes, in several
independently rotated tables. What it finds is ranked by the exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.llm.common import sorted_groups, stored

#: More axes than any vector has.
ALL_AXES = 1 << 40


def rotated(vectors: np.ndarray, table: int, seed: int = 5, rounds: int = 3) -> np.ndarray:
    """Random sign flips and fast Hadamard transforms in turn; short vectors are padded with zeros."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (rounds, size))
    for flips in signs:
        out *= flips
        step = 1
        while step < size:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            step *= 2
    return out


def nearest_axes(turned: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each vector: axis i is 2i, its opposite 2i + 1."""
    signed = np.stack([turned, -turned], axis=2).reshape(len(turned), -1)
    count = min(count, signed.shape[1])
    return np.argpartition(-signed, count - 1, axis=1)[:, :count]


def place(batches: Iterator[pa.RecordBatch], tables: int, probes: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Every vector's bucket in each table, and for queries those of their nearest axes too.

    Vectors of a bucket are dealt to ``parts`` by their id, so that even one that a third of
    all vectors share stays within a task; queries go to every part.
    """
    for batch in batches:
        lengths = pa.compute.list_value_length(batch["vector"]).to_numpy()
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            own = batch.take(pa.array(rows))
            vectors = own["vector"].flatten().to_numpy().astype(float).reshape(-1, length)
            ids, asks = own["id"].to_numpy(), np.flatnonzero(own["asks"].to_numpy(zero_copy_only=False))
            for table in range(tables):
                turned = rotated(vectors, table)
                base = (int(length) * tables + table) * 4 * turned.shape[1]
                homes = (base + nearest_axes(turned, 1)[:, 0]) * parts + ids % parts
                yield pa.record_batch({"bucket": homes, "asks": np.zeros(len(homes), bool), "id": ids, "vector": own["vector"]})
                if len(asks):
                    axes = base + nearest_axes(turned[asks], probes)
                    buckets = (axes[:, :, None] * parts + np.arange(parts)).reshape(len(asks), -1)
                    rows = pa.array(np.repeat(asks, buckets.shape[1]))
                    yield pa.record_batch({"bucket": buckets.reshape(-1), "asks": np.ones(buckets.size, bool),
                                           "id": own["id"].take(rows), "vector": own["vector"].take(rows)})


def rank(batches: Iterator[pa.RecordBatch], k: int, block: int = 4096) -> Iterator[pa.RecordBatch]:
    """The ``k`` nearest vectors of a bucket for each of its queries, by exact cosine."""
    for table, starts in sorted_groups(batches, ["bucket"]):
        table = table.combine_chunks()
        asks, ids = table["asks"].to_numpy(), table["id"].to_numpy()
        for start, end in zip(starts, np.append(starts[1:], table.num_rows), strict=True):
            split = start + int(np.searchsorted(asks[start:end], True))
            if split in (start, end):
                continue
            vectors = table["vector"].slice(start, end - start).combine_chunks().flatten().to_numpy().astype(float).reshape(end - start, -1)
            norms = np.sqrt((vectors * vectors).sum(axis=1))
            for a in range(split, end, block):
                for b in range(start, split, block):
                    q, x = np.arange(a, min(a + block, end)), np.arange(b, min(b + block, split))
                    near = (vectors[q - start] / norms[q - start, None]) @ (vectors[x - start] / norms[x - start, None]).T
                    near[ids[q][:, None] == ids[x]] = -np.inf
                    last = np.partition(near, -min(k, len(x)), axis=1)[:, -min(k, len(x))]
                    # A product of matrices rounds differently by position, so close ones are computed again.
                    i, j = np.nonzero((near >= last[:, None] - 1e-9) & np.isfinite(near))
                    u, v = q[i] - start, x[j] - start
                    scores = (vectors[u] * vectors[v]).sum(axis=1) / (norms[u] * norms[v])
                    order = np.lexsort((ids[x[j]], -scores, i))
                    i, j, scores = i[order], j[order], scores[order]
                    kept = np.arange(len(i)) - np.searchsorted(i, i) < k
                    yield pa.record_batch({"query_id": ids[q[i[kept]]], "id": ids[x[j[kept]]], "score": scores[kept]})


def nearest(vectors: DataFrame, queries: Column | str, id_column: str = "vec_id", vector: str = "embedding", k: int = 5,
            tables: int = 8, probes: int = 16, part_rows: int = 50_000) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` nearest others found for the rows where ``queries`` holds.

    score is the cosine in double precision; equal scores are ordered by id. Every row is a
    candidate, whatever its bucket's size. Vectors that are null, empty or zero or hold null
    or non-finite components take no part, nor do rows without an id. Only vectors of equal
    length are compared. Rows that repeat an id are never each other's neighbours. A query that
    finds fewer than ``k`` is compared with all vectors.

    Among vectors without any clusters even the nearest ones share few axes. The defaults then
    still find over nine in ten of them, but meet more than half of the table.
    """
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"),
                            F.coalesce(F.expr(queries) if isinstance(queries, str) else queries, F.lit(False)).alias("asks"))
    usable = usable.where("id is not null and exists(vector, x -> x != 0) and "
                          "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    parts = max(1, math.ceil(usable.count() / part_rows))
    kind = usable.schema["vector"].dataType.simpleString()

    def search(rows: DataFrame, tables: int, probes: int) -> DataFrame:
        return (rows.mapInArrow(lambda b: place(b, tables, probes, parts), f"bucket long, asks boolean, id long, vector {kind}")
                .repartition("bucket").sortWithinPartitions("bucket", "asks")
                .mapInArrow(lambda b: rank(b, k), "query_id long, id long, score double").distinct())

    found = stored(search(usable, tables, probes), "neighbours")
    enough = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("id"), F.lit(True).alias("enough"))
    short = usable.where("asks").select("id").distinct().join(enough, "id", "left_anti").select("id", F.lit(True).alias("short"))
    short = stored(short, "short-answers")
    if not short.isEmpty():
        # Every axis of one table together holds all vectors.
        again = usable.drop("asks").join(short, "id", "left").select("id", "vector", F.coalesce("short", F.lit(False)).alias("asks"))
        found = found.unionByName(search(again, 1, ALL_AXES)).distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
