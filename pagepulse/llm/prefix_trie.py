"""The tree of shared beginnings of conversations.

Each turn gets an id by its place, role and text, and the ids of a conversation lie side by
side in a row. ROLLUP over these columns groups by no turn, the first, the first two and so
on at once, so every group is a node of the tree. A row has room for a block of turns; a
longer conversation goes on in further rows, keyed by the node at which the last one ended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.llm.common import stored

KEY = "decimal(38,0)"


def no_turn() -> Column:
    return F.lit(0).cast(KEY)


def key_sum(*parts: Column) -> Column:
    """A node's key is the sum of the ids of its turns, so without the last it is the parent's."""
    return F.aggregate(F.array(*parts), no_turn(), lambda total, x: (total + F.coalesce(x, no_turn())).cast(KEY))


def turn_blocks(turns: DataFrame, conversations: DataFrame, width: int) -> DataFrame:
    """``conv_id, block, before, here, is_last, t0, t1, ...``: up to ``width`` turns in a row.

    Each turn is a struct of its id and its text's length. ``before`` and ``here`` are the
    keys of the nodes before and after the block.
    """
    said = (F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    # Texts stay where they are; only their hashes are shuffled.
    hashed = turns.select("conv_id", "turn", said[0].alias("role"), F.xxhash64(*said).alias("a"), F.xxhash64(F.lit("b"), *said).alias("b"),
                          F.length(said[1]).cast("long").alias("chars"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "a", "b")
    placed = hashed.withColumn("place", F.row_number().over(in_order) - 1)
    # 96 bits; the sum of a billion of them still fits.
    high, low = F.xxhash64("place", "a", "b"), F.pmod(F.xxhash64("b", "place", "a"), F.lit(1 << 32))
    turn = F.struct((high.cast("decimal(20,0)") * F.lit(1 << 32) + low).cast(KEY).alias("id"), "chars")
    rows = placed.select("conv_id", "place", turn.alias("t")).unionByName(
        conversations.select("conv_id", F.lit(0).alias("place")).distinct(), allowMissingColumns=True)

    blocks = rows.where("conv_id is not null").groupBy("conv_id", F.floor(F.col("place") / width).alias("block")).agg(
        *[F.max(F.when(F.col("place") % width == i, F.col("t"))).alias(f"t{i}") for i in range(width)])
    by_block = Window.partitionBy("conv_id").orderBy("block")
    here = F.sum(key_sum(*[F.col(f"t{i}.id") for i in range(width)])).over(by_block).cast(KEY)
    return (blocks.withColumn("here", here).withColumn("before", F.coalesce(F.lag("here").over(by_block), no_turn()))
            .withColumn("is_last", F.lead("block").over(by_block).isNull()))


def rolled_up(blocks: DataFrame, width: int, values: str) -> DataFrame:
    """``node, parent, depth, chars`` of every node with ``values``, which are SQL aggregates of its members."""
    names = [f"t{i}" for i in range(width)]
    groups = blocks.sparkSession.sql(
        f"SELECT block, before, {', '.join(names)}, {width} - bit_count(grouping_id()) AS taken, {values} "
        f"FROM {{blocks}} GROUP BY block, before, ROLLUP ({', '.join(names)})", blocks=blocks)
    last = F.get(F.array(*names), F.col("taken") - 1)
    # Where the last column taken is null, a conversation has ended before it. The node before a
    # later block is already there as the last of the block before.
    found = groups.where(last.isNotNull() | (F.col("taken") == 0) & (F.col("block") == 0)).withColumn("last", last)
    node = key_sum(F.col("before"), *[F.col(f"{n}.id") for n in names])
    return (found.withColumn("node", node).withColumn("parent", (F.col("node") - F.col("last.id")).cast(KEY))
            .withColumn("depth", F.col("block") * width + F.col("taken")).withColumn("chars", F.coalesce("last.chars", F.lit(0)))
            .drop("block", "before", "taken", "last", *names))


def digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the pieces of each node's list, which come in order, joined by commas."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done: list[tuple[str, str]] = []
        for own, piece in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if own == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = own, hashlib.sha256()
            digest.update(piece.encode())
        yield pa.record_batch({"node": pa.array([n for n, _ in done], pa.string()), "ends_sha256": pa.array([d for _, d in done], pa.string())})
    if node is not None:
        yield pa.record_batch({"node": [node], "ends_sha256": [digest.hexdigest()]})


def ends_digests(blocks: DataFrame) -> DataFrame:
    """``node, ends_sha256``: a digest of the conversations that end at a node.

    Ids are first joined into short texts, which then pass through the digest one by one, so
    a node at which a third of all conversations end needs no more memory than others.
    """
    pieces = (blocks.where("is_last").groupBy(F.col("here").cast("string").alias("node"), F.shiftright("conv_id", 12).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))
    return pieces.repartition("node").sortWithinPartitions("node", "piece").mapInArrow(digest_pieces, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = 8) -> DataFrame:
    """One row for each different beginning that conversations have, from the empty one on.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the number of turns and
    ``parent_conv_id`` the ``conv_id`` of the beginning one turn shorter (null at depth 0).
    ``n_convs`` conversations begin so, with ``n_children`` different next turns; ``n_leaves``
    beginnings in the subtree have none. ``saved_tokens`` counts the characters that need not
    be stored or computed again in the subtree, because all but the first conversation share
    them. ``ends_sha256`` is the digest of the ascending, comma-joined ids of those that end
    here.

    ``turns`` has conv_id, turn, role and text; other columns are not read. Turns are ordered by
    ``turn``, null first, equal ones by role and then by a hash of the text; repeated rows are
    turns of their own. A null role or text is empty. Turns without a conversation id are left
    out. ``conversations`` may name ids that have no turns. Without any conversation the
    result is empty.
    """
    blocks = stored(turn_blocks(turns, turns if conversations is None else conversations, width), "trie-blocks")
    nodes = stored(rolled_up(blocks, width, "min(conv_id) AS conv_id, count(*) AS n_convs"), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))

    # A node belongs to its smallest conversation. That one then owns the rest of its own way
    # down too, so a subtree's sum is what its conversations own, less what lies above the node.
    value = (F.col("n_convs") - 1) * F.col("chars")
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    valued = counted.withColumn("above", F.coalesce(F.sum(value).over(above), F.lit(0)))
    owned = counted.groupBy("conv_id").agg(F.sum(value).alias("value"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    subtrees = rolled_up(blocks.join(owned, "conv_id"), width, "sum(value) AS value, sum(leaves) AS n_leaves")

    shorter = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = (valued.join(subtrees.select("node", "value", "n_leaves"), "node").join(shorter, "parent", "left")
             .withColumn("node", F.col("node").cast("string")).join(ends_digests(blocks), "node", "left"))
    return whole.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        (F.col("value") - F.col("above")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
