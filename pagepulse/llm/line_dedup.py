"""Removing lines that repeat an earlier line of the corpus, exactly or nearly.

Lines are sets of lower-cased words; two match if the Jaccard similarity of their sets
reaches a threshold. Words are ordered from rare to common. Two matching sets then share a
word within a short prefix of both, so only lines that meet under a rare word are compared.
Lengths, the shared word's places and a bitmap of the sets rule out most of these pairs
before the sets themselves are compared. None of the filters loses a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.common import joined, sorted_groups, stored
from pagepulse.llm.word_hashes import Words, text_blocks

#: Words are counted in so many buckets, which bounds the table of counts. The order needs
#: only to be the same everywhere; words that share a bucket merely seem more common.
COUNT_BUCKETS = 1 << 20
#: A side of a join with at most so many rows of a few numbers is sent to all executors.
SMALL_ROWS = 1_000_000


def small(df: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """``df``, written out and marked for broadcasting if it proves to have few rows."""
    df = stored(df, "lines")
    return F.broadcast(df) if df.count() <= rows else df


def word_ranks(docs: DataFrame) -> np.ndarray:
    """The place of each bucket of words when they are ordered from rare to common in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_BUCKETS, np.int64)
        for batch in batches:
            for data, offsets in text_blocks(batch["text"]):
                np.add.at(total, buckets(Words(data, offsets).hashes), 1)
        found = np.flatnonzero(total)
        for at in range(0, len(found), 100_000):
            yield pa.record_batch({"bucket": found[at:at + 100_000].astype(np.int32), "n": total[found[at:at + 100_000]]})

    counts = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    result = np.zeros(COUNT_BUCKETS, np.int64)
    result[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    ranks = np.empty(COUNT_BUCKETS, np.uint32)
    ranks[np.argsort(result, kind="stable")] = np.arange(COUNT_BUCKETS)
    return ranks


def buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def word_order(found: Words, ranks: np.ndarray | None) -> np.ndarray:
    """The order of all words by line, then rarity, then hash.

    One number of 24 bits for the line, 20 for the rarity and 20 of the hash sorts several times
    faster than three columns. The columns decide where different words of a line share a number.
    """
    lines, low = found.texts, np.uint64(COUNT_BUCKETS - 1)
    rarity = buckets(found.hashes) if ranks is None else ranks[buckets(found.hashes)]
    if not len(lines) or lines[-1] < 1 << 24:
        number = lines.astype(np.uint64) << np.uint64(40) | rarity.astype(np.uint64) << np.uint64(20) | found.hashes & low
        order = np.argsort(number)
        number, hashes = number[order], found.hashes[order]
        if not ((number[1:] == number[:-1]) & (hashes[1:] != hashes[:-1])).any():
            return order
    return np.lexsort((found.hashes, found.hashes & low, rarity, lines))


def line_sets(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """The word sets of all lines of some texts.

    Returns each line's text and its number within it, the first word of each set, the number
    of words, and all words. With ``ranks`` a set is ordered from rare to common words.
    """
    breaks = np.flatnonzero(data == ord("\n")) + 1
    starts = np.sort(np.concatenate([offsets[:-1], breaks]), kind="stable")
    # An empty text shares its start with the next one; both still have a line of their own.
    texts = np.repeat(np.arange(len(offsets) - 1), np.bincount(np.searchsorted(offsets, breaks - 1, side="right") - 1, minlength=len(offsets) - 1) + 1)
    numbers = np.arange(len(texts)) - np.searchsorted(texts, texts)
    found = Words(data, np.append(starts, len(data)))
    order = word_order(found, ranks)
    lines, words = found.texts[order], found.hashes[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (lines[1:] != lines[:-1])
    lines, words = lines[new], words[new]
    sizes = np.bincount(lines, minlength=len(texts))
    return texts, numbers, np.cumsum(sizes) - sizes, sizes, words


def least_overlap(a: np.ndarray, b: np.ndarray | int, similarity: float) -> np.ndarray:
    """How many words sets of ``a`` and ``b`` words must share to be similar enough."""
    return np.ceil(similarity / (1 + similarity) * (a + b) - 1e-9).astype(np.int64)


def described_lines(docs: DataFrame, ranks: np.ndarray, similarity: float) -> DataFrame:
    """A row for each line with words: a key of its set, its size, bitmap and rare words."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch["id"].to_numpy(), 0
            for data, offsets in text_blocks(batch["text"]):
                texts, numbers, firsts, sizes, words = line_sets(data, offsets, shared.value)
                kept = np.flatnonzero(sizes)
                own = ids[at:at + len(offsets) - 1]
                at += len(offsets) - 1
                if not len(kept):
                    continue
                keys, maps = np.zeros(len(sizes), np.uint64), np.zeros((2, len(sizes)), np.uint64)
                mixed = (words ^ words >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
                keys[kept] = np.add.reduceat(mixed ^ mixed >> np.uint64(29), firsts[kept])
                for half in (0, 1):
                    bits = (mixed >> np.uint64(57) == half + 2 * (mixed >> np.uint64(58))).astype(np.uint64) << (mixed >> np.uint64(58))
                    maps[half, kept] = np.bitwise_xor.reduceat(bits, firsts[kept])
                prefix = sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1
                ends = np.cumsum(prefix[kept])
                spots = np.repeat(firsts[kept] - ends + prefix[kept], prefix[kept]) + np.arange(ends[-1])
                rare = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(words[spots].view(np.int64)))
                yield pa.record_batch({"key": keys[kept].view(np.int64), "id": own[texts[kept]], "line": numbers[kept].astype(np.int32),
                                       "size": sizes[kept].astype(np.int32), "even": maps[0, kept].view(np.int64), "odd": maps[1, kept].view(np.int64), "rare": rare})

    return docs.select("id", "text").mapInArrow(describe, "key long, id long, line int, size int, even long, odd long, rare array<long>")


def rivals(batches: Iterator[pa.RecordBatch], similarity: float, most: int | None) -> Iterator[pa.RecordBatch]:
    """Earlier lines that may match, for the lines of rows sorted by ``word``.

    Similar sets have similar sizes. So the lines under a word are cut into bands by size, and a
    line is held against the first line of its own band, then the second and so on, then against
    those of the next smaller and larger band, all words of a batch together. It stops after
    ``most`` that may match; ``more`` then holds the word, as others could follow under it. So a
    large group of near copies yields a few rows a line.
    """
    for table, starts in sorted_groups(joined(batches, 100_000), ["word"]):
        count = table.num_rows
        ids, lines = table["id"].to_numpy(), table["line"].to_numpy()
        turn = np.empty(count, np.int64)
        turn[np.lexsort((lines, ids))] = np.arange(count)
        # A band is a little wider than similar sizes can be apart, so no match lies further than the next one.
        band = (np.log(table["size"].to_numpy()) / (1e-6 - np.log(similarity))).astype(np.int64) + 1
        band += np.repeat(np.arange(len(starts)), np.diff(np.append(starts, count))) * (band.max() + 2)
        spot = band * count + turn
        order = np.argsort(spot)
        spot, turn = spot[order], turn[order]
        ids, lines, words, size, place, even, odd, asks = (
            column[order] for column in (ids, lines, *(table[name].to_numpy() for name in ("word", "size", "place", "even", "odd", "asks"))))
        size, even, odd = size.astype(np.int64), even.view(np.uint64), odd.view(np.uint64)
        # Similar sets differ in at most the sum of both allowances.
        allowed = size * (1 - similarity) / (1 + similarity) + 1e-6
        found, pairs, held = np.zeros(count, np.int64), [], 0
        for shift in (0, -count, count):
            first = np.searchsorted(spot, spot - turn + shift)
            earlier = np.searchsorted(spot, spot + shift) - first
            open_rows, target = np.flatnonzero((earlier > 0) & asks), 0
            while True:
                if most:
                    open_rows = open_rows[found[open_rows] < most]
                if not len(open_rows):
                    break
                other = first[open_rows] + target
                # Half of the bitmap rules out nearly all pairs; only the others are looked at closely.
                close = np.flatnonzero(np.bitwise_count(even[open_rows] ^ even[other]) <= allowed[open_rows] + allowed[other])
                a, b = open_rows[close], other[close]
                n, m = size[a], size[b]
                need = least_overlap(n, m, similarity)
                rest = 1 + np.minimum(n - place[a] - 1, m - place[b] - 1)
                apart = np.bitwise_count(even[a] ^ even[b]).astype(np.int64) + np.bitwise_count(odd[a] ^ odd[b])
                near = (np.minimum(n, m) >= need) & (rest >= need) & (apart <= n + m - 2 * need)
                a, b = a[near], b[near]
                found[a] += 1
                if len(a):
                    pairs.append((a, b, found[a] == most if most else np.zeros(len(a), bool)))
                    held += len(a)
                if held >= 100_000:
                    yield paired(ids, lines, words, pairs)
                    pairs, held = [], 0
                target += 1
                open_rows = open_rows[earlier[open_rows] > target]
        if pairs:
            yield paired(ids, lines, words, pairs)


def paired(ids: np.ndarray, lines: np.ndarray, words: np.ndarray, pairs: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    a, b, more = map(np.concatenate, zip(*pairs, strict=True))
    return pa.record_batch({"id": ids[a], "line": lines[a], "other_id": ids[b], "other_line": lines[b], "more": pa.array(words[a], mask=~more)})


def may_match(similarity: float) -> Column:
    """Whether line ``a`` is line ``b`` or an earlier one that may match it, by the filters of ``rivals``."""
    a, b = ({name: F.col(f"{side}.{name}") for name in ("id", "line", "size", "place", "even", "odd")} for side in "ab")
    need = F.ceil(similarity / (1 + similarity) * (a["size"] + b["size"]) - 1e-9)
    rest = F.least(a["size"] - a["place"], b["size"] - b["place"])
    apart = F.bit_count(a["even"].bitwiseXOR(b["even"])) + F.bit_count(a["odd"].bitwiseXOR(b["odd"]))
    earlier = (a["id"] < b["id"]) | (a["id"] == b["id"]) & (a["line"] < b["line"])
    return (a["id"] == b["id"]) & (a["line"] == b["line"]) | earlier & (rest >= need) & (apart <= a["size"] + b["size"] - 2 * need)


def verified(docs: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """``id, line`` of the lines for which a pair proves similar when whole sets are compared."""
    pairs = stored(pairs, "line-pairs")
    ends = pairs.select("id", "line").unionByName(pairs.select(F.col("other_id").alias("id"), F.col("other_line").alias("line")))
    wanted = small(ends.groupBy("id").agg(F.collect_set("line").alias("wanted")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch["id"].to_pylist(), 0
            for data, offsets in text_blocks(batch["text"]):
                texts, numbers, firsts, sizes, words = line_sets(data, offsets, None)
                line_of = np.searchsorted(texts, np.arange(len(offsets) - 1))
                rows = [(ids[at + t], n, line_of[t] + n) for t in range(len(offsets) - 1) for n in batch["wanted"][at + t].as_py()]
                at += len(offsets) - 1
                lists = [words[firsts[i]:firsts[i] + sizes[i]].view(np.int64) for _, _, i in rows]
                yield pa.record_batch({"id": [r[0] for r in rows], "line": pa.array([r[1] for r in rows], pa.int32()),
                                       "words": pa.array(lists, pa.list_(pa.int64()))})

    words = stored(docs.join(wanted, "id").select("id", "text", "wanted").mapInArrow(sets, "id long, line int, words array<long>"), "line-words")
    other = words.select(F.col("id").alias("other_id"), F.col("line").alias("other_line"), F.col("words").alias("other_words"))
    both = F.size(F.array_intersect("words", "other_words"))
    return (pairs.join(words, ["id", "line"]).join(other, ["other_id", "other_line"])
            .where(both >= F.lit(similarity) * (F.size("words") + F.size("other_words") - both) - 1e-9).select("id", "line").distinct())


def repeated_lines(docs: DataFrame, similarity: float = 0.8, least_words: int = 2, most_rivals: int = 3) -> DataFrame:
    """``id, line`` of every line of ``docs`` (id, text) that matches an earlier one.

    Lines with fewer than ``least_words`` different words match only lines of the same words.
    A line in a script without spaces is often a single word, however long it is.
    """
    lines = stored(described_lines(docs, word_ranks(docs), similarity), "line-sets")
    copies = (lines.select("key", "id", "line").join(lines.groupBy("key").agg(F.min(F.struct("id", "line")).alias("first")), "key")
              .where(F.struct("id", "line") != F.col("first")).select("id", "line"))
    fields = ("id", "line", "size", "even", "odd")
    # Sets of up to three words can only match equal ones at this similarity, and those are copies.
    longer = lines.where(F.col("size") >= max(least_words, 1 / (1 - similarity) - 1 - 1e-9))

    def candidates(rows: DataFrame, most: int | None) -> DataFrame:
        # Spark sorts by a single number several times faster; lines under a word are put in order with the batch.
        return (rows.repartition("word").sortWithinPartitions("word")
                .mapInArrow(lambda b: rivals(b, similarity, most), "id long, line int, other_id long, other_line int, more long"))

    firsts = longer.groupBy("key").agg(F.min(F.struct(*fields, "rare")).alias("first")).select("first.*")
    postings = firsts.select(*fields, F.posexplode("rare").alias("place", "word"), F.lit(True).alias("asks"))
    pairs = stored(candidates(postings, most_rivals), "line-pairs")
    near = stored(verified(docs, pairs.drop("more").distinct(), similarity), "near-lines")
    undecided = small(pairs.where("more is not null").select("id", "line", F.col("more").alias("word")).distinct()
                      .join(near, ["id", "line"], "left_anti"))
    if not undecided.isEmpty():
        # Only earlier lines that may match an undecided one are read again, not all that share its words.
        place = (F.array_position("rare", F.col("word")) - 1).alias("place")
        open_lines = small(longer.join(undecided, ["id", "line"]).select(*fields, "word", place))
        shared = (longer.select("key", *fields, F.posexplode("rare").alias("place", "word")).alias("a")
                  .join(open_lines.alias("b"), (F.col("a.word") == F.col("b.word")) & may_match(similarity), "left_semi")
                  .groupBy("key", "word").agg(F.min(F.struct(*fields, "place")).alias("first")).select("word", "first.*"))
        asked = shared.join(undecided.withColumn("asks", F.lit(True)), ["id", "line", "word"], "left").fillna(False, ["asks"])
        near = near.unionByName(verified(docs, candidates(asked, None).drop("more").distinct(), similarity))
    return copies.unionByName(near).distinct()


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text", similarity: float = 0.8,
                          least_words: int = 2) -> DataFrame:
    """``docs`` with every line left out of ``text`` that matches a line before it.

    Before means in a document with a smaller id, or further up in the same one. Adds
    ``removed_lines``, their number. Every document stays, if need be with an empty text; a
    null text stays null. Lines with fewer than ``least_words`` different words go only
    if an earlier line has the same words; lines without words and documents without an id stay. Rows that share an id count as one document. Other columns
    are kept; a column named ``removed_lines`` is replaced.
    """
    keyed = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    repeated = repeated_lines(keyed, similarity, least_words)
    gone = small(repeated.groupBy("id").agg(F.sort_array(F.collect_list("line")).alias("__gone")))
    joined = docs.join(gone.withColumnRenamed("id", "__id"), F.col(id_column) == F.col("__id"), "left")
    kept = F.array_join(F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains("__gone", i)), "\n")
    return (joined.withColumn(text, F.when(F.col("__gone").isNull(), F.col(text)).otherwise(kept))
            .withColumn("removed_lines", F.coalesce(F.size("__gone"), F.lit(0))).drop("__gone", "__id"))
