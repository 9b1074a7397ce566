"""Near-duplicate documents by SimHash, compared in bit-sliced blocks.

A document's fingerprint has 64 bits, each the majority of that bit over the hashes of its
word shingles. Two documents are linked if their fingerprints differ in few bits. Bits are
cut into parts; fingerprints within the distance agree on all but so many parts, so
candidates meet under the parts they share. As a bucket fixes at least 42 of 64 bits, it
holds a bounded number of distinct fingerprints, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.common import sorted_groups, stored
from pagepulse.llm.components import connected_components

SHINGLE_SEED = 42
BITS = 64


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """SimHash of a UTF-8 text over shingles of ``width`` words, A-Z lower-cased.

    Fewer words make one shingle; a null or blank text has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    shingles = zip(*(words[i:] for i in range(width)), strict=False) if len(words) >= width else [words]
    hashes = np.array([digest(b" ".join(s), SHINGLE_SEED) for s in shingles], "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start:start + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", width: int = 3, name: str = "fingerprint") -> DataFrame:
    """Add the 64-bit fingerprint of ``text`` as a long (its bits read as a signed number)."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        values = [fingerprint(t.as_py(), width) for t in texts.cast(pa.binary())]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return docs.withColumn(name, prints(F.col(text)))


def planes_within(values: np.ndarray, others: np.ndarray, radius: int) -> np.ndarray:
    """Which pairs (values[i], others[i]) differ in at most ``radius`` bits.

    The differences are stored as bit planes, one plane for each bit position and 64 pairs
    in each word. A carry-save counter adds a plane to all pairs at once; it starts so that
    its carry falls out when a distance passes the radius. Words whose 64 pairs have all
    passed it are dropped from the remaining planes.
    """
    count = len(values)
    padded = np.full(-(-count // 64) * 64, 2**64 - 1, "<u8")
    padded[:count] = values ^ others
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    size = radius.bit_length()
    start = 2**size - 1 - radius
    full = np.uint64(2**64 - 1)
    blocks = np.arange(planes.shape[1])
    counter = [np.full(len(blocks), full if start >> k & 1 else 0, np.uint64) for k in range(size)]
    passed = np.zeros(len(blocks), np.uint64)
    for step in range(0, BITS, 8):
        for plane in planes[step:step + 8]:
            carry = plane
            for k in range(size):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            passed |= carry
        alive = passed != full
        if not alive.all():
            blocks, passed, planes = blocks[alive], passed[alive], planes[:, alive]
            counter = [c[alive] for c in counter]
            if not len(blocks):
                break
    within = np.zeros((len(padded) // 64, 64), bool)
    within[blocks] = np.unpackbits(np.ascontiguousarray(~passed).view(np.uint8), bitorder="little").reshape(-1, 64)
    return within.reshape(-1)[:count]


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets that the pairs (a[i], b[i]) connect; a set's label is its smallest row."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (further := label[label]).tobytes() != label.tobytes():
            label = further


def bucket_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each bucket of rows sorted by ``part, shared``.

    Rows are compared with the row 1, 2, 3, ... places further in their bucket, all buckets
    of a batch together. A bucket gives at most one link a row: to the first row of the set
    it is connected with.
    """
    for table, starts in sorted_groups(batches, ["part", "shared"]):
        lengths = np.diff(np.append(starts, table.num_rows))
        if not (lengths > 1).any():
            continue
        prints = table["fingerprint"].to_numpy().view(np.uint64)
        nodes = table["node"].to_numpy()
        left = np.repeat(lengths, lengths) - (np.arange(len(prints)) - np.repeat(starts, lengths)) - 1
        label, rows, shift = np.arange(len(prints)), np.flatnonzero(left > 0), 1
        while len(rows):
            for part in np.array_split(rows, -(-len(rows) // 100_000)):
                near = part[planes_within(prints[part], prints[part + shift], radius)]
                label = join_labels(label, near, near + shift)
            shift += 1
            rows = rows[left[rows] >= shift]
        linked = np.flatnonzero(label != np.arange(len(label)))
        if len(linked):
            yield pa.record_batch({"a": nodes[linked], "b": nodes[label[linked]]})


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", width: int = 3,
                    radius: int = 2, parts: int = 6) -> DataFrame:
    """``id, fingerprint, component_id`` for every document.

    component_id is the smallest id that can be reached over fingerprints differing in at
    most ``radius`` bits; a document without near copies is its own component. Null and
    blank texts have fingerprint 0 and are linked like any others; repeated ids keep a row
    each; rows without an id are left out, as nothing can refer to them. Other columns of
    ``docs`` are not read. An empty table gives an empty result.
    """
    if not 0 < radius < parts:
        raise ValueError("radius must be at least 1 and below parts")
    prints = stored(with_fingerprint(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).where("id is not null"),
                                     width=width).select("id", "fingerprint"), "fingerprints")
    # Copies share a fingerprint, so groups of any size enter the search as one row.
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("node"))
    cuts = [round(i * BITS / parts) for i in range(parts + 1)]
    masks = [sum((1 << cuts[p + 1]) - (1 << cuts[p]) for p in kept) for kept in combinations(range(parts), parts - radius)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    shared = F.inline(F.array(*(F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
                                for i, m in enumerate(signed))))
    buckets = distinct.select("fingerprint", "node", shared).repartition("part", "shared").sortWithinPartitions("part", "shared")
    links = buckets.mapInArrow(partial(bucket_links, radius=radius), "a long, b long")
    roots = connected_components(links, "a", "b")
    classes = distinct.join(roots, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
