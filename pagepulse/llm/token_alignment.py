"""Aligning the tokens of two tokenizers over the same bytes.

Tokenizer A works on bytes, tokenizer B on characters with a space mark. Where a token of
both ends, a text can be cut; between two cuts lies a group. Most groups hold one token of
each, which then have the same bytes, and a table from A's ids to B's tells which: these are
only counted, in one number for each id. The links of other groups are counted as pairs.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagepulse.llm.common import stored, text_groups, tokenizer_file

A_MODEL, B_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level tokenizers cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern search fails on runs of white space of about a million characters.
LONG_SPACE = re.compile(r"\s{100000}")
# Pairs that a task holds before it hands on their counts.
HELD_PAIRS = 1_000_000


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: visible Latin-1 for
    itself, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Both tokenizers, the bytes of their tokens, and A's ids as B's ids with the same bytes."""

    def __init__(self, a_path: str, b_path: str):
        self.a_path = a_path
        letters = byte_letters()
        with open(a_path, encoding="utf-8") as file:
            data = json.load(file)
        special = {t["content"] for t in data["added_tokens"]}
        ids = {bytes(map(letters.__getitem__, token)): i for token, i in data["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={})
        self.a_bytes = [b""] * len(ids)
        for token, i in ids.items():
            self.a_bytes[i] = token
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        size = range(self.b.get_piece_size())
        spelled = {i: bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) for i in size if self.b.is_byte(i)}
        self.b_bytes = [spelled.get(i) or self.b.id_to_piece(i).replace("▁", " ").encode() for i in size]
        own = {self.b_bytes[i]: i for i in size if i in spelled} | {self.b_bytes[i]: i for i in size if i not in spelled}
        self.same = np.array([own.get(t, -1) for t in self.a_bytes])

    @cached_property
    def patient(self) -> Tokenizer:
        """Slower, but takes white space of any length."""
        found = Tokenizer.from_file(self.a_path)
        found.encode_special_tokens = True
        return found

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """The ids of both; none if a text is empty or their bytes differ from a space and the text."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            spaced = " " + text
            long = len(text) > 100_000 and LONG_SPACE.search(text)
            a = self.patient.encode(spaced, add_special_tokens=False).ids if long else self.a.encode_ordinary(spaced)
            wanted = spaced.encode()
            same = text and b"".join(map(self.b_bytes.__getitem__, b)) == wanted == b"".join(map(self.a_bytes.__getitem__, a))
            yield (a, b) if same else ([], [])


@lru_cache(1)
def tokenizer_pair(a_path: str, b_path: str) -> TokenizerPair:
    return TokenizerPair(a_path, b_path)


@dataclass
class Alignment:
    """Several texts' tokens, one text after the other, and how they overlap."""

    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    #: Bytes of each token of the vocabularies.
    a_bytes: np.ndarray
    b_bytes: np.ndarray

    def __post_init__(self):
        a_ends, b_ends = np.cumsum(self.a_bytes[self.a]), np.cumsum(self.b_bytes[self.b])
        a_here, b_here = (np.zeros(int(a_ends[-1]) + 1 if len(a_ends) else 1, bool) for _ in range(2))
        a_here[a_ends] = b_here[b_ends] = True
        # Between two ends, whoever's they are, exactly one token of A meets one of B.
        at = np.flatnonzero(a_here | b_here)
        self.closes = (a_here & b_here)[at]
        self.i, self.j = (np.cumsum(x)[at] - x[at] for x in (a_here, b_here))
        self.ends = np.searchsorted(at, np.append(0, a_ends)[np.cumsum(self.a_sizes)], side="right")

    def one_to_one(self, same: np.ndarray) -> np.ndarray:
        """Which links are a group of their own, of the two ids that ``same`` names."""
        return self.closes & np.append(True, self.closes[:-1])[:len(self.closes)] & (same[self.a[self.i]] == self.b[self.j])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of a number for each link, by text."""
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[np.append(0, self.ends)])

    def spelled(self) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2``."""
        group = np.cumsum(self.closes) - self.closes
        a_group, b_group = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        a_group[self.i], b_group[self.j] = group, group
        a_count, b_count = np.bincount(a_group), np.bincount(b_group)
        # A token's text ends with what comes after it.
        ids = np.zeros(len(self.a) + len(self.b), np.int64)
        last = lambda own: np.append(own[1:] != own[:-1], True)[:len(own)]
        ids[np.arange(len(self.a)) + (np.cumsum(b_count) - b_count)[a_group]] = 4 * self.a + last(a_group)
        ids[np.arange(len(self.b)) + np.cumsum(a_count)[b_group]] = 4 * self.b + 2 + last(b_group)
        parts = list(map(id_texts(max(len(self.a_bytes), len(self.b_bytes))).__getitem__, ids.tolist()))
        stops = np.cumsum(self.a_sizes + self.b_sizes).tolist()
        return [b"".join(parts[start:stop])[:-1] for start, stop in zip([0, *stops], stops, strict=False)]


@lru_cache(1)
def id_texts(size: int) -> list[bytes]:
    return [b"%d%s" % (i, mark) for i in range(size) for mark in (b",", b"|", b",", b";")]


def alignments(batch: pa.RecordBatch, pair: TokenizerPair, tokens: int = 300_000) -> Iterator[tuple[slice, Alignment]]:
    """The rows of a batch of packed ids, about ``tokens`` at a time."""
    a_bytes, b_bytes = (np.array(list(map(len, t))) for t in (pair.a_bytes, pair.b_bytes))
    sizes = [np.diff(np.frombuffer(batch[c].buffers()[1], "<i4")[batch[c].offset:][:batch.num_rows + 1]) // 2 for c in ("a", "b")]
    part = np.cumsum(sizes[0]) // tokens
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows], strict=True):
        rows = slice(start, stop)
        a, b = (np.frombuffer(b"".join(batch[c][start:stop].to_pylist()), "<u2").astype(np.int64) for c in ("a", "b"))
        yield rows, Alignment(a, b, sizes[0][rows], sizes[1][rows], a_bytes, b_bytes)


def encode_both(docs: DataFrame, id_column: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """``row, id, a, b``: the ids that both tokenizers give each whole text, packed as unsigned 16-bit numbers.

    The table is written, and ``row`` numbers its rows. Strings of special tokens are ordinary
    text. Texts that are null, empty or changed by a tokenizer have no ids.
    """
    paths = tokenizer_file(A_MODEL, folder), tokenizer_file(B_MODEL, folder)

    @F.arrow_udf("struct<a: binary, b: binary>")
    def encoded(texts: pa.Array) -> pa.Array:
        packed = [[np.array(ids, "<u2").tobytes() for ids in both] for group in text_groups(texts, 500_000) for both in tokenizer_pair(*paths).encode(group)]
        return pa.StructArray.from_arrays([pa.array([x[k] for x in packed], pa.binary()) for k in (0, 1)], ["a", "b"])

    rows = docs.select(F.col(id_column).alias("id"), encoded(F.col(text)).alias("ids"))
    return stored(rows.select(F.monotonically_increasing_id().alias("row"), "id", "ids.a", "ids.b"), "two-token-ids")


def linked_pairs(tokens: DataFrame, folder: str | None = None) -> DataFrame:
    """``a, b, n, is_best``: how often tokens of A and B overlap in the corpus; the table is written.

    ``is_best`` marks the pairs with the highest count of their B id, ties included.
    """
    paths = tokenizer_file(A_MODEL, folder), tokenizer_file(B_MODEL, folder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*paths)
        alone, held, counts = np.zeros(len(pair.same), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for _, links in alignments(batch, pair):
                plain = links.one_to_one(pair.same)
                alone += np.bincount(links.a[links.i[plain]], minlength=len(alone))
                new, times = np.unique(links.a[links.i[~plain]] << 32 | links.b[links.j[~plain]], return_counts=True)
                held, at = np.unique(np.concatenate([held, new]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, times]), len(held)).astype(np.int64)
                if len(held) >= HELD_PAIRS:
                    yield pa.record_batch({"pair": held, "n": counts})
                    held, counts = held[:0], counts[:0]
        yield pa.record_batch({"pair": held, "n": counts})
        used = np.flatnonzero(alone)
        yield pa.record_batch({"pair": used << 32 | pair.same[used], "n": alone[used]})

    pairs = tokens.select("a", "b").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = stored(pairs.select(F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "n"), "token-pairs")
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))
    return stored(pairs.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("is_best")), "token-pairs")


def document_links(tokens: DataFrame, pairs: DataFrame, id_column: str = "doc_id", folder: str | None = None,
                   common_pairs: int = 500_000) -> DataFrame:
    """``id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` of every row of ``tokens``.

    ``n_best`` links are of a pair marked ``is_best``; ``count_sum`` adds the corpus-wide counts
    of all links. ``groups_sha256`` digests the groups, spelled as ``a1,a2|b1;a3|b2``; it is empty
    without tokens. The ``common_pairs`` commonest pairs go to every task. Links of rarer ones,
    none of which is a large share of the corpus, are joined with their counts.
    """
    paths = tokenizer_file(A_MODEL, folder), tokenizer_file(B_MODEL, folder)
    common = pairs.orderBy(F.desc("n"), "a", "b").limit(common_pairs).toArrow()
    keys = common["a"].to_numpy() << 32 | common["b"].to_numpy()
    order = np.argsort(keys)
    # The last entry stands for all other pairs.
    keys = np.append(keys[order], np.iinfo(np.int64).max)
    counts, best = np.append(common["n"].to_numpy()[order], 0), np.append(common["is_best"].to_numpy()[order], False)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*paths)
        for batch in batches:
            for rows, links in alignments(batch, pair):
                linked = links.a[links.i] << 32 | links.b[links.j]
                at = np.searchsorted(keys, linked)
                rare = np.flatnonzero(keys[at] != linked)
                at[rare] = len(keys) - 1
                stops = np.searchsorted(rare, np.append(0, links.ends))
                digests = [hashlib.sha256(g).hexdigest() if g else "" for g in links.spelled()]
                yield pa.record_batch({
                    "row": batch["row"][rows], "id": batch["id"][rows], "n_a": links.a_sizes.astype(np.int64), "n_b": links.b_sizes.astype(np.int64),
                    "n_groups": links.sums(links.closes), "n_links": links.sums(np.ones(len(linked))),
                    "n_best": links.sums(best[at]), "count_sum": links.sums(counts[at]),
                    "groups_sha256": digests, "rare": pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(linked[rare]))})

    kind = tokens.schema["id"].dataType.simpleString()
    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    found = stored(tokens.mapInArrow(describe, f"row long, id {kind}, {', '.join(f'{n} long' for n in numbers)}, groups_sha256 string, rare array<long>"),
                   "document-links")
    rare = found.select("row", F.explode("rare").alias("pair")).select("row", F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"))
    more = rare.join(pairs, ["a", "b"]).groupBy("row").agg(F.count_if("is_best").alias("_best"), F.sum("n").alias("_sum"))
    add = lambda name, other: (F.col(name) + F.coalesce(other, F.lit(0))).alias(name)
    return found.join(more, "row", "left").select(F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", add("n_best", "_best"),
                                                  add("count_sum", "_sum"), "groups_sha256")
