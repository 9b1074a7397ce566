"""Token ids of a corpus in compact binary files that numpy reads.

A file holds whole documents in ascending order of their id:

    4 bytes  "TIDF"
    8 bytes  number of documents, number of tokens (unsigned 32-bit)
    documents x 8 bytes  document ids (signed 64-bit)
    documents x 4 bytes  tokens of each document (unsigned 32-bit)
    tokens / 4 bytes, rounded up  control bytes: 2 bits a token, its length in bytes less 1
    the rest  the tokens' frequency ranks, 1 to 4 bytes each

All numbers are little-endian. The commonest token has rank 0, so most tokens take one byte.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagepulse.llm.common import encoded_words, ended_words, packed_ids, stored, text_groups, tokenizer_file
from pagepulse.llm.token_alignment import byte_letters
from pagepulse.session import work_dir

MODEL = "word_bpe_49k.json"
MAGIC = b"TIDF"
# Words of letters that normalizing only turns to lower case, with one mark at most behind them.
PLAIN = "^[A-Za-zÀ-ÖØ-öø-ÿα-ωА-яぁ-ゖァ-ヺ一-龥가-힣]+[,.]?$"
# Byte lengths of the four tokens that each control byte describes.
LENGTHS = np.array([[(c >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for c in range(256)], np.uint8)

# Ranks that are packed at a time, a multiple of four; their byte masks take several times their size.
PART = 1 << 20


class WordEncoder:
    """Ids of whole texts, encoding each different word of them once.

    This tokenizer never joins characters over white space, and it splits a letter from the
    punctuation after it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        pieces = {piece: i for piece, i in self.tokenizer.get_vocab().items() if piece not in special}
        letters = byte_letters()
        # A null character stands for the end of a word. Pieces merge in the order of their ids.
        ids = {bytes(map(letters.__getitem__, p.removesuffix("</w>"))) + b"\0" * p.endswith("</w>"): i for p, i in pieces.items()}
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ids, special_tokens={})
        self.ends_word = np.zeros(max(pieces.values()) + 1, bool)
        self.ends_word[[i for piece, i in pieces.items() if piece.endswith("</w>")]] = True
        #: Until they are written to files, ids take two bytes if all of the vocabulary fit, else four.
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 0x10000 else "<u4")

    def encode(self, words: pa.Array) -> pa.Array:
        """The packed ids of each word. Plain words are merged together in one call.

        Such a word has one token that ends a word, and its mark another, which tells where its ids stop.
        """
        plain = pc.match_substring_regex(words, PLAIN)
        lower = pc.utf8_lower(pc.if_else(plain, words, "a"))
        marked = pc.match_substring_regex(lower, "[,.]$").to_numpy(zero_copy_only=False)
        apart = pc.replace_substring_regex(lower, "([,.])$", "\0\\1")
        ids = self.merges.encode_to_numpy(ended_words(apart), disallowed_special=())
        stops = np.flatnonzero(self.ends_word[ids])[np.cumsum(1 + marked) - 1] + 1
        others = np.flatnonzero(~plain.to_numpy(zero_copy_only=False))
        found = self.tokenizer.encode_batch_fast(words.take(pa.array(others)).to_pylist(), add_special_tokens=False)
        return packed_ids(ids.astype(self.kind), stops, others, [np.array(f.ids, self.kind).tobytes() for f in found])

    def texts(self, texts: list[str]) -> list[bytes]:
        return encoded_words([t.replace("\n", " ").replace("\t", " ") for t in texts], self.encode)


@lru_cache(2)
def encoder(path: str) -> WordEncoder:
    """One for each worker process, as loading a vocabulary takes a while."""
    return WordEncoder(path)


def pack(ranks: np.ndarray) -> bytes:
    """Control bytes, then the ranks with their leading zero bytes left out."""
    control, kept = [], []
    for at in range(0, len(ranks), PART):
        part = ranks[at:at + PART].astype("<u4")
        lengths = 1 + (part > 0xFF).astype(np.uint8) + (part > 0xFFFF) + (part > 0xFFFFFF)
        codes = np.zeros(-(-len(part) // 4) * 4, np.uint8)
        codes[:len(part)] = lengths - 1
        control.append((codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes())
        kept.append(part.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]].tobytes())
    return b"".join(control + kept)


def unpack(data: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ranks that ``pack`` wrote, found by looking up the control bytes."""
    ranks, control = np.zeros((count, 4), np.uint8), -(-count // 4)
    start = control
    for at in range(0, count, PART):
        lengths = LENGTHS[data[at // 4:min(control, (at + PART) // 4)]].reshape(-1)[:count - at]
        stop = start + int(lengths.sum())
        ranks[at:at + PART][np.arange(4) < lengths[:, None]] = data[start:stop]
        start = stop
    return ranks.view("<u4").reshape(-1)


def write_token_files(docs: DataFrame, output: str, id_column: str = "doc_id", text: str = "text", end_id: int = 1,
                      tokens_per_file: int = 8_000_000, folder: str | None = None, model: str = MODEL) -> DataFrame:
    """Encode every whole text and write the ids below ``output``; returns the list of files.

    ``file, place, documents, tokens`` has a row for each file; ``place`` orders them, and
    ``output/files`` and ``output/ranks`` keep the list and the token ids by rank for
    readers. Each document ends with ``end_id``, so an empty or null text has one token.
    Documents with equal ids follow each other; rows without an id are left out. Other
    columns are not read. Files that a lost task left behind are not in the list.
    """
    path = tokenizer_file(model, folder)
    kind = encoder(path).kind

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        end = np.array([end_id], kind).tobytes()
        return pa.array([x + end for group in text_groups(texts, 2_000_000) for x in encoder(path).texts(group)], pa.binary())

    encoded = stored(docs.select(F.col(id_column).cast("long").alias("id"), packed(F.col(text)).alias("ids")).where("id is not null"), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for value in batch["ids"]:
                found = np.bincount(np.frombuffer(value.as_buffer(), kind), minlength=len(total))
                found[:len(total)] += total
                total = found
        ids = np.flatnonzero(total)
        yield pa.record_batch({"token": ids, "n": total[ids]})

    ranks = (encoded.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")))
    # One row for each entry of the vocabulary that occurs.
    by_rank = np.array([r.token for r in ranks.orderBy(F.desc("n"), "token").collect()], "<u4")
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        store, base = fs.FileSystem.from_uri(f"{output}/data")
        store.create_dir(base)
        ids: list[int] = []
        texts: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            nonlocal number
            sizes = np.array([len(t) for t in texts], "<u4")
            name = f"{part:06d}-{number:06d}-{uuid.uuid4().hex}.ids"
            with store.open_output_stream(f"{base}/{name}") as file:
                file.write(MAGIC + np.array([len(ids), sizes.sum()], "<u4").tobytes() + np.array(ids, "<i8").tobytes() + sizes.tobytes())
                file.write(pack(rank_of[np.concatenate(texts)]))
            row = pa.record_batch({"file": [name], "place": [part << 32 | number], "documents": [len(ids)], "tokens": [int(sizes.sum())]})
            number += 1
            ids.clear()
            texts.clear()
            return row

        held = 0
        for batch in batches:
            for key, value in zip(batch["id"].to_pylist(), batch["ids"], strict=True):
                ids.append(key)
                texts.append(np.frombuffer(value.as_buffer(), kind))
                held += len(texts[-1])
                if held >= tokens_per_file:
                    yield close()
                    held = 0
        if ids:
            yield close()

    spark = docs.sparkSession
    files = (encoded.repartitionByRange("id").sortWithinPartitions("id")
             .mapInArrow(write, "file string, place long, documents long, tokens long"))
    files.write.parquet(f"{output}/files")
    spark.createDataFrame(pa.table({"rank": np.arange(len(by_rank)), "token": by_rank.astype(np.int64)})).write.parquet(f"{output}/ranks")
    return spark.read.parquet(f"{output}/files")


def read_token_files(spark: SparkSession, output: str, id_column: str = "doc_id") -> DataFrame:
    """``id, start, ids`` of every document in the files that ``write_token_files`` wrote, no rows if it wrote none.

    ``start`` counts the tokens of all documents before it; ``ids`` is packed as little-endian
    32-bit numbers.
    """
    # One row for each entry of the vocabulary that occurs.
    by_rank = np.array([r.token for r in spark.read.parquet(f"{output}/ranks").orderBy("rank").collect()], "<u4")
    listed = spark.read.parquet(f"{output}/files")
    # The list has one short row for each file of millions of tokens.
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    listed = listed.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, content in zip(batch["first"].to_pylist(), batch["content"], strict=True):
                data = np.frombuffer(content.as_buffer(), np.uint8)
                if data[:4].tobytes() != MAGIC:
                    raise ValueError("not a token file")
                documents, tokens = map(int, data[4:12].view("<u4"))
                ids = data[12:12 + 8 * documents].view("<i8")
                sizes = data[12 + 8 * documents:12 + 12 * documents].view("<u4").astype(np.int64)
                found = by_rank[unpack(data[12 + 12 * documents:], tokens)]
                ends = np.cumsum(sizes)
                for at in range(0, documents, 2000):
                    part = slice(at, at + 2000)
                    texts = [found[e - n:e].tobytes() for e, n in zip(ends[part], sizes[part], strict=True)]
                    yield pa.record_batch({id_column: ids[part], "start": first + ends[part] - sizes[part], "ids": pa.array(texts, pa.binary())})

    kind = f"`{id_column}` long, start long, ids binary"
    if listed.isEmpty():
        return spark.createDataFrame([], kind)
    content = (spark.read.format("binaryFile").load(f"{output}/data")
               .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content"))
    return content.join(listed, "file").select("first", "content").mapInArrow(read, kind)


def token_file_folder(spark: SparkSession) -> str:
    """A new folder for token files in the shared work folder."""
    return work_dir(spark, "token-files")
