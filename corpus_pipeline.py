"""Cleaning a text corpus for training: each stage works on what the one before it kept.

``documents`` has doc_id, text, lang, source and n_chars. All stages but the last return
these columns; the last adds each text's tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm import decontaminate, line_dedup, pieces, simhash, toxicity
from pagepulse.llm.common import stored
from pagepulse.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose score reaches their language's threshold."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return toxicity.with_toxicity(docs, model).where("not is_toxic").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier line from the texts; every document stays."""
    return line_dedup.remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    found = simhash.near_duplicates(docs, width=3, radius=2)
    return docs.join(found.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    leaks = decontaminate.benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontaminate.remove_leaks(docs, leaks).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of every text, and whether decoding them gives the text again."""
    encoded = pieces.decode(pieces.encode(docs))
    return (encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
            .withColumn("round_trip", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing what each keeps before the next one starts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
