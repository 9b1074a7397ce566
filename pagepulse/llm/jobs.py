"""Jobs over a folder of stored corpus tables: each takes ``(spark, base)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.llm import (chat, decontaminate, line_dedup, neighbours, piece_counts, pieces, simhash, token_alignment, token_files,
                           toxicity, url_rules)
from pagepulse.llm.common import stored
from pagepulse.sources.tables import read_table

#: From this score on a document is reported as toxic, whatever its language.
TOXIC_FROM = 0.3

#: Hosts with the start of a path, and what becomes of their pages.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def held_out() -> Column:
    """The quarter of documents whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold an item of the benchmark, also with other numbers or names in it."""
    return decontaminate.benchmark_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash and the smallest document id among its near copies."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def piece_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    encoded = pieces.decode(pieces.encode(read_table(spark, base, "documents").select("doc_id", "text")))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def token_file_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write the corpus to token files and report each document's place and checksum from them."""
    folder = token_files.token_file_folder(spark)
    token_files.write_token_files(read_table(spark, base, "documents"), folder)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier line of the corpus."""
    return line_dedup.remove_repeated_lines(read_table(spark, base, "documents").select("doc_id", "text"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations as training examples, write them, and digest what is read back."""
    talks = chat.read_examples(stored(chat.reply_examples(conversations), "chat-examples"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = F.array_join("trained", "")
    return talks.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth."""
    return neighbours.nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)


def piece_count_table(spark: SparkSession, base: str) -> DataFrame:
    """How many unigram pieces every document takes."""
    return piece_counts.count_pieces(read_table(spark, base, "documents").select("doc_id", "text")).select("doc_id", "n_tokens")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document, by a classifier that learned from the labels not held out."""
    docs = read_table(spark, base, "documents")
    model = toxicity.fit(docs, read_table(spark, base, "labels"), ~held_out())
    return toxicity.with_toxicity(docs.select("doc_id", "text", "lang"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "is_toxic")


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page may be used, by the rules for its url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, base, "pages"), rules)


def token_links(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how usual these pairs are."""
    tokens = token_alignment.encode_both(read_table(spark, base, "documents"))
    return token_alignment.document_links(tokens, token_alignment.linked_pairs(tokens))
