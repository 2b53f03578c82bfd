"""Corpus jobs over stored tables, each taking ``(spark, tables_folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import (
    decontamination, fill_middle, html_text, line_dedup, sharding, simhash, substring_dedup, toxicity, warc, whitening,
)
from postpulse.llm.bpe import Codec
from postpulse.sources.tables import read_table

SHARDS = 24


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write every page to web archives, read them back and report each page's payload."""
    return warc.archive_round_trip(read_table(spark, tables, "pages"))


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_main_text(read_table(spark, tables, "pages"))


def deduplicate_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    return line_dedup.deduplicate_lines(read_table(spark, tables, "documents")).select(
        "doc_id", "text", "removed_lines", "earlier_ids")


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score per document, from labels of the documents that are not held out."""
    docs = read_table(spark, tables, "documents")
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, tables, "labels"))
    return toxicity.score_documents(docs.select("doc_id", "text"), lexicon).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, tables, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard among 24 of nearly equal bytes, equal texts together."""
    return sharding.shard_documents(read_table(spark, tables, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the words they share."""
    return decontamination.benchmark_overlaps(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def tokenize_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens and the text they decode to, as counts and digests."""
    codec = Codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = codec.round_trip(read_table(spark, tables, "documents").select("doc_id", "text"))
    return tokens.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("token_ids", 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def remove_repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that stand anywhere else too."""
    kept = substring_dedup.remove_repeats(read_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable embedding projected on the 32 strongest components, with unit variance."""
    return whitening.whiten_embeddings(read_table(spark, tables, "embeddings"))


def fill_in_middle_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document in its fill-in-the-middle form, as digests of the output and of the text restored from it."""
    return fill_middle.fill_in_middle(read_table(spark, tables, "documents"))
