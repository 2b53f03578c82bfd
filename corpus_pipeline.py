"""Clean a document table for training, stage by stage, and tokenize what is left.

Each stage takes (spark, docs, tables_folder) and returns a DataFrame that is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import decontamination, line_dedup, simhash, toxicity
from postpulse.llm.bpe import Codec
from postpulse.llm.storage import discard, settled
from postpulse.sources.tables import read_table


SHORTEST_ITEM = 8  # words; shorter benchmark items are everyday phrases that many clean documents hold


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, tables, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), lexicon) < toxicity.THRESHOLD)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, each without the passages that an earlier one has."""
    return line_dedup.delete_repeated_passages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and all documents without id."""
    others = simhash.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item of ``SHORTEST_ITEM`` words or more, and all documents without id."""
    leaks = decontamination.benchmark_overlaps(docs, read_table(spark, tables, "benchmark"), min_words=SHORTEST_ITEM)
    return docs.join(leaks, "doc_id", "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """(doc_id, token_ids): each document's token ids, packed as little-endian 32-bit integers."""
    codec = Codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return codec.encode(docs.select("doc_id", "text")).select("doc_id", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of ``tables``; only the last stage's table is left in shared storage."""
    docs = read_table(spark, tables, "documents")
    finished = []
    for name, stage in STAGES:
        docs = settled(partial(stage, spark, docs, tables), name.replace(" ", "-"))
        discard(*finished)
        finished = [docs]
    return docs
