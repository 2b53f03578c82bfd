"""Deal documents to shards of nearly equal size, keeping equal texts together.

Longest-processing-time scheduling: groups are taken from large to small, and each goes
to the shard that holds least, found at the top of a heap.  A corpus has far too many
groups for one heap, so only the groups that matter for the balance enter it alone: those
larger than a fixed part of a shard, of which there can be only so many.  The rest are
first combined, by a hash of the text, into a fixed number of bins, which enter the heap
as if they were groups.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.storage import stored

BINS_PER_SHARD = 256
ROWS_PER_CHUNK = 50_000


def least_loaded(sizes: dict, shards: int) -> dict:
    """Each key's shard: the largest first, always to the least loaded, ties to the lowest."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for key in sorted(sizes, key=lambda k: (-sizes[k], k)):
        load, placed[key] = heap[0]
        heapq.heapreplace(heap, (load + sizes[key], placed[key]))
    return placed


def shard_documents(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text",
                    overhead: int = 8) -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every document.

    ``size`` is the text's UTF-8 length plus ``overhead``; NULL texts count as empty and
    stay with the empty ones.  ``slot`` numbers a shard's documents from 0 without gaps.
    The driver sees only groups larger than 1/``BINS_PER_SHARD`` of a shard, at most
    ``shards * BINS_PER_SHARD`` of them, and as many bins.  A group larger than a shard's
    fair part makes that shard larger, as it must stay whole.
    """
    spark, bins = docs.sparkSession, shards * BINS_PER_SHARD
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = stored(docs.select(F.col(id_column).alias("id"), (F.octet_length(text) + F.lit(overhead).cast("long")).alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("key")), "sizes")
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("size")), "groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    own_bin = F.pmod(F.xxhash64("key"), F.lit(bins)).cast("int")
    large = groups.where(F.col("size") > total / bins)
    small = groups.where(F.col("size") <= total / bins).groupBy(own_bin.alias("bin")).agg(F.sum("size").alias("size"))
    sizes = {(1, bytes(r.key)): r.size_ for r in large.withColumnRenamed("size", "size_").collect()}
    sizes |= {(0, r.bin): r.size_ for r in small.withColumnRenamed("size", "size_").collect()}
    placed = least_loaded(sizes, shards)
    alone = spark.createDataFrame([(bytearray(k), s) for (kind, k), s in placed.items() if kind], "key binary, alone int")
    binned = spark.createDataFrame([(k, s) for (kind, k), s in placed.items() if not kind], "bin int, binned int")
    dealt = (rows.join(F.broadcast(alone), "key", "left").withColumn("bin", own_bin)
             .join(F.broadcast(binned), "bin", "left").withColumn("shard", F.coalesce("alone", "binned")))
    return _numbered(dealt.select("id", "size", "text_crc32", "shard"), shards).withColumnRenamed("id", id_column)


def _numbered(dealt: DataFrame, shards: int) -> DataFrame:
    """``slot`` numbers each shard's rows; shards are numbered in chunks, so none needs one task."""
    chunks = max(1, dealt.count() // (shards * ROWS_PER_CHUNK) * 2)
    dealt = dealt.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int"))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "chunk").count().select(
        "shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("id")) - 1
    return (dealt.withColumn("place", place).join(starts, ["shard", "chunk"])
            .select("id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).cast("long").alias("slot")))
