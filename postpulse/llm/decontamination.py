"""Find benchmark passages inside training documents, allowing for replaced words.

Spaced seeds are fixed masks over a few neighbouring words.  A mask hashes only the words
it marks and skips the others, so a replaced word at a skipped place does not hide a
match.  Hashes of all benchmark items are joined with those of all documents.  Every hit
says where an item would have to start in a document; there the two are compared word
by word.  All steps are DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.storage import stored
from postpulse.llm.words import run_hashes, words

# Each mask's marked places, and the shortest and longest items it is used for.  However the
# replaced words lie, up to a fifth of an item's words, one of its masks fits between them.  From
# 11 words on, the one spaced mask is enough.
MASKS = (((0,), 1, 1), ((0, 1), 2, 2), ((0, 1, 2), 3, 3), ((0, 1, 2, 3), 4, 10), ((0, 1, 2, 4), 5, 1 << 30),
         ((0, 1, 3, 4), 5, 6), ((0, 2, 3, 4), 5, 6))
ONE_MASK_FROM = 11
MIN_OVERLAP = 0.8
BROADCAST_SEEDS = 2_000_000


def _seeds(rows: DataFrame, mask: int, keep: str) -> DataFrame:
    """One row per start of a mask: ``keep``, the start and the seed hash."""
    return (rows.select(keep, F.posexplode(run_hashes(F.col("tokens"), MASKS[mask][0])).alias("start", "hash"))
            .withColumn("hash", F.col("hash").bitwiseXOR(F.lit(mask))))


def _fewest_hits(size: Column, min_overlap: float) -> Column:
    """Seeds that an item of ``size`` words keeps at least when as many words are replaced as ``min_overlap`` allows.

    Each replaced word spoils as many of its seeds as the mask has marked places.
    """
    marked, span = len(MASKS[4][0]), max(MASKS[4][0])
    replaced = F.floor(size * (1 - min_overlap) + 1e-9)
    return F.when(size >= ONE_MASK_FROM, F.greatest(size - span - marked * replaced, F.lit(1))).otherwise(1)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_overlap: float = MIN_OVERLAP, min_words: int = 1) -> DataFrame:
    """(doc_id, item_id, start_word, matched_words, overlap) of each item found in a document.

    ``overlap`` is the share of the item's words that stand in the document at the same
    distance from its start; only pairs with ``min_overlap`` or more are returned, each
    with its best place.  With a ``min_overlap`` of ``MIN_OVERLAP`` or more no such pair is
    missed.  Items of up to four words are found as exact copies; leave out those that
    are everyday phrases, for example by ``min_words``, the fewest words of an item that is
    searched for.  NULL and empty texts are never found.  Repeated items each
    count.  Extra columns are ignored.

    Benchmarks are small next to a corpus.  Their seeds are broadcast when counted to be
    at most ``BROADCAST_SEEDS`` (some 50 MB); larger ones are joined by a shuffle.
    """
    items = stored(benchmark.select("item_id", words(F.col("text")).alias("tokens")).where(F.size("tokens") >= min_words), "benchmark-words")
    sizes = [r[0] for r in items.select(F.size("tokens")).distinct().collect()]
    masks = [k for k, (_, least, most) in enumerate(MASKS) if any(least <= n <= most for n in sizes)] or [0]
    fitting = [items.where(F.size("tokens").between(MASKS[k][1], MASKS[k][2])) for k in masks]
    seeds = reduce(DataFrame.unionByName, [_seeds(rows, k, "item_id") for k, rows in zip(masks, fitting)])
    seeds = stored(seeds.withColumnRenamed("start", "item_start").distinct(), "benchmark-seeds")
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    tokens = docs.select("doc_id", words(F.col("text")).alias("tokens"))
    hits = (reduce(DataFrame.unionByName, [_seeds(tokens, k, "doc_id") for k in masks]).join(seeds, "hash")
            .groupBy("doc_id", "item_id", (F.col("start") - F.col("item_start")).alias("start_word")).count())
    places = stored(hits.join(items.withColumnRenamed("tokens", "item"), "item_id")
                    .where(F.col("count") >= _fewest_hits(F.size("item"), min_overlap)).drop("count"), "seed-hits")
    # Texts are shuffled as they are, at any number of hits, and cut into words only where an item may stand.
    hit = places.select("doc_id").distinct().hint("merge")
    tokens = docs.select("doc_id", "text").join(hit, "doc_id").select("doc_id", words(F.col("text")).alias("tokens"))
    here = F.slice("tokens", F.greatest("start_word", F.lit(0)) + 1, F.size("item") + F.least("start_word", F.lit(0)))
    there = F.slice("item", 1 - F.least("start_word", F.lit(0)), F.size("item"))
    same = F.size(F.filter(F.zip_with(here, there, lambda a, b: a == b), lambda equal: equal))
    return (tokens.join(places.hint("merge"), "doc_id").withColumn("matched_words", same)
            .withColumn("overlap", F.col("matched_words") / F.size("item")).where(F.col("overlap") >= min_overlap)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("overlap", "matched_words", (-F.col("start_word")).alias("before"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.before")).alias("start_word"), "best.matched_words", "best.overlap"))
