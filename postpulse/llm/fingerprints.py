"""Bottom-k sketches of word shingles: small fingerprints that estimate how alike texts are.

A sketch keeps the ``k`` smallest distinct shingle hashes of a text, in order.  The sketch
of several parts is the k smallest hashes of their sketches, so parts can be sketched
apart and merged.  Two sketches estimate resemblance (shared part of all shingles),
containment (part of one text's shingles found in the other) and each text's number of
distinct shingles, with a standard error of about 1/sqrt(k).  Everything is a column
expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.words import let, run_hashes, words

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def sketch(text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The ``k`` smallest distinct shingle hashes of a text, ascending.

    A text shorter than one shingle is a single shingle; NULL, empty and wordless texts
    have an empty sketch.  Repeated shingles count once.
    """
    hashes = run_hashes(words(text), tuple(range(shingle_words)), shortest=1)
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_groups(sketches: DataFrame, key: str, column: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One merged sketch per key.

    Hashes are made distinct and ranked per key; only the k smallest of each task are
    shuffled, so a key holding most rows stays cheap.  Keys with only empty sketches are
    left out.
    """
    hashes = sketches.select(key, F.explode(column).alias("hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(key).orderBy("hash"))
    return (hashes.withColumn("rank", rank).where(F.col("rank") <= k)
            .groupBy(key).agg(F.sort_array(F.collect_list("hash")).alias(column)))


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of distinct shingles that both texts have; 1 for two empty sketches."""
    both = lambda union: F.size(F.array_intersect(F.array_intersect(union, a), b)) / F.size(union)
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(let(merged(a, b, k), both))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    part = (F.get(a, F.lit(k - 1)).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / part)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if it has none."""
    shared = lambda r: r / (1 + r) * (distinct_shingles(a, k) + distinct_shingles(b, k))
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), let(resemblance(a, b, k), shared) / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A sketch as lower-case hexadecimal digits, sixteen per hash."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")
