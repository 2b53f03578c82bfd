"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has one bit per majority vote over the hashes of a text's word shingles,
so similar texts differ in few bits.  To find all pairs within a bit distance without
comparing all pairs, a fingerprint is cut into segments.  Two fingerprints within
``max_distance`` bits agree, in at least one segment, up to ``max_distance // segments``
bits.  Each fingerprint therefore looks up, per segment, the few keys of that small
Hamming ball in a table of all segments, and matches are kept if the complete distance
holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.components import connected_components
from postpulse.llm.storage import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENTS = 2
HASH_SEED = 42
BLOCK = 1 << 16


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text; zero when it has no word.

    Words are runs without ASCII white space, A-Z lower-cased.  A text shorter than one
    shingle counts as a single shingle.  Repeated shingles vote once each time.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, count, BLOCK):
        part = words[start:start + BLOCK + size - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(size))))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a string column as a long."""

    @F.pandas_udf("long")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of_batches(text.cast("binary"))


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (high, low) of distinct fingerprints at most ``max_distance`` bits apart.

    Spark's size estimate leaves out that every fingerprint looks up dozens of keys, so
    the join is told to merge; otherwise all lookups may be broadcast through the driver.
    """
    width = 64 // SEGMENTS
    ball = [sum(1 << b for b in bits) for r in range(max_distance // SEGMENTS + 1)
            for bits in combinations(range(width), r)]
    keys = [F.struct(F.lit(s).alias("segment"),
                     F.shiftrightunsigned("fingerprint", s * width).bitwiseAND((1 << width) - 1).alias("key"))
            for s in range(SEGMENTS)]
    table = prints.select("fingerprint", F.inline(F.array(*keys)))
    flips = F.array(*[F.lit(mask).cast("long") for mask in ball])
    probes = (table.select(F.col("fingerprint").alias("high"), "segment", "key", F.explode(flips).alias("flip"))
              .select("high", "segment", F.col("key").bitwiseXOR(F.col("flip")).alias("key")))
    table = table.withColumnRenamed("fingerprint", "low")
    near = F.bit_count(F.col("high").bitwiseXOR(F.col("low"))) <= max_distance
    found = probes.join(table.hint("merge"), (probes.segment == table.segment) & (probes.key == table.key)
                        & (F.col("high") > F.col("low")) & near)
    return found.select("high", "low").distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(id, fingerprint, component_id) for every document.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id reachable over links, the document's own
    included.  Copies share a fingerprint, so a group of any size is one row in the
    search.  NULL, empty and blank texts have fingerprint zero and are linked like any
    other.  Other columns of ``docs`` are ignored.
    """
    prints = stored(docs.select(F.col(id_column).alias("id"),
                                fingerprint(F.col(text_column), shingle_words).alias("fingerprint")), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(near_links(firsts, max_distance))
    linked = firsts.join(roots.hint("merge"), firsts.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = linked.join(smallest.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(classes.hint("merge"), "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
