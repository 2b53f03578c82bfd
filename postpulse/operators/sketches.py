"""Approximate aggregates with bounded memory per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.25, 0.5, 0.75, 0.99)


def length_quantiles(events: DataFrame, key: str = "subreddit", quantiles: Sequence[float] = QUANTILES,
                     accuracy: int = 1000) -> DataFrame:
    """Per key: exact row count and approximate text-length quantiles.

    ``percentile_approx`` keeps a mergeable sketch per group whose rank error is about
    1/``accuracy`` of the group's rows, and always answers with an observed value.
    """
    rows = events.where(F.col("event_timestamp").isNotNull() & F.col("text_length").isNotNull())
    names = [f"p{round(q * 100)}" for q in quantiles]
    agg = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("text_length", list(quantiles), accuracy).alias("_q"))
    return agg.select(key, "n", *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(names)])


def distinct_per_window(events: DataFrame, log_registers: int = 12) -> DataFrame:
    """Per one-minute window: exact message count and estimated distinct non-NULL ids.

    The sketch of a quiet window holds just its ids' hashes; a busy one has
    2**``log_registers`` registers at most, for a standard error near 1.6 % at 12.  Ids are
    hashed first, because the sketch ignores empty strings.
    """
    hashed = F.when(F.col("id").isNotNull(), F.xxhash64("id"))
    rows = events.where(F.col("event_timestamp").isNotNull())
    return (rows.groupBy(F.window("event_timestamp", "1 minute").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(hashed, log_registers)).alias("distinct_ids")))


def fold_heavy_hitters(summary: DataFrame, batch_counts: DataFrame, key: str, k: int) -> DataFrame:
    """Fold exact per-batch counts into a Misra-Gries summary of at most ``k`` counters.

    Counters of the same key are added; then the (k+1)-th largest counter is taken off
    every counter and those left positive are kept.  Each estimate stays at most the
    true count and falls short of it by at most N/(k+1) over the whole stream.  The
    additions are a distributed aggregation and the cut is a top-k; only the single
    cut value comes back to the driver.
    """
    merged = (summary.select(key, "estimated_count").unionByName(batch_counts.select(key, "estimated_count"))
              .groupBy(key).agg(F.sum("estimated_count").alias("estimated_count")))
    top = merged.orderBy(F.col("estimated_count").desc()).limit(k + 1) \
        .agg(F.count(F.lit(1)).alias("n"), F.min("estimated_count").alias("least")).first()
    cut = top["least"] if top["n"] > k else 0
    return (merged.select(key, (F.col("estimated_count") - F.lit(cut)).alias("estimated_count"))
            .where(F.col("estimated_count") > 0))
