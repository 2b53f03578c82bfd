"""The per-minute summary table and its micro-batch update log.

A key is ``(window_start, subreddit)`` with NULL equal to NULL.  Every join on it uses
null-safe equality, which Spark still plans as a hash or sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.times import MINUTE_US, micros, utc_date
from postpulse.schema import SUMMARY_COLUMNS


def _same_key(left: DataFrame, right: DataFrame) -> Column:
    return ((left["window_start"] == right["window_start"])
            & left["subreddit"].eqNullSafe(right["subreddit"]))


def resolve_updates(updates: DataFrame) -> DataFrame:
    """The newest emitted total of every key: its row with the largest ``batch_id``.

    Returns the summary columns plus ``last_batch_id``.  Replayed batches repeat
    identical rows, so a tie on ``batch_id`` is harmless; a newer smaller count wins.
    Each value is taken with its own ``max_by`` so the aggregation buffers stay fixed
    width and Spark can hash-aggregate instead of sorting.
    """
    return (updates.groupBy("window_start", "subreddit")
            .agg(F.max_by("window_end", "batch_id").alias("window_end"),
                 F.max_by("event_count", "batch_id").alias("event_count"),
                 F.max("batch_id").alias("last_batch_id"))
            .select("window_start", "window_end", "subreddit", "event_count", "last_batch_id"))


def merge_summary(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply an update log to a summary table: replace, never add.

    ``stored`` may carry ``last_batch_id`` (written by an earlier merge); a stored key
    whose batch is as new as the update's keeps its rows, which makes a replayed or
    repeated merge a no-op.  Every other updated key leaves exactly one row, the
    newest update, whatever rows it held before (NULL pile-ups included); keys without
    updates keep all their rows.  Returns the summary columns plus ``last_batch_id``.
    """
    if "last_batch_id" not in stored.columns:
        stored = stored.withColumn("last_batch_id", F.lit(None).cast("long"))
    stored = stored.select(*SUMMARY_COLUMNS, "last_batch_id")
    resolved = resolve_updates(updates).alias("u")
    applied = stored.where(F.col("last_batch_id").isNotNull()).alias("s")
    fresh = resolved.join(
        applied,
        _same_key(resolved, applied) & (applied["last_batch_id"] >= resolved["last_batch_id"]),
        "left_anti",
    ).select(*SUMMARY_COLUMNS, "last_batch_id")
    kept = stored.join(fresh, _same_key(stored, fresh), "left_anti")
    return kept.unionByName(fresh)


def compact_summary(summary: DataFrame) -> DataFrame:
    """One row per key: the largest count among its rows, window_end = start + 1 minute.

    A ``last_batch_id`` column, if there is one, keeps the newest batch of the key.
    """
    merged = [F.max("last_batch_id").alias("last_batch_id")] if "last_batch_id" in summary.columns else []
    return (summary.groupBy("window_start", "subreddit")
            .agg(F.max("event_count").alias("event_count"), *merged)
            .select("window_start",
                    F.timestamp_micros(micros(F.col("window_start")) + F.lit(MINUTE_US)).alias("window_end"),
                    "subreddit", "event_count", *(["last_batch_id"] if merged else [])))


def busiest_windows(summary: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows with the largest counts; ties by window start, then name, NULL last."""
    return (summary.orderBy(F.col("event_count").desc(), F.col("window_start").asc(),
                            F.col("subreddit").asc_nulls_last())
            .limit(n).select(*SUMMARY_COLUMNS))


def peak_minutes(summary: DataFrame) -> DataFrame:
    """Per named community: busiest minute (earliest on a tie), its count, rows and total.

    First the earliest window per community and count, then per community the entry
    with the largest count; both steps hash-aggregate on fixed-width values.
    """
    per_count = (summary.where(F.col("subreddit").isNotNull()).groupBy("subreddit", "event_count")
                 .agg(F.min("window_start").alias("_first"), F.count(F.lit(1)).alias("_rows")))
    return (per_count.groupBy("subreddit")
            .agg(F.max_by("_first", "event_count").alias("peak_window_start"),
                 F.max("event_count").alias("peak_count"),
                 F.sum("_rows").alias("windows"),
                 F.sum(F.col("event_count") * F.col("_rows")).alias("total_count")))


def daily_totals(summary: DataFrame) -> DataFrame:
    """Per UTC day and community: summed counts (pile-ups included) and distinct windows."""
    per_window = (summary.groupBy(utc_date(F.col("window_start")).alias("day"), "subreddit", "window_start")
                  .agg(F.sum("event_count").alias("total_count")))
    return per_window.groupBy("day", "subreddit").agg(
        F.sum("total_count").alias("total_count"), F.count(F.lit(1)).alias("windows"))


def count_regressions(updates: DataFrame) -> DataFrame:
    """Keys whose running total went down from one batch to a later one.

    Replayed copies are folded first, leaving one row per key and batch; a row drops
    when its count is below the largest count of an earlier batch of the key.
    """
    per_batch = (updates.groupBy("window_start", "subreddit", "batch_id")
                 .agg(F.max("event_count").alias("event_count")))
    earlier = (Window.partitionBy("window_start", "subreddit").orderBy("batch_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    marked = per_batch.withColumn("_before", F.max("event_count").over(earlier))
    dropped = F.when(F.col("event_count") < F.col("_before"), F.col("batch_id"))
    return (marked.groupBy("window_start", "subreddit")
            .agg(F.max("event_count").alias("max_count"),
                 F.max_by("event_count", "batch_id").alias("last_count"),
                 F.min(dropped).alias("first_drop_batch"))
            .where(F.col("first_drop_batch").isNotNull()))


def replayed_batches(updates: DataFrame) -> DataFrame:
    """Batches in which some key occurs more than once, with their row and copy counts."""
    distinct_rows = updates.groupBy(*updates.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = (distinct_rows.groupBy("batch_id", "window_start", "subreddit")
               .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")))
    return (per_key.groupBy("batch_id")
            .agg(F.sum("_rows").alias("total_rows"), F.sum("_distinct").alias("distinct_rows"),
                 F.max("_rows").alias("_most"))
            .where(F.col("_most") > 1)
            .select("batch_id", "total_rows", "distinct_rows",
                    F.floor(F.col("total_rows") / F.col("distinct_rows")).cast("long").alias("copies")))


def reconcile(summary: DataFrame, counted: DataFrame) -> DataFrame:
    """Keys whose stored count (largest among its rows) differs from a recount.

    ``counted`` holds one row per key with ``event_count``; a side without the key
    counts as 0 and shows NULL.
    """
    stored = (summary.groupBy("window_start", "subreddit")
              .agg(F.max("event_count").alias("summary_count"))).alias("s")
    fresh = counted.select("window_start", "subreddit", "event_count").alias("e")
    joined = stored.join(fresh, _same_key(stored, fresh), "full_outer")
    difference = F.coalesce(F.col("s.summary_count"), F.lit(0)) - F.coalesce(F.col("e.event_count"), F.lit(0))
    return (joined.select(
        F.coalesce(F.col("s.window_start"), F.col("e.window_start")).alias("window_start"),
        F.when(F.col("s.window_start").isNotNull(), F.col("s.subreddit"))
         .otherwise(F.col("e.subreddit")).alias("subreddit"),
        F.col("s.summary_count"), F.col("e.event_count"), difference.alias("difference"))
        .where(F.col("difference") != 0))


def freshness(summary: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per community: newest summary window, newest broker time on the topic, and the lag.

    ``arrivals`` holds ``subreddit`` and broker ``timestamp`` per message.  A side
    without the community shows NULL; ``lag_seconds`` is NULL unless both are known.
    """
    stored = summary.groupBy("subreddit").agg(F.max("window_end").alias("last_window_end")).alias("s")
    seen = arrivals.groupBy("subreddit").agg(F.max("timestamp").alias("last_message_time")).alias("m")
    joined = stored.join(seen, F.col("s.subreddit").eqNullSafe(F.col("m.subreddit")), "full_outer")
    lag = (micros(F.col("m.last_message_time")) - micros(F.col("s.last_window_end"))) / F.lit(1_000_000)
    return joined.select(
        F.when(F.col("s.last_window_end").isNotNull(), F.col("s.subreddit")).otherwise(F.col("m.subreddit"))
         .alias("subreddit"),
        "last_window_end", "last_message_time", lag.alias("lag_seconds"))


def gaps(summary: DataFrame, counted: DataFrame) -> DataFrame:
    """Runs of consecutive minutes in which a community has posts but no summary row.

    ``counted`` holds one row per minute window and community with ``event_count``.
    The minutes missing from ``summary`` are numbered per community in time order;
    consecutive minutes share the same minute-minus-rank, which makes one run.  Each
    window partition holds one community's missing minutes, so it is bounded by the
    minutes of the time span however many posts they had.  Returns ``subreddit``,
    ``gap_start``, ``gap_end`` (end of the last missing minute), ``missing_minutes``
    and ``posts``.
    """
    missing = (counted.join(summary, _same_key(counted, summary), "left_anti")
               .select("subreddit", F.floor(micros(F.col("window_start")) / F.lit(MINUTE_US)).alias("_minute"),
                       "event_count"))
    in_time = Window.partitionBy("subreddit").orderBy("_minute")
    runs = missing.withColumn("_run", F.col("_minute") - F.row_number().over(in_time))
    return (runs.groupBy("subreddit", "_run")
            .agg(F.min("_minute").alias("_first"), F.max("_minute").alias("_last"),
                 F.count(F.lit(1)).alias("missing_minutes"), F.sum("event_count").alias("posts"))
            .select("subreddit",
                    F.timestamp_micros(F.col("_first") * F.lit(MINUTE_US)).alias("gap_start"),
                    F.timestamp_micros((F.col("_last") + 1) * F.lit(MINUTE_US)).alias("gap_end"),
                    "missing_minutes", F.col("posts").cast("long").alias("posts")))
