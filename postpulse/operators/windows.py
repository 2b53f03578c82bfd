"""Counts per tumbling event-time window and key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def window_counts(events: DataFrame, key: str = "subreddit", time: str = "event_timestamp",
                  duration: str = "1 minute", watermark: str | None = None) -> DataFrame:
    """``(window_start, window_end, key, event_count)`` for every non-empty window and key.

    Windows are epoch aligned and half open.  Rows without a time fall in no window.
    A NULL key is a group of its own.  ``watermark`` bounds the state of a streaming
    input and is a no-op on a batch one.  The count is partially aggregated before the
    shuffle, so a hot key sends one row per task and window.
    """
    rows = events.where(F.col(time).isNotNull())
    if watermark:
        rows = rows.withWatermark(time, watermark)
    counted = rows.groupBy(F.window(time, duration).alias("window"), F.col(key)).count()
    return counted.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col(key),
        F.col("count").alias("event_count"),
    )
