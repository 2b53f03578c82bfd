"""Streaming queries: event ingest, windowed summary, live activity, heavy hitters."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from postpulse.operators.enrich import enrich, with_event_time
from postpulse.operators.parse import parse_posts
from postpulse.operators.sketches import fold_heavy_hitters
from postpulse.operators.windows import window_counts
from postpulse.sources.jdbc import JdbcTarget
from postpulse.sources.ownership import claim
from postpulse.sources.stores import BatchLog, EventTable, LatestByKey, LatestState, SummaryTable


def timed_posts(messages: DataFrame) -> DataFrame:
    """Community and event time of every message; the only fields the counts need."""
    return with_event_time(parse_posts(messages, fields=("subreddit", "created_at")))


def summary_counts(messages: DataFrame, watermark: str = "2 minutes") -> DataFrame:
    """Posts per one-minute window and community under an event-time watermark."""
    return window_counts(timed_posts(messages), watermark=watermark)


def counted(write: Callable[[DataFrame, int], None], name: str,
             log: BatchLog | None) -> Callable[[DataFrame, int], None]:
    """Wrap a batch writer so the batch's row count is observed during the write and logged."""
    def run(batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation(f"{name}_rows")
        write(batch_df.observe(observation, F.count(F.lit(1)).alias("rows")), batch_id)
        if log is not None:
            log.record(batch_df.sparkSession, name, batch_id, observation.get["rows"])
    return run


POLL_SECONDS = 0.1
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_state_partitions: int | None = None


def set_state_partitions(partitions: int | None) -> None:
    """Partitions of the state of queries started from now on with a new checkpoint.

    A stateful query keeps the shuffle partition count of its first run in its
    checkpoint.  ``None`` uses the session's ``spark.sql.shuffle.partitions``.
    """
    global _state_partitions
    _state_partitions = partitions


def start_stream(frame: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                 trigger: dict | None, output_mode: str, name: str | None, *stores: str | JdbcTarget | None) -> StreamingQuery:
    """Start ``frame`` into ``sink``, which fills ``stores``."""
    for store in filter(None, stores):
        if isinstance(store, JdbcTarget):
            store.claim(frame.sparkSession, checkpoint)
        else:
            claim(frame.sparkSession, store, checkpoint)
    writer = (frame.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    own = {} if _state_partitions is None else {SHUFFLE_PARTITIONS: str(_state_partitions)}
    # A started query runs on a copy of the session's settings taken at start.
    spark = frame.sparkSession
    kept = {key: spark.conf.get(key) for key in own}
    for key, value in own.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)


def start_events(messages: DataFrame, table: EventTable, checkpoint: str, trigger: dict | None = None,
                 log: BatchLog | None = None, name: str = "events") -> StreamingQuery:
    """Parse, enrich and append every message to the event table.

    No watermark and no deduplication: repeated, late, malformed and time-less
    messages are all stored.  Offsets are committed to ``checkpoint`` after each
    batch, so a restart resumes where the last run stopped.
    """
    enriched = enrich(parse_posts(messages))
    return start_stream(enriched, counted(table.append, name, log), checkpoint, trigger, "append", name,
                  getattr(table, "path", table), log and f"{log.path}/{name}")


def start_summary(messages: DataFrame, table: SummaryTable, checkpoint: str, trigger: dict | None = None,
                  watermark: str = "2 minutes", log: BatchLog | None = None,
                  name: str = "summary") -> StreamingQuery:
    """Count posts per minute and community and log each batch's new totals for upsert.

    Update mode emits, per batch, the running total of every window and community the
    batch changed; the store replaces stored counts with them.  The watermark bounds
    the state and drops rows whose window already closed.
    """
    counts = summary_counts(messages, watermark)
    return start_stream(counts, counted(table.record, name, log), checkpoint, trigger, "update", name,
                  getattr(table, "path", table), log and f"{log.path}/{name}")


ACTIVITY_SCHEMA = StructType([StructField("subreddit", StringType(), True),
                              StructField("event_count", LongType(), True)])


def activity_store(path: str) -> LatestByKey:
    return LatestByKey(path, ACTIVITY_SCHEMA, keys=("subreddit",))


def start_live_activity(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                        name: str = "activity") -> StreamingQuery:
    """Keep a running post count per community (time-stamped posts, no watermark).

    The state holds one row per community, spread over the state store's partitions;
    each batch logs the communities it changed.  Read the counts with
    :func:`live_activity`.
    """
    posts = timed_posts(messages).where(F.col("event_timestamp").isNotNull())
    counts = posts.groupBy("subreddit").agg(F.count(F.lit(1)).alias("event_count"))
    return start_stream(counts, activity_store(path).record, checkpoint, trigger, "update", name, path)


def live_activity(spark: SparkSession, path: str) -> DataFrame:
    """Current post count per community kept by :func:`start_live_activity`."""
    return activity_store(path).read(spark)


KEYWORD_TREND_VALUES = ("window_end", "posts", "kafka_posts", "spark_posts", "python_posts")
KEYWORD_TREND_SCHEMA = StructType([StructField("window_start", TimestampType(), True),
                                   StructField("window_end", TimestampType(), True)]
                                  + [StructField(c, LongType(), True) for c in KEYWORD_TREND_VALUES[1:]])


def keyword_trend_store(path: str) -> LatestByKey:
    return LatestByKey(path, KEYWORD_TREND_SCHEMA, keys=("window_start",))


def start_keyword_trend(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                        watermark: str = "2 minutes", name: str = "keyword_trend") -> StreamingQuery:
    """Keep per-minute counts of posts and of keyword mentions, live, under a watermark.

    Each batch logs the new totals of the minutes it changed; read them with
    :func:`keyword_trend`.  Rows of minutes the watermark has closed are dropped, as in
    the summary stream.
    """
    posts = enrich(parse_posts(messages)).where(F.col("event_timestamp").isNotNull())
    counts = (posts.withWatermark("event_timestamp", watermark)
              .groupBy(F.window("event_timestamp", "1 minute").alias("window"))
              .agg(F.count(F.lit(1)).alias("posts"),
                   *[F.sum(f"mentions_{w}").cast("long").alias(f"{w}_posts") for w in ("kafka", "spark", "python")])
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      *KEYWORD_TREND_VALUES[1:]))
    return start_stream(counts, keyword_trend_store(path).record, checkpoint, trigger, "update", name, path)


def keyword_trend(spark: SparkSession, path: str) -> DataFrame:
    """Current per-minute post and keyword counts kept by :func:`start_keyword_trend`."""
    return keyword_trend_store(path).read(spark)


class HeavyHitters:
    """A Misra-Gries summary of community counts: at most ``k`` counters and the number of posts seen.

    Each batch folds its exact counts into the summary that the batch before left; only
    these two are kept.  Estimates are never above the true count and at most N/(k+1) below it.
    """

    def __init__(self, path: str, k: int = 400, key: str = "subreddit"):
        self.path = path.rstrip("/")
        self.k = k
        self.key = key
        # The total is a row of its own, so that a batch saves both at once.
        self.state = LatestState(self.path, StructType([
            StructField(key, StringType(), True), StructField("estimated_count", LongType(), True),
            StructField("is_total", BooleanType(), True)]))

    def fold(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = (batch_df.groupBy(self.key).agg(F.count(F.lit(1)).alias("estimated_count"))
                  .persist())
        try:
            before = self.state.before(batch_df.sparkSession, batch_id)
            counters = fold_heavy_hitters(before.where("NOT is_total"), counts, self.key, self.k)
            total = (before.where("is_total").select("estimated_count").unionByName(counts.select("estimated_count"))
                     .agg(F.coalesce(F.sum("estimated_count"), F.lit(0)).cast("long").alias("estimated_count")))
            self.state.save(counters.withColumn("is_total", F.lit(False)).unionByName(
                total.select(F.lit(None).cast("string").alias(self.key), "estimated_count", F.lit(True).alias("is_total"))), batch_id)
        finally:
            counts.unpersist()

    def report(self, spark: SparkSession, share: float = 0.0075) -> DataFrame:
        """Communities whose estimate reaches ``share`` of all posts seen, newest summary."""
        newest = self.state.newest(spark)
        total = newest.where("is_total").agg(F.max("estimated_count")).first()[0] or 0
        return (newest.where(~F.col("is_total") & (F.col("estimated_count") >= F.lit(total * share)))
                .select(self.key, "estimated_count"))


def start_heavy_hitters(messages: DataFrame, tracker: HeavyHitters, checkpoint: str,
                        trigger: dict | None = None, name: str = "heavy_hitters") -> StreamingQuery:
    """Track the heaviest communities among time-stamped posts with at most ``k`` counters."""
    posts = timed_posts(messages).where(F.col("event_timestamp").isNotNull()).select("subreddit")
    return start_stream(posts, tracker.fold, checkpoint, trigger, "append", name, tracker.path)


def start_two_sinks(messages: DataFrame, events: EventTable, summary: SummaryTable, checkpoint: str,
                    trigger: dict | None = None, watermark: str = "2 minutes",
                    log: BatchLog | None = None) -> list[StreamingQuery]:
    """Start the event ingest and the summary upsert over one message definition.

    The two queries keep separate checkpoints below ``checkpoint`` and recover
    independently; each reads the topic itself.
    """
    return [start_events(messages, events, f"{checkpoint}/events", trigger, log),
            start_summary(messages, summary, f"{checkpoint}/summary", trigger, watermark, log)]


def _stop_and_raise(queries: list[StreamingQuery]) -> None:
    for query in queries:
        if query.isActive:
            query.stop()
    for query in queries:
        error = query.exception()
        if error is not None:
            raise error


def await_either(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Block until one of ``queries`` ends, then stop the others; re-raise a failure.

    Other queries of the session, running or ended, make no difference.
    """
    try:
        while all(query.isActive for query in queries):
            time.sleep(POLL_SECONDS)
    finally:
        _stop_and_raise(queries)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query; as soon as one fails, stop the others and raise its error."""
    try:
        while any(query.isActive for query in queries) and not any(query.exception() for query in queries):
            time.sleep(POLL_SECONDS)
    finally:
        _stop_and_raise(queries)
