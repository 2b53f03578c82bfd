"""Live tables kept by folding each micro-batch into a small stored state.

Both streams here must count late posts, which a watermark would drop.  They therefore keep
their own event-time clock, the newest event time seen in earlier batches, beside their results.
All rows of a batch are aggregated before they meet the stored state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from postpulse.functions.times import MINUTE_US, micros, minute_end, minute_start
from postpulse.operators.enrich import enrich
from postpulse.operators.parse import parse_posts
from postpulse.schema import EVENT_SCHEMA, SUMMARY_SCHEMA
from postpulse.sources.stores import BatchRows, LatestState
from postpulse.streaming.queries import start_stream, timed_posts

SESSION_GAP_US = 10 * MINUTE_US
SESSIONS_OPEN_US = 2 * 24 * 60 * MINUTE_US
WATERMARK_US = 2 * MINUTE_US

SESSION_SCHEMA = StructType([StructField("subreddit", StringType()), StructField("session_start", TimestampType()),
                             StructField("session_end", TimestampType()), StructField("posts", LongType())])


def merge_sessions(sessions: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Sessions of each community that lie at most ``gap_us`` apart, joined into one."""
    in_order = Window.partitionBy("subreddit").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(micros(F.col("session_start")) - micros(reached) > gap_us, F.lit(True))
    return (sessions.withColumn("_begins", begins.cast("long"))
            .withColumn("_nth", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("subreddit", "_nth")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("posts").alias("posts"))
            .drop("_nth"))


def sessions_of(posts: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Runs of posts per community with at most ``gap_us`` between neighbours; posts without a time are ignored."""
    window = F.session_window("event_timestamp", f"{gap_us} microseconds")  # posts exactly one gap apart share a window
    return (posts.where(F.col("event_timestamp").isNotNull()).groupBy("subreddit", window)
            .agg(F.min("event_timestamp").alias("session_start"), F.max("event_timestamp").alias("session_end"),
                 F.count(F.lit(1)).alias("posts")).drop("session_window"))


class SessionTable:
    """Sessions of all communities: finished ones appended, those that may still grow rewritten per batch.

    A session is finished when it ended more than ``open_us`` and a gap before the newest post.  Posts
    that came later than that are left out, so a finished session never changes.
    """

    def __init__(self, path: str, gap_us: int = SESSION_GAP_US, open_us: int = SESSIONS_OPEN_US):
        self.path = path.rstrip("/")
        self.gap_us, self.open_us = gap_us, open_us
        self.finished = BatchRows(f"{self.path}/finished")
        self.open = LatestState(f"{self.path}/open", SESSION_SCHEMA)

    def fold(self, batch_df: DataFrame, batch_id: int) -> None:
        before = self.open.before(batch_df.sparkSession, batch_id)
        clock = before.agg(F.max(micros(F.col("session_end")))).first()[0]  # the newest session is always open
        posts = batch_df if clock is None else batch_df.where(micros(F.col("event_timestamp")) >= clock - self.open_us)
        merged = merge_sessions(before.unionByName(sessions_of(posts, self.gap_us)), self.gap_us).persist()
        try:
            newest = merged.agg(F.max(micros(F.col("session_end")))).first()[0] or 0
            over = micros(F.col("session_end")) < newest - self.open_us - self.gap_us
            self.finished.append(merged.where(over), batch_id)
            self.open.save(merged.where(~over), batch_id)
        finally:
            merged.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        return self.finished.read(spark, SESSION_SCHEMA).unionByName(self.open.newest(spark))


def start_sessions(messages: DataFrame, table: SessionTable, checkpoint: str, trigger: dict | None = None,
                   name: str = "sessions") -> StreamingQuery:
    """Keep ``table`` up to date with the sessions of the topic's posts."""
    return start_stream(timed_posts(messages), table.fold, checkpoint, trigger, "append", name, table.path)


CLOCK_SCHEMA = StructType([StructField("clock_us", LongType())])
COMPLETE_SCHEMA = StructType([*SUMMARY_SCHEMA.fields, StructField("late_count", LongType())])


class CompleteSummary:
    """Posts per minute and community with late ones counted, and a table of the late posts.

    A post is late when its minute ended at or before the watermark, which trails the newest event
    time of earlier batches by ``watermark_us``.  Each batch adds its own counts, so no window is held in memory.
    """

    def __init__(self, path: str, watermark_us: int = WATERMARK_US):
        self.path = path.rstrip("/")
        self.watermark_us = watermark_us
        self.counts = BatchRows(f"{self.path}/counts")
        self.late = BatchRows(f"{self.path}/late_posts")
        self.clock = LatestState(f"{self.path}/clock", CLOCK_SCHEMA)

    def fold(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        clock = self.clock.before(spark, batch_id).agg(F.max("clock_us")).first()[0]
        time = F.col("event_timestamp")
        late = F.lit(False) if clock is None else micros(minute_end(time)) <= clock - self.watermark_us
        posts = batch_df.where(time.isNotNull()).withColumn("_late", late).persist()
        try:
            self.late.append(posts.where("_late").drop("_late"), batch_id)
            self.counts.append(posts.groupBy(minute_start(time).alias("window_start"), minute_end(time).alias("window_end"), "subreddit")
                               .agg(F.count(F.lit(1)).alias("event_count"), F.count_if("_late").alias("late_count")), batch_id)
            newest = posts.agg(F.max(micros(time)).alias("newest")).select(F.greatest("newest", F.lit(clock).cast("long")).alias("clock_us"))
            self.clock.save(newest, batch_id)
        finally:
            posts.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """Every minute and community with its posts and how many of them were late."""
        return (self.counts.read(spark, COMPLETE_SCHEMA).groupBy("window_start", "window_end", "subreddit")
                .agg(F.sum("event_count").alias("event_count"), F.sum("late_count").alias("late_count")))

    def late_posts(self, spark: SparkSession) -> DataFrame:
        return self.late.read(spark, EVENT_SCHEMA)


def start_complete_summary(messages: DataFrame, table: CompleteSummary, checkpoint: str, trigger: dict | None = None,
                           name: str = "complete_summary") -> StreamingQuery:
    """Count every post of the topic per minute and community, setting late ones aside as they arrive."""
    return start_stream(enrich(parse_posts(messages)), table.fold, checkpoint, trigger, "append", name, table.path)
