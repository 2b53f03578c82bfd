"""Streaming jobs run to completion over a topic.

``topic`` is a folder of archived topic files (the Kafka reader's columns in Parquet)
read as a stream; ``source`` options go to the reader (``maxFilesPerTrigger`` sets how
many files a micro-batch takes).  ``work`` is the folder for stores and checkpoints; a
second run with the same ``work`` resumes from the checkpoints instead of starting
over.  Each job runs with ``availableNow``: it consumes everything present, stops, and
returns its stores read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.times import MINUTE_US, micros
from postpulse.operators import reports
from postpulse.plans.event_reports import dashboard_lines
from postpulse.session import use_utc
from postpulse.sources.stores import BatchLog, EventTable, SummaryTable
from postpulse.sources.tables import table_path
from postpulse.sources.topic import read_messages
from postpulse.streaming import copies, folds
from postpulse.streaming import queries as streams

RUN_TO_END = {"availableNow": True}
PROGRESS_KEPT = "spark.sql.streaming.numRecentProgressUpdates"


def _topic(spark: SparkSession, topic: str, format: str = "parquet", **source: str) -> DataFrame:
    use_utc(spark)
    return read_messages(spark, format, path=topic, **source)


@dataclass
class TwoSinkRun:
    """Stores of one run of the event and summary streams."""
    events: EventTable
    summary: SummaryTable
    log: BatchLog
    watermarks: DataFrame


def _watermark_us(text: str) -> int:
    stamp = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return (stamp - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def run_two_sinks(spark: SparkSession, tables: str | None, topic: str, work: str,
                  watermark: str = "2 minutes", **source: str) -> TwoSinkRun:
    """Run event ingest and summary upsert from one definition until the topic is consumed.

    With ``tables`` the stores start from its ``post_events`` and ``window_summary``.
    Both streams run until they have read what the topic holds; if one fails, the other stops.
    The summary query's watermark of every batch is kept, below ``work``, from its progress reports.
    """
    base_events = [table_path(tables, "post_events")] if tables else []
    base_summary = [table_path(tables, "window_summary")] if tables else []
    run = TwoSinkRun(EventTable(f"{work}/events", base_events),
                     SummaryTable(f"{work}/summary", base_summary),
                     BatchLog(f"{work}/batch_log"), None)
    kept = spark.conf.get(PROGRESS_KEPT)
    spark.conf.set(PROGRESS_KEPT, "1000000")
    try:
        messages = _topic(spark, topic, **source)
        running = streams.start_two_sinks(messages, run.events, run.summary, f"{work}/checkpoints",
                                          RUN_TO_END, watermark, run.log)
        streams.await_all(running)
    finally:
        spark.conf.set(PROGRESS_KEPT, kept)
    run.watermarks = _watermarks(spark, running[1], f"{work}/watermarks")
    return run


def _watermarks(spark: SparkSession, query: StreamingQuery, path: str) -> DataFrame:
    """(batch_id, watermark_us, late_cutoff_us, input_rows) of every batch of this run and those before.

    Spark evicts state with the batch's own watermark but drops late rows with the
    watermark of the batch before, so batch n's cutoff is what batch n - 1 reported.
    """
    reported = [(p.batchId, _watermark_us(p.eventTime["watermark"]), p.numInputRows)
                for p in query.recentProgress if p.eventTime.get("watermark")]
    spark.createDataFrame(reported, "batch_id long, watermark_us long, input_rows long").write.mode("append").parquet(path)
    marks = spark.read.parquet(path).groupBy("batch_id").agg(  # an idle run reports the next batch without rows
        F.max("watermark_us").alias("watermark_us"), F.max("input_rows").alias("input_rows"))
    before = marks.select((F.col("batch_id") + 1).alias("batch_id"), F.col("watermark_us").alias("late_cutoff_us"))
    return marks.join(before, "batch_id", "left").select(
        "batch_id", "watermark_us", F.coalesce("late_cutoff_us", F.lit(0)).alias("late_cutoff_us"), "input_rows")


def serve_posts(spark: SparkSession, messages: DataFrame, work: str, trigger: dict | None = None,
                watermark: str = "2 minutes") -> None:
    """Keep the event and summary tables below ``work`` up to date until either stream ends.

    The other stream is then stopped, and a failure raised.  Each stream has its own
    checkpoint; calling this again resumes both.  Report jobs read the event table when
    given ``work`` as their tables folder.
    """
    use_utc(spark)
    running = streams.start_two_sinks(messages, EventTable(table_path(work, "post_events")), SummaryTable(f"{work}/summary"),
                                      f"{work}/checkpoints", trigger, watermark)
    streams.await_either(spark, running)


def topic_to_dashboard(spark: SparkSession, tables: str, topic: str, work: str, **source: str) -> DataFrame:
    """Stream the topic into both tables, then refresh the dashboard reports from the event table."""
    return dashboard_lines(run_two_sinks(spark, tables, topic, work, **source).events.read(spark))


def ingest_posts_stream(spark: SparkSession, tables: str, topic: str, work: str, **source: str) -> DataFrame:
    """The event table after streaming every topic message into it."""
    use_utc(spark)
    table = EventTable(f"{work}/events", [table_path(tables, "post_events")])
    query = streams.start_events(_topic(spark, topic, **source), table, f"{work}/checkpoints/events",
                                 RUN_TO_END, BatchLog(f"{work}/batch_log"))
    streams.await_all([query])
    return table.read(spark)


def summary_stream_upsert(spark: SparkSession, tables: str, topic: str, work: str, **source: str) -> DataFrame:
    """The summary table after streaming every topic message into watermarked minute counts."""
    use_utc(spark)
    table = SummaryTable(f"{work}/summary", [table_path(tables, "window_summary")])
    query = streams.start_summary(_topic(spark, topic, **source), table, f"{work}/checkpoints/summary",
                                  RUN_TO_END, "2 minutes", BatchLog(f"{work}/batch_log"))
    streams.await_all([query])
    return table.read(spark)


def window_updates_per_batch(spark: SparkSession, topic: str, work: str, **source: str) -> DataFrame:
    """Per micro-batch, the new running total of every window and community it changed."""
    use_utc(spark)
    table = SummaryTable(f"{work}/summary", keep_history=True)
    query = streams.start_summary(_topic(spark, topic, **source), table, f"{work}/checkpoints/summary",
                                  RUN_TO_END)
    streams.await_all([query])
    return table.updates(spark)


def two_sink_stream(spark: SparkSession, tables: str, topic: str, work: str, **source: str) -> DataFrame:
    """Both sinks from one definition; per community, the event table's count beside the summary's.

    ``event_count`` counts time-stamped rows of the event table; ``summary_count`` sums
    the summary table's counts, which the watermark may leave lower.
    """
    run = run_two_sinks(spark, tables, topic, work, **source)
    events = (reports.valid_events(run.events.read(spark)).groupBy("subreddit")
              .agg(F.count(F.lit(1)).alias("event_count")))
    summary = (run.summary.read(spark).groupBy("subreddit")
               .agg(F.sum("event_count").alias("summary_count")))
    joined = events.alias("e").join(summary.alias("s"), F.col("e.subreddit").eqNullSafe(F.col("s.subreddit")),
                                    "full_outer")
    return joined.select(
        F.when(F.col("e.event_count").isNotNull(), F.col("e.subreddit")).otherwise(F.col("s.subreddit"))
         .alias("subreddit"),
        F.coalesce(F.col("e.event_count"), F.lit(0)).alias("event_count"),
        F.coalesce(F.col("s.summary_count"), F.lit(0)).cast("long").alias("summary_count"))


def batch_row_counts(spark: SparkSession, topic: str, work: str, **source: str) -> DataFrame:
    """Rows each micro-batch of the event stream and of the summary stream carried."""
    run = run_two_sinks(spark, None, topic, work, **source)
    return run.log.read(spark)


def late_rows_dropped(spark: SparkSession, topic: str, work: str, **source: str) -> DataFrame:
    """Topic posts the summary stream's watermark left out of its counts.

    A row of micro-batch n is dropped when its window ends at or before the late-row
    cutoff of batch n, the watermark batch n - 1 ended with.  Both queries take the
    same files per batch, which the per-batch input counts confirm.  The summary stream
    also counts batches without rows, so the two are matched by their order.
    """
    run = run_two_sinks(spark, None, topic, work, **source)
    events = run.events.batches(spark).withColumnRenamed("batch", "batch_id")
    nth = F.row_number().over(Window.orderBy("batch_id"))  # one row per batch
    in_batch = events.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("nth", nth)
    with_data = run.watermarks.where(F.col("input_rows") > 0).withColumn("nth", nth).drop("batch_id")
    cutoffs = in_batch.join(with_data, "nth", "full_outer")
    if cutoffs.where(~F.col("rows").eqNullSafe(F.col("input_rows"))).count():
        raise RuntimeError("event and summary streams split the topic into different micro-batches")
    window_end = (F.floor(micros(F.col("event_timestamp")) / F.lit(MINUTE_US)) + 1) * F.lit(MINUTE_US)
    return (events.where(F.col("event_timestamp").isNotNull())
            .join(cutoffs.select("batch_id", "late_cutoff_us"), "batch_id")
            .where(window_end <= F.col("late_cutoff_us"))
            .select("batch_id", "id", "subreddit", "created_at", "event_timestamp",
                    F.timestamp_micros(window_end).alias("window_end"),
                    F.timestamp_micros(F.col("late_cutoff_us")).alias("late_cutoff")))


def live_community_activity(spark: SparkSession, topic: str, work: str, **source: str) -> DataFrame:
    """Running post count per community kept by a stream, read after the topic is consumed."""
    use_utc(spark)
    path = f"{work}/activity"
    query = streams.start_live_activity(_topic(spark, topic, **source), path, f"{work}/checkpoints/activity",
                                        RUN_TO_END)
    streams.await_all([query])
    return streams.live_activity(spark, path)


def approx_top_communities_stream(spark: SparkSession, topic: str, work: str, k: int = 400,
                                  **source: str) -> DataFrame:
    """Communities holding about 1% of time-stamped posts or more, tracked with ``k`` counters.

    Reported: every community with an estimate of at least 0.75% of all posts.  With
    k = 400 the estimate is at most 0.25% of all posts below the true count, so every
    community of 1% or more is reported, none under 0.5% is, and every estimate is
    within 0.5% of all posts.
    """
    use_utc(spark)
    tracker = streams.HeavyHitters(f"{work}/heavy_hitters", k=k)
    query = streams.start_heavy_hitters(_topic(spark, topic, **source), tracker,
                                        f"{work}/checkpoints/heavy_hitters", RUN_TO_END)
    streams.await_all([query])
    return tracker.report(spark, share=0.0075)


def keyword_trend_stream(spark: SparkSession, topic: str, work: str, **source: str) -> DataFrame:
    """Per-minute post and keyword-mention counts kept live from the topic."""
    use_utc(spark)
    path = f"{work}/keyword_trend"
    query = streams.start_keyword_trend(_topic(spark, topic, **source), path,
                                        f"{work}/checkpoints/keyword_trend", RUN_TO_END)
    streams.await_all([query])
    return streams.keyword_trend(spark, path)


def ingest_posts_from_files(spark: SparkSession, landing: str, work: str, **source: str) -> DataFrame:
    """Stream JSON lines from new files in a landing folder into an event table."""
    use_utc(spark)
    table = EventTable(f"{work}/events")
    query = streams.start_events(_topic(spark, landing, "text", **source), table, f"{work}/checkpoints/events",
                                 RUN_TO_END, BatchLog(f"{work}/batch_log"))
    streams.await_all([query])
    return table.read(spark)


def ingest_unique_posts(spark: SparkSession, topic: str, work: str, **source: str) -> DataFrame:
    """An event table that holds each topic post once, without the copies producers sent again."""
    table = EventTable(f"{work}/unique_events")
    query = copies.start_unique_events(_topic(spark, topic, **source), table, f"{work}/checkpoints/unique_events",
                                       RUN_TO_END, BatchLog(f"{work}/batch_log"))
    streams.await_all([query])
    return table.read(spark)


def retry_pairs_stream(spark: SparkSession, topic: str, work: str, **source: str) -> DataFrame:
    """Every producer retry beside the first delivery of its post, and first deliveries without retry."""
    table = copies.RetryTable(f"{work}/retry_pairs")
    streams.await_all([copies.start_retry_pairs(_topic(spark, topic, **source), table, f"{work}/checkpoints/retry_pairs", RUN_TO_END)])
    return table.read(spark).select(
        "id", "first_partition", "first_offset", F.timestamp_micros("first_us").alias("first_time"),
        "retry_partition", "retry_offset", F.timestamp_micros("retry_us").alias("retry_time"),
        (F.col("retry_us") - F.col("first_us")).alias("delay_us"))


def community_sessions_stream(spark: SparkSession, topic: str, work: str, **source: str) -> DataFrame:
    """Each community's runs of posts with their start, end and number of posts, kept live from the topic."""
    table = folds.SessionTable(f"{work}/sessions")
    streams.await_all([folds.start_sessions(_topic(spark, topic, **source), table, f"{work}/checkpoints/sessions", RUN_TO_END)])
    return table.read(spark)


def complete_summary_stream(spark: SparkSession, topic: str, work: str, **source: str) -> DataFrame:
    """Posts per minute and community, late ones included, with the number of late ones."""
    table = folds.CompleteSummary(f"{work}/complete_summary")
    streams.await_all([folds.start_complete_summary(_topic(spark, topic, **source), table, f"{work}/checkpoints/complete_summary",
                                                    RUN_TO_END)])
    return table.read(spark)
