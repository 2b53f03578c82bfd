"""Reports over the stored event table ``post_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.times import mean_one_decimal
from postpulse.operators import audits, reports, sketches, trends
from postpulse.operators.windows import window_counts
from postpulse.plans.common import open_tables, output_dir, write_and_read
from postpulse.schema import EVENT_COLUMNS


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return open_tables(spark, tables, "post_events").select(*EVENT_COLUMNS)


def valid_events(spark: SparkSession, tables: str) -> DataFrame:
    """Stored posts that have an event time, all twelve columns, repeats kept."""
    return reports.valid_events(_events(spark, tables))


def recent_posts(spark: SparkSession, tables: str) -> DataFrame:
    """The dashboard feed: the 20 newest stored posts."""
    return reports.recent_events(_events(spark, tables), n=20)


def post_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Headline numbers: posts with an event time and their mean text length."""
    return reports.summary_metrics(_events(spark, tables))


def community_activity(spark: SparkSession, tables: str) -> DataFrame:
    """The activity chart: posts per community, most active first."""
    return reports.activity(_events(spark, tables))


def top_community(spark: SparkSession, tables: str) -> DataFrame:
    """The most active community, one row (none on empty input)."""
    return reports.top_keys(_events(spark, tables), n=1)


def window_counts_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Posts per one-minute window and community, recomputed without a watermark."""
    return window_counts(_events(spark, tables))


def hourly_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Posts and mean text length per UTC hour of day."""
    return reports.hourly_activity(_events(spark, tables))


def keyword_mentions_by_community(spark: SparkSession, tables: str) -> DataFrame:
    """Posts mentioning each tracked keyword, per community."""
    return reports.keyword_mentions(_events(spark, tables))


def keyword_co_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """How often the tracked keywords appear together in one post, per community."""
    return reports.keyword_co_mentions(_events(spark, tables))


def keyword_trend_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Posts mentioning each tracked keyword, per UTC hour."""
    return reports.keyword_trend_hourly(_events(spark, tables))


def activity_surges(spark: SparkSession, tables: str) -> DataFrame:
    """Hours in which a community was far busier than in the day before."""
    return reports.surges(_events(spark, tables))


def trending_words(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 words of each day that gained most over the day before."""
    return reports.trending_words(_events(spark, tables), n=20)


def size_class_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Posts per community and text size class."""
    return reports.size_class_mix(_events(spark, tables))


def daily_post_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Posts, mean text length and active communities per UTC day."""
    return reports.daily_metrics(_events(spark, tables))


def text_length_by_community(spark: SparkSession, tables: str) -> DataFrame:
    """Mean, shortest and longest text length per community."""
    return reports.text_length_stats(_events(spark, tables))


def recent_posts_per_community(spark: SparkSession, tables: str) -> DataFrame:
    """The five newest posts of every community, ranked."""
    return reports.recent_per_key(_events(spark, tables), n=5)


def case_variant_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Community names that differ only in case or surrounding white space."""
    return reports.case_variants(_events(spark, tables))


def approx_text_length_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate text-length quartiles and 99th percentile per community."""
    return sketches.length_quantiles(_events(spark, tables))


def duplicate_event_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Post ids stored more than once, and how many distinct versions they have."""
    return audits.duplicate_ids(_events(spark, tables))


def derived_column_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Stored rows whose derived columns disagree with the enrichment rules."""
    return audits.derived_mismatches(_events(spark, tables))


def normalize_event_times(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored post's time in canonical UTC ISO-8601 with microseconds."""
    return audits.normalized_times(_events(spark, tables))


def refresh_dashboard(events: DataFrame, out: str, feed_size: int = 20) -> None:
    """Write the four dashboard reports below ``out`` with two scans of the events.

    Activity is aggregated once with length sums; the top community and the headline
    metrics are derived from that small table, and the feed is a top-k scan.
    """
    spark = events.sparkSession
    per_community = (reports.valid_events(events).groupBy("subreddit")
                     .agg(F.count(F.lit(1)).alias("event_count"),
                          F.sum("text_length").alias("length_sum"),
                          F.count("text_length").alias("length_n")))
    per_community.write.mode("overwrite").parquet(f"{out}/_activity_parts")
    parts = spark.read.parquet(f"{out}/_activity_parts")
    ranked = parts.select("subreddit", "event_count").orderBy(
        F.col("event_count").desc(), F.col("subreddit").asc_nulls_last())
    ranked.write.mode("overwrite").parquet(f"{out}/activity")
    ranked.limit(1).write.mode("overwrite").parquet(f"{out}/top_community")
    (parts.agg(F.coalesce(F.sum("event_count"), F.lit(0)).cast("long").alias("total_events"),
               mean_one_decimal(F.sum("length_sum"), F.coalesce(F.sum("length_n"), F.lit(0))).alias("avg_text_length"))
     .write.mode("overwrite").parquet(f"{out}/metrics"))
    reports.recent_events(events, n=feed_size).write.mode("overwrite").parquet(f"{out}/recent_posts")


def dashboard_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh the four dashboard reports in one run and return them as one labelled table.

    ``report`` names the report (recent_posts, metrics, top_community or activity); the
    other columns are the union of the reports' columns, NULL where a report has none.
    Each report keeps its own order key (event time for the feed, count then name for
    the rankings).
    """
    out = output_dir(spark, "dashboard")
    refresh_dashboard(_events(spark, tables), out)
    names = ("recent_posts", "metrics", "top_community", "activity")
    parts = [spark.read.parquet(f"{out}/{name}").select(F.lit(name).alias("report"), "*") for name in names]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part, allowMissingColumns=True)
    return combined


def dashboard_lines(events: DataFrame) -> DataFrame:
    """The four dashboard reports as one table, each line with its ``position`` in its report."""
    spark = events.sparkSession
    ranking = write_and_read(spark, reports.activity(events).withColumn("place", F.monotonically_increasing_id()),
                             f"{output_dir(spark, 'dashboard')}/ranking")
    activity = reports.numbered(ranking)
    newest = Window.orderBy(F.col("event_timestamp").desc(), F.col("id").asc_nulls_last())
    feed = reports.recent_events(events, columns=("id", *reports.FEED_COLUMNS))
    parts = {
        "recent_posts": feed.withColumn("position", F.row_number().over(newest)).drop("id"),
        "post_metrics": reports.summary_metrics(events).withColumn("position", F.lit(1)),
        "community_activity": activity,
        "top_community": activity.where("position = 1"),
    }
    lines = spark.createDataFrame([], "report string, position int, event_timestamp timestamp, subreddit string, text string, "
                                      "text_length int, text_size string, event_count long, total_events long, avg_text_length double")
    for name, part in parts.items():
        lines = lines.unionByName(part.withColumn("report", F.lit(name)), allowMissingColumns=True)
    return lines


def event_table_compaction(spark: SparkSession, tables: str) -> DataFrame:
    """The event table rewritten into evenly sized files clustered by event time."""
    target = f"{output_dir(spark, 'events-compacted')}/events"
    audits.compacted(_events(spark, tables)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def previous_community_post(spark: SparkSession, tables: str) -> DataFrame:
    """Each post with the newest earlier post of its community and the silence between them."""
    return trends.previous_posts(_events(spark, tables))


def activity_subtotals(spark: SparkSession, tables: str) -> DataFrame:
    """Posts by day, community and size class with every subtotal and the grand total."""
    return trends.activity_subtotals(_events(spark, tables))


def active_communities_rolling(spark: SparkSession, tables: str) -> DataFrame:
    """Hour by hour, exact numbers of communities and posts in the last hour, day and week."""
    return trends.rolling_reach(_events(spark, tables))


def vocabulary_shift(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each community's daily vocabulary is new against the week before.

    The daily vocabularies are stored as sketches first, and only those are compared.
    """
    stored = write_and_read(spark, trends.daily_vocabularies(_events(spark, tables)), f"{output_dir(spark, 'vocabularies')}/days")
    return trends.vocabulary_shift(stored)


def burst_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """When each community's bursts of posts began and ended, and how strong they were."""
    return trends.burst_intervals(_events(spark, tables))


def activity_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Posts to expect per community and hour of the next day, and what the same rule expected of the latest day."""
    return trends.hourly_forecast(_events(spark, tables))
