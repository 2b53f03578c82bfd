"""Reports over the stored event table.

Every report starts from the posts that have an event time.  Aggregations are written
so Spark combines partial results before the shuffle; top-k reports use a sort with a
limit, which Spark runs as a per-task top-k followed by a small merge.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import KEYWORDS
from postpulse.functions.times import HOUR_US, hour_start, mean_one_decimal, micros, utc_date


def valid_events(events: DataFrame, time: str = "event_timestamp") -> DataFrame:
    """Rows that have an event time, unchanged; the filter reaches the Parquet scan."""
    return events.where(F.col(time).isNotNull())


FEED_COLUMNS = ("event_timestamp", "subreddit", "text", "text_length", "text_size")


def recent_events(events: DataFrame, n: int = 20, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """The ``n`` newest posts, newest first; ties by id ascending with NULL last."""
    return (valid_events(events)
            .orderBy(F.col("event_timestamp").desc(), F.col("id").asc_nulls_last())
            .limit(n)
            .select(*columns))


def summary_metrics(events: DataFrame) -> DataFrame:
    """One row ``(total_events, avg_text_length)``; ``(0, NULL)`` on empty input."""
    return valid_events(events).agg(
        F.count(F.lit(1)).alias("total_events"),
        mean_one_decimal(F.sum("text_length"), F.count("text_length")).alias("avg_text_length"),
    )


def activity(events: DataFrame, key: str = "subreddit") -> DataFrame:
    """Posts per exact key value (NULL one group), most active first, ties by key, NULL last."""
    return (valid_events(events).groupBy(key).agg(F.count(F.lit(1)).alias("event_count"))
            .orderBy(F.col("event_count").desc(), F.col(key).asc_nulls_last()))


def top_keys(events: DataFrame, key: str = "subreddit", n: int = 1) -> DataFrame:
    """The first ``n`` rows of :func:`activity`."""
    return activity(events, key).limit(n)


def hourly_activity(events: DataFrame) -> DataFrame:
    """Posts and mean text length per stored UTC event hour that occurs."""
    return valid_events(events).groupBy("event_hour").agg(
        F.count(F.lit(1)).alias("posts"),
        mean_one_decimal(F.sum("text_length"), F.count("text_length")).alias("avg_text_length"),
    )


def keyword_mentions(events: DataFrame, key: str = "subreddit",
                     keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """Posts and flagged posts per keyword for every key value, from the stored flags."""
    return valid_events(events).groupBy(key).agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.sum(f"mentions_{w}").cast("long").alias(f"{w}_posts") for w in keywords],
    )


def keyword_co_mentions(events: DataFrame, key: str = "subreddit",
                        keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """Posts per key value that mention any keyword, each pair of keywords, and all of them.

    Read from the stored flags; a NULL flag counts as no mention.  One grouped pass,
    combined per task before the shuffle, so a community holding most rows stays cheap.
    """
    flag = {w: F.coalesce(F.col(f"mentions_{w}"), F.lit(0)) == 1 for w in keywords}

    def posts_with(words: Sequence[str]):
        cond = flag[words[0]]
        for w in words[1:]:
            cond = cond & flag[w]
        return F.count(F.when(cond, 1))

    any_flag = flag[keywords[0]]
    for w in keywords[1:]:
        any_flag = any_flag | flag[w]
    return valid_events(events).groupBy(key).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(any_flag, 1)).alias("any_keyword_posts"),
        *[posts_with(pair).alias(f"{pair[0]}_{pair[1]}_posts") for pair in combinations(keywords, 2)],
        posts_with(tuple(keywords)).alias("all_keyword_posts"),
    )


def keyword_trend_hourly(events: DataFrame, keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """Posts and flagged posts per keyword for every UTC hour that has posts."""
    return (valid_events(events).groupBy(hour_start(F.col("event_timestamp")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 *[F.sum(f"mentions_{w}").cast("long").alias(f"{w}_posts") for w in keywords]))


def size_class_mix(events: DataFrame, key: str = "subreddit") -> DataFrame:
    """Posts per key value and stored size class."""
    return valid_events(events).groupBy(key, "text_size").agg(F.count(F.lit(1)).alias("posts"))


def text_length_stats(events: DataFrame, key: str = "subreddit") -> DataFrame:
    """Posts, mean, shortest and longest text length per key value."""
    return valid_events(events).groupBy(key).agg(
        F.count(F.lit(1)).alias("posts"),
        mean_one_decimal(F.sum("text_length"), F.count("text_length")).alias("avg_text_length"),
        F.min("text_length").alias("min_text_length"),
        F.max("text_length").alias("max_text_length"),
    )


def daily_metrics(events: DataFrame, key: str = "subreddit") -> DataFrame:
    """Per UTC date: posts, mean text length and distinct non-NULL communities.

    Counted in two steps, first per date and community and then per date, instead of a
    distinct aggregate that would copy every row once per aggregate.
    """
    per_key = valid_events(events).groupBy(utc_date(F.col("event_timestamp")).alias("event_date"), key).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("text_length").alias("length_sum"),
        F.count("text_length").alias("length_n"),
    )
    return per_key.groupBy("event_date").agg(
        F.sum("posts").alias("total_events"),
        mean_one_decimal(F.sum("length_sum"), F.sum("length_n")).alias("avg_text_length"),
        F.count(key).alias("communities"),
    )


RECENT_PER_KEY_COLUMNS = ("event_timestamp", "id", "text", "text_length", "text_size")


def recent_per_key(events: DataFrame, key: str = "subreddit", n: int = 5,
                   columns: Sequence[str] = RECENT_PER_KEY_COLUMNS) -> DataFrame:
    """The ``n`` newest posts of every key value with their rank, ties by id, NULL id last.

    The rank filter lets Spark cut every task's rows to ``n`` per key before the
    shuffle, so even a community holding most posts sends only a few rows per task.
    """
    order = Window.partitionBy(key).orderBy(F.col("event_timestamp").desc(), F.col("id").asc_nulls_last())
    ranked = valid_events(events).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select(key, "rank", *columns)


def case_variants(events: DataFrame, key: str = "subreddit") -> DataFrame:
    """Names that differ only by letter case or surrounding white space.

    ``name_key`` is the name with outer white space removed, lower-cased.  Exact names
    are counted first, then folded, so the second shuffle carries one row per name.
    """
    names = events.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("posts"))
    folded = names.withColumn("name_key", F.lower(F.regexp_replace(F.col(key), r"^\s+|\s+$", "")))
    return (folded.groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("posts").alias("posts"))
            .where(F.col("spellings") >= 2))


def surges(events: DataFrame, key: str = "subreddit", times: int = 3, least: int = 3) -> DataFrame:
    """Hours with at least ``least`` posts and more than ``times`` the hourly mean of the 24 hours before.

    Hours without posts count as 0 in that mean.  Hours less than a day after the first
    hour of all posts have no full day to compare with and are never listed.  The window
    runs over hourly counts, so a key holds one row per hour however many posts it has.
    """
    hour = F.floor(micros(F.col("event_timestamp")) / F.lit(HOUR_US)).alias("hour")
    hourly = valid_events(events).groupBy(hour, key).agg(F.count(F.lit(1)).alias("posts"))
    day_before = Window.partitionBy(key).orderBy("hour").rangeBetween(-24, -1)
    first = valid_events(events).agg(F.min(hour)).scalar()
    return (hourly.withColumn("previous_day_posts", F.coalesce(F.sum("posts").over(day_before), F.lit(0)))
            .where((F.col("posts") >= least) & (24 * F.col("posts") > times * F.col("previous_day_posts"))
                   & (F.col("hour") >= first + 24))
            .select(F.timestamp_micros(F.col("hour") * F.lit(HOUR_US)).alias("hour_start"), key,
                    "posts", "previous_day_posts"))


def trending_words(events: DataFrame, n: int = 20) -> DataFrame:
    """Per UTC day, the ``n`` words whose number of posts grew most over the day before.

    Growth is (posts + 1) / (previous posts + 1); ties go to more posts, then to the
    alphabetically first word.  A post counts once per word.  Days without any post on the
    day before are left out.  The quotient is a decimal with 25 places, which tells
    apart any two ratios of counts below 10^12.
    """
    posts = valid_events(events).where(F.col("clean_text").isNotNull()).select(
        utc_date(F.col("event_timestamp")).alias("day"), "clean_text")
    words = F.array_distinct(F.split("clean_text", r"[ \t\n\x0B\f\r]+"))
    counts = (posts.select("day", F.explode(words).alias("word")).where(F.col("word") != "")
              .groupBy("day", "word").agg(F.count(F.lit(1)).alias("posts")))
    by_word = Window.partitionBy("word").orderBy("day")
    day_before = F.date_sub("day", 1)
    previous = F.when(F.lag("day").over(by_word) == day_before, F.lag("posts").over(by_word)).otherwise(0)
    comparable = posts.select(F.date_add("day", 1).alias("day")).distinct()
    growth = (F.col("posts") + 1).cast("decimal(24,12)") / (F.col("previous_posts") + 1).cast("decimal(12,0)")
    best = Window.partitionBy("day").orderBy(growth.desc(), F.col("posts").desc(), "word")
    return (counts.withColumn("previous_posts", previous).join(comparable, "day", "left_semi")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("day", "rank", "word", "posts", "previous_posts"))


def numbered(ranking: DataFrame) -> DataFrame:
    """A stored ranking with its ``position`` from 1, given ``place`` from ``monotonically_increasing_id``.

    The id holds the number of the sorted partition and the row within it.  Only the
    partitions' row counts are ordered again, never the rows.
    """
    part = F.shiftright("place", 33)
    sizes = ranking.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("start"))
    row = F.col("place").bitwiseAND((1 << 33) - 1)
    return (ranking.withColumn("part", part).join(starts, "part")
            .withColumn("position", (F.col("start") + row + 1).cast("int")).drop("part", "start", "place"))
