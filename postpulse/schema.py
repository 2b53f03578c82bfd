"""Schemas of the messages, posts, event table and window summary."""

from pyspark.sql.types import (
    BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

# The four fields of a post message, all nullable strings, in wire order.
POST_FIELDS = ("id", "subreddit", "text", "created_at")
POST_SCHEMA = StructType([StructField(name, StringType(), True) for name in POST_FIELDS])

# Columns a topic reader returns for each message.
MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True),
])

# Derived columns the enrichment adds, in table order.
DERIVED_FIELDS = ("text_length", "text_size", "clean_text", "mentions_kafka", "mentions_spark",
                  "mentions_python", "event_timestamp", "event_hour")
EVENT_COLUMNS = POST_FIELDS + DERIVED_FIELDS
EVENT_SCHEMA = StructType(list(POST_SCHEMA.fields) + [
    StructField("text_length", IntegerType(), True),
    StructField("text_size", StringType(), True),
    StructField("clean_text", StringType(), True),
    StructField("mentions_kafka", IntegerType(), True),
    StructField("mentions_spark", IntegerType(), True),
    StructField("mentions_python", IntegerType(), True),
    StructField("event_timestamp", TimestampType(), True),
    StructField("event_hour", IntegerType(), True),
])

# Per-minute counts per community.
SUMMARY_KEY = ("window_start", "subreddit")
SUMMARY_COLUMNS = ("window_start", "window_end", "subreddit", "event_count")
SUMMARY_SCHEMA = StructType([
    StructField("window_start", TimestampType(), True),
    StructField("window_end", TimestampType(), True),
    StructField("subreddit", StringType(), True),
    StructField("event_count", LongType(), True),
])

# Running totals emitted by micro-batches before they are merged into the summary.
UPDATE_COLUMNS = ("batch_id",) + SUMMARY_COLUMNS
UPDATE_SCHEMA = StructType([StructField("batch_id", LongType(), True)] + list(SUMMARY_SCHEMA.fields))
