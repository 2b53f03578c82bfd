"""Topic readers and writers.

A topic is Kafka in production.  The same reader takes a folder of archived topic
records (Parquet files with the Kafka reader's columns) or of JSON text lines, which
is how topics are replayed and how the jobs are tested without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postpulse.functions.payload import encode_post
from postpulse.schema import MESSAGE_SCHEMA, POST_FIELDS


def read_messages(spark: SparkSession, format: str = "kafka", path: str | None = None,
                  **options: str) -> DataFrame:
    """A streaming DataFrame of messages with a ``value`` column.

    ``format="kafka"`` passes the options (``kafka.bootstrap.servers``, ``subscribe``,
    ``startingOffsets``, ``maxOffsetsPerTrigger``...) to Spark's Kafka source.
    ``"parquet"`` streams new archive files from ``path`` with the Kafka reader's
    columns; ``"text"`` streams JSON lines from ``path`` as a string ``value``.
    """
    reader = spark.readStream.format(format).options(**options)
    if format == "kafka":
        return reader.load()
    if format == "parquet":
        return reader.schema(MESSAGE_SCHEMA).load(path)
    if format == "text":
        return reader.load(path)
    raise ValueError(f"unsupported topic format: {format}")


def to_messages(posts: DataFrame) -> DataFrame:
    """Keyless messages in the producer's shape: ``key`` NULL, ``value`` one JSON object per row."""
    return posts.select(F.lit(None).cast("binary").alias("key"), encode_post(*POST_FIELDS).alias("value"))


def write_messages(posts: DataFrame, format: str = "kafka", path: str | None = None,
                   **options: str) -> DataStreamWriter | None:
    """Publish posts as keyless JSON messages.

    A batch frame is written at once: to Kafka with the options (``topic``,
    ``kafka.bootstrap.servers``...), or as text lines below ``path``.  A streaming frame
    returns the configured writer for the caller to start.
    """
    messages = to_messages(posts)
    if format == "text":
        messages = messages.select("value")
    if posts.isStreaming:
        writer = messages.writeStream.format(format).options(**options)
        return writer.option("path", path) if path else writer
    writer = messages.write.format(format).options(**options)
    if format == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)
    return None
