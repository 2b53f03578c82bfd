"""One-run dashboard refresh, publishing through the topic writer, and two-query waits."""

from __future__ import annotations

from pyspark.sql import functions as F

from postpulse.operators import reports
from postpulse.operators.parse import parse_posts
from postpulse.plans import event_reports
from postpulse.sources.stores import EventTable
from postpulse.sources.topic import read_messages, write_messages
from postpulse.streaming import queries as streams
from tests.compare import assert_same_rows, spark_rows
from tests.streams import post, write_batches


def test_dashboard_refresh_matches_single_reports(spark, data_root):
    tables = f"{data_root}/sf0.01"
    events = spark.read.parquet(f"{tables}/post_events.parquet")
    combined = event_reports.dashboard_reports(spark, tables)

    def part(name, columns):
        return spark_rows(combined.where(F.col("report") == name).select(*columns))

    assert_same_rows(part("recent_posts", list(reports.FEED_COLUMNS)), spark_rows(reports.recent_events(events)))
    assert_same_rows(part("metrics", ["total_events", "avg_text_length"]), spark_rows(reports.summary_metrics(events)))
    assert_same_rows(part("top_community", ["subreddit", "event_count"]), spark_rows(reports.top_keys(events)))
    assert_same_rows(part("activity", ["subreddit", "event_count"]), spark_rows(reports.activity(events)))


def test_write_messages_to_text_folder(spark, scratch):
    posts = spark.createDataFrame([("1", "a", "tab\there", "2024-03-01"), (None, None, None, None)],
                                  "id string, subreddit string, text string, created_at string")
    write_messages(posts, "text", path=f"{scratch}/out")
    back = parse_posts(spark.read.text(f"{scratch}/out").select(F.col("value").cast("binary").alias("value")))
    assert_same_rows(spark_rows(back), spark_rows(posts))


def test_await_either_stops_the_other_query(spark, scratch):
    write_batches(spark, f"{scratch}/topic", [[post("10:00:00", "a")]])
    messages = read_messages(spark, "parquet", path=f"{scratch}/topic")
    finishing = streams.start_events(messages, EventTable(f"{scratch}/a"), f"{scratch}/cp-a", {"availableNow": True},
                                     name="finishing")
    endless = streams.start_events(messages, EventTable(f"{scratch}/b"), f"{scratch}/cp-b",
                                   {"processingTime": "1 second"}, name="endless")
    streams.await_either(spark, [finishing, endless])
    assert not finishing.isActive and not endless.isActive
    assert EventTable(f"{scratch}/a").read(spark).count() == 1


def test_streaming_publish_round_trip(spark, scratch):
    batches = [[post("10:00:00", "a", text="first\tline")], [post("10:00:01", None, text="zweite Zeile ü")]]
    write_batches(spark, f"{scratch}/topic", batches)
    posts = parse_posts(read_messages(spark, "parquet", path=f"{scratch}/topic", maxFilesPerTrigger="1"))
    writer = write_messages(posts, "text", path=f"{scratch}/published")
    query = writer.option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start()
    query.awaitTermination()
    back = parse_posts(spark.read.text(f"{scratch}/published").select(F.col("value").cast("binary").alias("value")))
    sent = parse_posts(spark.read.parquet(f"{scratch}/topic"))
    assert_same_rows(spark_rows(back), spark_rows(sent))
