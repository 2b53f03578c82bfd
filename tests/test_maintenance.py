"""Maintenance jobs: compaction keeps every row; freshness lines up both sides."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postpulse.operators.audits import compacted
from postpulse.operators.summary import freshness
from postpulse.plans import event_reports, summary_jobs
from postpulse.sources.stores import DailySummaryTable
from tests.compare import assert_same_rows, spark_rows


def test_compaction_keeps_rows(spark, data_root):
    tables = f"{data_root}/odd"
    before = spark.read.parquet(f"{tables}/post_events.parquet")
    after = event_reports.event_table_compaction(spark, tables)
    assert_same_rows(spark_rows(after), spark_rows(before))


def test_compacted_partitions_cover_separate_times(spark):
    rows = spark.range(5000).selectExpr("if(id % 50 = 0, NULL, timestamp_seconds((id * 7919) % 5000)) AS event_timestamp")
    parts = compacted(rows).groupBy(F.spark_partition_id().alias("p")).agg(
        F.min("event_timestamp").alias("low"), F.max("event_timestamp").alias("high"), F.count("*").alias("n")).orderBy("p").collect()
    times = [(r.low, r.high) for r in parts if r.low]
    assert sum(r.n for r in parts) == 5000 and all(a[1] <= b[0] for a, b in zip(times, times[1:]))


def test_loading_replaces_every_day(spark, scratch):
    day = lambda n: spark.sql(f"SELECT timestamp'2024-03-0{n} 10:00:00' AS window_start, timestamp'2024-03-0{n} 10:01:00' AS window_end, "
                              f"'a' AS subreddit, {n}L AS event_count")
    table = DailySummaryTable(f"{scratch}/summary")
    table.load(day(1).union(day(2)))
    table.load(day(2))
    assert [r.event_count for r in table.read(spark).collect()] == [2]


def test_freshness_full_outer_by_community(spark):
    utc = dt.timezone.utc
    summary = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1, 10, 0, tzinfo=utc), dt.datetime(2024, 3, 1, 10, 1, tzinfo=utc), "a", 1),
         (dt.datetime(2024, 3, 1, 10, 5, tzinfo=utc), dt.datetime(2024, 3, 1, 10, 6, tzinfo=utc), None, 2),
         (dt.datetime(2024, 3, 1, 9, 0, tzinfo=utc), dt.datetime(2024, 3, 1, 9, 1, tzinfo=utc), "gone", 1)],
        "window_start timestamp, window_end timestamp, subreddit string, event_count long")
    arrivals = spark.createDataFrame(
        [("a", dt.datetime(2024, 3, 1, 10, 3, tzinfo=utc)), (None, dt.datetime(2024, 3, 1, 10, 6, tzinfo=utc)),
         ("new", dt.datetime(2024, 3, 1, 11, 0, tzinfo=utc))], "subreddit string, timestamp timestamp")
    got = {r.subreddit: r.lag_seconds for r in freshness(summary, arrivals).collect()}
    assert got == {"a": 120.0, None: 0.0, "gone": None, "new": None}


def test_a_lasting_summary_is_merged_compacted_and_repaired_in_place(spark, data_root, scratch):
    tables, target = f"{data_root}/odd", f"{scratch}/summary"
    first = spark_rows(summary_jobs.merge_summary_updates(spark, tables, target))
    assert_same_rows(first, spark_rows(summary_jobs.merge_summary_updates(spark, tables)))
    merged = DailySummaryTable(target).stored(spark)
    assert merged.where("last_batch_id IS NOT NULL").count() > 0
    summary_jobs.merge_summary_updates(spark, tables, target)
    assert_same_rows(spark_rows(DailySummaryTable(target).read(spark)), first)
    compacted_rows = spark_rows(summary_jobs.summary_compaction(spark, tables, target))
    largest = {}
    for start, end, name, count in first:
        largest[start, name] = max(count, largest.get((start, name), 0))
    assert {(start, name): count for start, _, name, count in compacted_rows} == largest and len(compacted_rows) == len(largest)
    summary_jobs.merge_summary_updates(spark, tables, target)  # applied batches stay applied after a rewrite
    assert_same_rows(spark_rows(DailySummaryTable(target).read(spark)), compacted_rows)
    repaired = spark_rows(summary_jobs.repair_summary(spark, tables, target))
    assert len(repaired) > len(compacted_rows)
    assert_same_rows(spark_rows(summary_jobs.repair_summary(spark, tables, target)), repaired)
