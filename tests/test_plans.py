"""Physical plans: filters reach the scan, scans read only what they need, no Python runs."""

from __future__ import annotations

import pytest

from postpulse.plans import event_reports, summary_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_reaches_scan(spark, data_root):
    text = plan(event_reports.community_activity(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(event_timestamp)]" in text
    assert "ReadSchema: struct<subreddit:string,event_timestamp:timestamp>" in text


def test_feed_is_a_top_k(spark, data_root):
    assert "TakeOrderedAndProject" in plan(event_reports.recent_posts(spark, f"{data_root}/sf0.001"))


def test_rank_filter_limits_each_task(spark, data_root):
    text = plan(event_reports.recent_posts_per_community(spark, f"{data_root}/sf0.001"))
    assert text.count("WindowGroupLimit") >= 2


def test_distinct_counts_do_not_expand(spark, data_root):
    assert "Expand" not in plan(event_reports.daily_post_metrics(spark, f"{data_root}/sf0.001"))


def test_gap_report_reads_two_columns_of_each_table(spark, data_root):
    text = plan(summary_jobs.window_gap_report(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<subreddit:string,event_timestamp:timestamp>" in text
    assert "ReadSchema: struct<window_start:timestamp,subreddit:string>" in text
    assert "PushedFilters: [IsNotNull(event_timestamp)]" in text


def test_co_mentions_read_flags_and_aggregate_once(spark, data_root):
    text = plan(event_reports.keyword_co_mentions(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<subreddit:string,mentions_kafka:int,mentions_spark:int,mentions_python:int," in text
    assert "text" not in text.split("ReadSchema:")[1].split(">")[0]
    assert text.count("HashAggregate") == 2 and text.count("Exchange") == 1
