"""Topic jobs compared with plain-Python statements of their results."""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import functions as F
from postpulse.plans import event_reports
from tests import expected as plain


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def topic(request, spark, data_root):
    tables = f"{data_root}/{request.param}"
    rows = spark.read.parquet(f"{tables}/post_messages.parquet").select(
        "partition", "offset", F.unix_micros("timestamp").alias("t"), "value", "topic").collect()
    return tables, rows


def test_quantile_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.01"
    events = spark.read.parquet(f"{tables}/post_events.parquet").where(
        "event_timestamp IS NOT NULL AND text_length IS NOT NULL").select("subreddit", "text_length").collect()
    groups = collections.defaultdict(list)
    for r in events:
        groups[r.subreddit].append(r.text_length)
    for r in event_reports.approx_text_length_quantiles(spark, tables).collect():
        values = sorted(groups[r.subreddit])
        n = len(values)
        assert r.n == n
        for q, got in zip((0.25, 0.5, 0.75, 0.99), (r.p25, r.p50, r.p75, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
