"""Reports and repairs recounted row by row in plain Python, apart from the SQL that states their results."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from postpulse.plans import event_reports, summary_jobs
from postpulse.sources.tables import table_path
from tests.compare import assert_same_rows, normal, spark_rows

MINUTE, HOUR, DAY = 60_000_000, 3_600_000_000, 86_400_000_000


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def read(tables: str, name: str) -> list[dict]:
    """A table's rows, with instants as epoch microseconds."""
    return [{k: normal(v) for k, v in row.items()} for row in pq.read_table(table_path(tables, name)).to_pylist()]


def timed(tables: str) -> list[dict]:
    return [r for r in read(tables, "post_events") if r["event_timestamp"] is not None]


def minute_counts(tables: str) -> Counter:
    return Counter((r["event_timestamp"] // MINUTE * MINUTE, r["subreddit"]) for r in timed(tables))


def stored_counts(tables: str) -> dict[tuple, int]:
    counts = {}
    for r in read(tables, "window_summary"):
        key = r["window_start"], r["subreddit"]
        counts[key] = max(counts.get(key, 0), r["event_count"])
    return counts


def test_activity_surges(spark, tables):
    posts = Counter((r["subreddit"], r["event_timestamp"] // HOUR) for r in timed(tables))
    first = min(hour for _, hour in posts)
    expected = []
    for (community, hour), n in posts.items():
        before = sum(posts[community, hour - k] for k in range(1, 25) if (community, hour - k) in posts)
        if hour - first >= 24 and n >= 3 and 24 * n > 3 * before:
            expected.append((hour * HOUR, community, n, before))
    assert_same_rows(spark_rows(event_reports.activity_surges(spark, tables)), expected)


def test_trending_words(spark, tables):
    days = defaultdict(Counter)
    for r in timed(tables):
        if r["clean_text"] is not None:
            days[r["event_timestamp"] // DAY].update({w for w in re.split(r"[ \t\n\v\f\r]+", r["clean_text"]) if w})
    expected = []
    for day in days:
        if day - 1 in days:
            before = days[day - 1]
            ranked = sorted(days[day].items(), key=lambda item: (-Fraction(item[1] + 1, before[item[0]] + 1), -item[1], item[0]))
            expected += [(day, rank, word, n, before[word]) for rank, (word, n) in enumerate(ranked[:20], 1)]
    got = event_reports.trending_words(spark, tables).selectExpr("unix_date(day)", "rank", "word", "posts", "previous_posts")
    assert_same_rows(spark_rows(got), expected)


def test_repair_summary(spark, tables):
    stored, counted = stored_counts(tables), minute_counts(tables)
    expected = [(start, start + MINUTE, community, max(stored.get((start, community), 0), counted[start, community]))
                for start, community in stored.keys() | counted.keys()]
    assert_same_rows(spark_rows(summary_jobs.repair_summary(spark, tables)), expected)


def test_summary_reconcile(spark, tables):
    stored, counted = stored_counts(tables), minute_counts(tables)
    expected = [(*key, stored.get(key), counted.get(key), stored.get(key, 0) - counted.get(key, 0))
                for key in stored.keys() | counted.keys() if stored.get(key, 0) != counted.get(key, 0)]
    assert_same_rows(spark_rows(summary_jobs.summary_reconcile(spark, tables)), expected)


def test_count_regressions(spark, tables):
    updates = defaultdict(list)
    for r in read(tables, "summary_updates"):
        updates[r["window_start"], r["subreddit"]].append((r["batch_id"], r["event_count"]))
    expected = []
    for key, counts in updates.items():
        drops = [batch for batch, n in counts if any(b < batch and m > n for b, m in counts)]
        if drops:
            expected.append((*key, max(n for _, n in counts), max(counts)[1], min(drops)))
    assert_same_rows(spark_rows(summary_jobs.count_regressions(spark, tables)), expected)


def test_replayed_update_batches(spark, tables):
    batches = defaultdict(list)
    for r in read(tables, "summary_updates"):
        batches[r["batch_id"]].append(r)
    expected = []
    for batch, rows in batches.items():
        if max(Counter((r["window_start"], r["subreddit"]) for r in rows).values()) > 1:
            distinct = len({tuple(r.values()) for r in rows})
            expected.append((batch, len(rows), distinct, len(rows) // distinct))
    assert_same_rows(spark_rows(summary_jobs.replayed_update_batches(spark, tables)), expected)


def test_community_peak_minutes(spark, tables):
    communities = defaultdict(list)
    for r in read(tables, "window_summary"):
        if r["subreddit"] is not None:
            communities[r["subreddit"]].append((-r["event_count"], r["window_start"]))
    expected = [(community, min(rows)[1], -min(rows)[0], len(rows), -sum(n for n, _ in rows)) for community, rows in communities.items()]
    assert_same_rows(spark_rows(summary_jobs.community_peak_minutes(spark, tables)), expected)


def test_duplicate_event_rows(spark, tables):
    copies = defaultdict(list)
    for r in read(tables, "post_events"):
        if r["id"] is not None:
            copies[r["id"]].append(tuple(r.values()))
    expected = [(post, len(rows), len(set(rows))) for post, rows in copies.items() if len(rows) > 1]
    assert_same_rows(spark_rows(event_reports.duplicate_event_rows(spark, tables)), expected)


def test_recent_posts_per_community(spark, tables):
    communities = defaultdict(list)
    for r in timed(tables):
        communities[r["subreddit"]].append(r)
    expected = set()
    for community, rows in communities.items():
        rows.sort(key=lambda r: (-r["event_timestamp"], r["id"] is None, r["id"] or ""))
        expected |= {(community, rank, r["event_timestamp"], r["id"]) for rank, r in enumerate(rows[:5], 1)}
    got = event_reports.recent_posts_per_community(spark, tables).select("subreddit", "rank", "event_timestamp", "id")
    assert_same_rows(spark_rows(got), list(expected))
