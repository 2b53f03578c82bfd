"""Unique posts, retry pairs, sessions and complete counts of a stream against plain Python recounts.

The messages are made up: posts sent again after seconds, minutes or an hour, late and unreadable ones.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from postpulse.plans import stream_jobs
from postpulse.schema import MESSAGE_SCHEMA
from postpulse.streaming import copies, folds

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
ONE_FILE = {"maxFilesPerTrigger": "1"}


def _messages(seed: int, count: int = 400) -> list[dict]:
    """Messages in broker-time order over half a day."""
    pick, sent, now = random.Random(seed), [], 0.0
    for k in range(count):
        now += pick.choice([0, 1, 5, 60, 300])
        if sent and pick.random() < .4:
            again = dict(pick.choice(sent[-25:]))
            if pick.random() < .2:
                again["text"] = "other words"
        else:
            late = pick.choice([0, 0, 0, 90, 900, 4000])
            again = {"id": pick.choice([f"post-{k}", f"post-{k}", None]), "subreddit": pick.choice(["a", "A", None, "hot", "hot"]),
                     "text": pick.choice(["x", "", None]), "created_at": (START + dt.timedelta(seconds=now - late)).isoformat()}
            if pick.random() < .05:
                again["created_at"] = "yesterday"
        sent.append(dict(again))
        sent[-1]["at"], sent[-1]["partition"], sent[-1]["offset"] = now, k % 2, 100 + k
    return sent


def _write(spark, folder: str, messages: list[dict], first: int, files: int) -> None:
    size = -(-len(messages) // files)
    for n in range(files):
        rows = [(None, json.dumps({f: m[f] for f in ("created_at", "id", "subreddit", "text")}, indent=m["offset"] % 2).encode(), "posts",
                 m["partition"], m["offset"], START + dt.timedelta(seconds=m["at"]), 0) for m in messages[n * size:(n + 1) * size]]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/slice={first + n:04d}")


def _stream(spark, scratch: str, messages: list[dict], job):
    """The job's result after two runs: one over the first half, one that resumes with the rest."""
    half = len(messages) // 2
    _write(spark, f"{scratch}/topic", messages[:half], 0, 3)
    job(spark, f"{scratch}/topic", f"{scratch}/work", **ONE_FILE)
    _write(spark, f"{scratch}/topic", messages[half:], 3, 2)
    return job(spark, f"{scratch}/topic", f"{scratch}/work", **ONE_FILE)


def _event_us(message: dict) -> int | None:
    text = message["created_at"]
    return None if text == "yesterday" else round((dt.datetime.fromisoformat(text) - START).total_seconds() * 1_000_000)


def _us(column: str):
    return (F.unix_micros(column) - int(START.timestamp()) * 1_000_000).alias(column)


def test_each_post_is_stored_once(spark, scratch):
    messages = _messages(1)
    # One post sent every 50 minutes for hours: each copy is within an hour of the one before.
    chain = [{**messages[0], "id": "chain", "at": 3000.0 * k, "partition": 0, "offset": 9000 + k} for k in range(8)]
    messages = sorted(messages + chain, key=lambda m: m["at"])
    got = collections.Counter((r.id, r.subreddit, r.text, r.created_at)
                              for r in _stream(spark, scratch, messages, stream_jobs.ingest_unique_posts).collect())
    posts = collections.Counter((m["id"], m["subreddit"], m["text"], m["created_at"]) for m in messages)
    assert got == {post: n if post[0] is None else 1 for post, n in posts.items()}


def test_retries_are_paired_with_first_deliveries(spark, scratch):
    messages = _messages(2)
    first, expected = {}, {}
    for m in sorted(messages, key=lambda m: (m["at"], m["partition"], m["offset"])):
        if m["id"] is None:
            continue
        before = first.get(m["id"])
        if before and m["at"] - before["at"] <= 600:
            expected.pop((before["offset"], None), None)
            expected[before["offset"], m["offset"]] = round((m["at"] - before["at"]) * 1_000_000)
        else:
            first[m["id"]] = m
            expected[m["offset"], None] = None
    rows = _stream(spark, scratch, messages, stream_jobs.retry_pairs_stream).collect()
    assert len(rows) == len(expected) and {(r.first_offset, r.retry_offset): r.delay_us for r in rows} == expected


def test_posts_are_remembered_until_their_time_is_over(spark, scratch):
    first, passed = copies.FirstCopies(f"{scratch}/seen", remember_us=100), {}
    write = lambda posts, number: passed.update({number: sorted(r.id or "-" for r in posts.collect())})
    for n, batch in enumerate([[("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 4)], [("a", 90), ("c", 110)], [("b", 150), ("a", 220)], [("c", 300)]]):
        rows = spark.createDataFrame([(p, t, p, None, "x", None) for p, t in batch],
                                     "post string, last_us long, id string, subreddit string, text string, created_at string")
        first.pass_on(rows, n, write)
        first.pass_on(rows, n, write)  # a batch that runs again passes the same posts
    assert passed == {0: ["-", "-", "a", "b"], 1: ["c"], 2: ["b"], 3: ["c"]}
    assert sorted(tuple(r) for r in first.seen.newest(spark).collect()) == [("a", 220), ("c", 300)]


def test_first_deliveries_are_released_once(spark, scratch):
    table = copies.RetryTable(f"{scratch}/pairs", within_us=10)
    for n, batch in enumerate([[("a", 1), ("b", 2), ("a", 11), ("a", 12)], [("b", 12), ("c", 13)], [("a", 22), ("d", 40)], [("d", 51)]]):
        rows = spark.createDataFrame([(p, 0, t, t) for p, t in batch], "id string, first_partition int, first_offset long, first_us long")
        table.fold(rows, n)
        table.fold(rows, n)  # a batch that runs again changes nothing
    got = sorted((r.id, r.first_us, r.retry_us or 0) for r in table.read(spark).collect())
    assert got == [("a", 1, 11), ("a", 12, 22), ("b", 2, 12), ("c", 13, 0), ("d", 40, 0), ("d", 51, 0)]
    assert [(r.id, r.first_us) for r in table.waiting.newest(spark).collect()] == [("d", 51)]


def test_sessions_equal_a_recount(spark, scratch):
    messages = _messages(3)
    times = collections.defaultdict(list)
    for m in messages:
        if _event_us(m) is not None:
            times[m["subreddit"]].append(_event_us(m))
    times["hot"] += [10**12, 10**12 + 600_000_000, 10**12 + 1_200_000_001]  # exactly ten minutes apart, then a microsecond more
    messages += [{**messages[0], "subreddit": "hot", "created_at": (START + dt.timedelta(microseconds=t)).isoformat(),
                  "at": 10**6 + k, "offset": 5000 + k} for k, t in enumerate(times["hot"][-3:])]
    expected = collections.Counter()
    for name, all_times in times.items():
        run = []
        for t in sorted(all_times):
            if run and t - run[-1] > 600_000_000:
                expected[name, run[0], run[-1], len(run)] += 1
                run = []
            run.append(t)
        expected[name, run[0], run[-1], len(run)] += 1
    got = _stream(spark, scratch, messages, stream_jobs.community_sessions_stream)
    assert collections.Counter(tuple(r) for r in got.select("subreddit", _us("session_start"), _us("session_end"), "posts").collect()) == expected


def test_old_sessions_are_finished_and_left_alone(spark, scratch):
    table = folds.SessionTable(f"{scratch}/sessions", gap_us=10, open_us=100)
    post = lambda *times: spark.createDataFrame([("a", t) for t in times], "subreddit string, us long").select(
        "subreddit", F.timestamp_micros("us").alias("event_timestamp"))
    for n, batch in enumerate([post(1, 5), post(300), post(4, 205, 211), post(195)]):
        table.fold(batch, n)
        table.fold(batch, n)  # a batch that runs again changes nothing
    rows = table.read(spark).select(F.unix_micros("session_start"), F.unix_micros("session_end"), "posts").collect()
    assert sorted(tuple(r) for r in rows) == [(1, 5, 2), (205, 211, 2), (300, 300, 1)]


def test_late_posts_are_counted_and_set_aside(spark, scratch):
    messages = _messages(4)
    got = {(r.window_start, r.subreddit): r for r in
           _stream(spark, scratch, messages, stream_jobs.complete_summary_stream).select(_us("window_start"), "subreddit", "event_count", "late_count").collect()}
    counts, late_at_most, newest = collections.Counter(), collections.Counter(), 0
    for m in messages:
        if (time := _event_us(m)) is None:
            continue
        window = time // 60_000_000 * 60_000_000
        counts[window, m["subreddit"]] += 1
        late_at_most[window, m["subreddit"]] += window + 60_000_000 <= newest - 120_000_000
        newest = max(newest, time)
    assert {key: r.event_count for key, r in got.items()} == counts
    assert all(r.late_count <= late_at_most[key] for key, r in got.items())
    late = folds.CompleteSummary(f"{scratch}/work/complete_summary").late_posts(spark)
    assert late.count() == sum(r.late_count for r in got.values()) > 0


@pytest.mark.parametrize("job", [stream_jobs.ingest_unique_posts, stream_jobs.retry_pairs_stream,
                                 stream_jobs.community_sessions_stream, stream_jobs.complete_summary_stream])
def test_a_topic_without_messages_gives_an_empty_table(spark, scratch, job):
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{scratch}/topic/slice=0000")
    assert job(spark, f"{scratch}/topic", f"{scratch}/work").count() == 0
