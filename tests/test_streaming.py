"""Streaming jobs over small topics written batch by batch."""

from __future__ import annotations

import collections
import random
import threading
import time

import pytest
from pyspark.sql import functions as F

from postpulse.operators.windows import window_counts
from postpulse.plans import stream_jobs
from postpulse.schema import SUMMARY_SCHEMA
from postpulse.sources.stores import BatchLog, EventTable, SummaryTable
from postpulse.sources.topic import read_messages
from postpulse.streaming import queries as streams
from tests.streams import post, write_batches

ONE_FILE = {"maxFilesPerTrigger": "1"}


def _as_rows(df, cols=("window_start", "subreddit", "event_count")):
    out = []
    for r in df.select(F.date_format("window_start", "HH:mm").alias("window_start"), *cols[1:]).collect():
        out.append(tuple(r))
    return sorted(out, key=repr)


LATE_BATCHES = [
    [post("10:00:05", "a"), post("10:00:59.999999", "a"), post("10:01:00", "b"), post(None, "a")],
    [post("10:05:30", "a")],
    [post("10:00:10", "a")],
    [post("10:00:20", "a"), post("10:02:10", "b"), post("10:03:10", "a")],
]


def test_watermark_drops_rows_of_closed_windows(spark, scratch):
    write_batches(spark, f"{scratch}/topic", LATE_BATCHES)
    updates = stream_jobs.window_updates_per_batch(spark, f"{scratch}/topic", f"{scratch}/work", **ONE_FILE)
    per_batch = collections.defaultdict(list)
    for r in updates.select("batch_id", F.date_format("window_start", "HH:mm").alias("w"),
                            "subreddit", "event_count").collect():
        per_batch[r.batch_id].append((r.w, r.subreddit, r.event_count))
    assert sorted(per_batch[0]) == [("10:00", "a", 2), ("10:01", "b", 1)]
    assert per_batch[1] == [("10:05", "a", 1)]
    assert per_batch[2] == [("10:00", "a", 3)]
    assert per_batch[3] == [("10:03", "a", 1)]


def test_two_sinks_store_every_row_and_replace_counts(spark, scratch):
    write_batches(spark, f"{scratch}/topic", LATE_BATCHES)
    run = stream_jobs.run_two_sinks(spark, None, f"{scratch}/topic", f"{scratch}/work", **ONE_FILE)
    assert run.events.read(spark).count() == 9
    assert _as_rows(run.summary.read(spark)) == sorted(
        [("10:00", "a", 3), ("10:01", "b", 1), ("10:03", "a", 1), ("10:05", "a", 1)], key=repr)
    counts = {(r.stream, r.batch_id): r.rows for r in run.log.read(spark).collect()}
    assert [counts[("events", b)] for b in range(4)] == [4, 1, 1, 3]
    late = stream_jobs.late_rows_dropped(spark, f"{scratch}/topic", f"{scratch}/late", **ONE_FILE)
    assert sorted(r.event_timestamp.strftime("%H:%M:%S") for r in late.collect()) == ["10:00:20", "10:02:10"]


def test_restart_resumes_from_checkpoint_without_repeats(spark, scratch):
    rng = random.Random(7)
    batches = [[post(f"10:{rng.randrange(60):02d}:{rng.randrange(60):02d}", rng.choice("abc"), ident=f"{b}-{i}")
                for i in range(20)] for b in range(4)]
    write_batches(spark, f"{scratch}/topic", batches[:2])
    table = EventTable(f"{scratch}/events")
    log = BatchLog(f"{scratch}/log")
    checkpoint = f"{scratch}/checkpoint"

    def run_once():
        messages = read_messages(spark, "parquet", path=f"{scratch}/topic", **ONE_FILE)
        streams.await_all([streams.start_events(messages, table, checkpoint, {"availableNow": True}, log)])

    run_once()
    assert table.read(spark).count() == 40
    write_batches(spark, f"{scratch}/topic", batches[2:], start=2)
    run_once()
    ids = [r.id for r in table.read(spark).collect()]
    assert len(ids) == 80 and len(set(ids)) == 80
    batch = table.batches(spark).where("batch = 1").drop("batch")
    replay = spark.createDataFrame(batch.collect(), batch.schema)
    table.append(replay, 1)
    assert table.read(spark).count() == 80


def test_stream_equals_batch_without_late_rows(spark, scratch):
    rng = random.Random(11)
    batches = []
    for b in range(3):
        batches.append([post(f"1{b}:{rng.randrange(60):02d}:{rng.randrange(60):02d}", rng.choice(["a", "b", None]))
                        for _ in range(30)])
    write_batches(spark, f"{scratch}/topic", batches)
    streamed = stream_jobs.window_updates_per_batch(spark, f"{scratch}/topic", f"{scratch}/work", **ONE_FILE)
    final = (streamed.groupBy("window_start", "subreddit").agg(F.max_by("event_count", "batch_id").alias("event_count")))
    messages = spark.read.parquet(f"{scratch}/topic")
    batch = window_counts(streams.timed_posts(messages))
    assert _as_rows(final) == _as_rows(batch)


def test_heavy_hitters_bounds(spark, scratch):
    rng = random.Random(3)
    names = ["hot"] * 300 + [f"mid{i}" for i in range(6) for _ in range(25)] + [f"tail{i}" for i in range(900)]
    rng.shuffle(names)
    batches = [[post("10:00:00", n) for n in names[i:i + 150]] for i in range(0, len(names), 150)]
    batches[2].append(post("10:00:00", None))
    write_batches(spark, f"{scratch}/topic", batches)
    got = {r.subreddit: r.estimated_count for r in
           stream_jobs.approx_top_communities_stream(spark, f"{scratch}/topic", f"{scratch}/work", k=40,
                                                     **ONE_FILE).collect()}
    exact = collections.Counter(names + [None])
    n = sum(exact.values())
    # With k = 40 counters the bound is n / 41; the report uses the 0.75% share.
    for name, f in exact.items():
        if name in got:
            assert f - n / 41 <= got[name] <= f
    assert "hot" in got


def test_live_activity_counts_everything(spark, scratch):
    # Made-up posts; b"junk" stands for an unreadable payload.
    batches = [[post("10:00:00", "a"), post("09:00:00", "b"), post(None, "a")], [post("08:00:00", "a")],
               [post("10:00:00", None), b"junk"]]
    write_batches(spark, f"{scratch}/topic", batches)
    got = {r.subreddit: r.event_count for r in
           stream_jobs.live_community_activity(spark, f"{scratch}/topic", f"{scratch}/work", **ONE_FILE).collect()}
    assert got == {"a": 2, "b": 1, None: 1}


def test_landing_files_stream_every_line(spark, scratch):
    # Made-up lines, including an empty one and one that is not JSON.
    lines = [post("10:00:00", "a").decode(), "", "nope", post("10:00:01", "b").decode()]
    for i, chunk in enumerate([lines[:2], lines[2:]]):
        spark.createDataFrame([(v,) for v in chunk], "value string").coalesce(1) \
            .write.mode("overwrite").text(f"{scratch}/landing/slice={i:04d}")
    got = stream_jobs.ingest_posts_from_files(spark, f"{scratch}/landing", f"{scratch}/work", **ONE_FILE)
    rows = sorted((r.subreddit or "", r.text_size) for r in got.collect())
    assert rows == [("", "long"), ("", "long"), ("a", "short"), ("b", "short")]


def test_summary_restart_matches_one_run(spark, scratch):
    rng = random.Random(5)
    batches = [[post(f"10:{b * 2 + rng.randrange(3):02d}:{rng.randrange(60):02d}", rng.choice(["a", "b", None]))
                for _ in range(25)] for b in range(4)]
    tables = _empty_tables(spark, scratch)
    write_batches(spark, f"{scratch}/once", batches)
    once = stream_jobs.summary_stream_upsert(spark, tables, f"{scratch}/once", f"{scratch}/work-once", **ONE_FILE)
    write_batches(spark, f"{scratch}/twice", batches[:2])
    stream_jobs.summary_stream_upsert(spark, tables, f"{scratch}/twice", f"{scratch}/work-twice", **ONE_FILE)
    write_batches(spark, f"{scratch}/twice", batches[2:], start=2)
    twice = stream_jobs.summary_stream_upsert(spark, tables, f"{scratch}/twice", f"{scratch}/work-twice", **ONE_FILE)
    assert _as_rows(twice) == _as_rows(once)


def _empty_tables(spark, scratch):
    """A table folder whose stored summary is empty."""
    spark.createDataFrame([], SUMMARY_SCHEMA).write.mode("overwrite").parquet(f"{scratch}/tables/window_summary.parquet")
    return f"{scratch}/tables"


def test_another_checkpoint_cannot_fill_a_store(spark, scratch):
    """Batches restart at 0 with a new checkpoint, so it must not write into a filled store."""
    posts = [('{"id": "1", "subreddit": "a", "text": "x", "created_at": "2024-03-01T10:00:00Z"}',)]
    spark.createDataFrame(posts, "value string").write.text(f"{scratch}/topic")
    messages = spark.readStream.text(f"{scratch}/topic")
    start = {
        "events": lambda c: streams.start_events(messages, EventTable(f"{scratch}/events"), c, {"availableNow": True}),
        "summary": lambda c: streams.start_summary(messages, SummaryTable(f"{scratch}/summary"), c, {"availableNow": True}),
        "activity": lambda c: streams.start_live_activity(messages, f"{scratch}/activity", c, {"availableNow": True}),
        "hitters": lambda c: streams.start_heavy_hitters(messages, streams.HeavyHitters(f"{scratch}/hitters"), c, {"availableNow": True}),
    }
    for name, run in start.items():
        for _ in range(2):
            streams.await_all([run(f"{scratch}/{name}-checkpoint")])
        with pytest.raises(ValueError, match="another checkpoint"):
            run(f"{scratch}/{name}-other")
    assert EventTable(f"{scratch}/events").read(spark).count() == 1


def test_await_either_ignores_earlier_queries(spark, scratch):
    rate = spark.readStream.format("rate").load()
    run = lambda name, **trigger: (rate.writeStream.format("noop").option("checkpointLocation", f"{scratch}/{name}").trigger(**trigger).start())
    streams.await_all([run("done", availableNow=True)])
    endless = [run("one", processingTime="1 second"), run("two", processingTime="1 second")]
    threading.Timer(3, endless[0].stop).start()
    began = time.monotonic()
    streams.await_either(spark, endless)
    assert time.monotonic() - began > 2 and not endless[1].isActive
