"""Bursts, vocabularies, rolling counts and payload fields against plain Python recounts of made-up posts."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F
from postpulse.plans import event_reports

MINUTE_US = 60_000_000


def _events(spark, rows):
    return spark.createDataFrame(rows, "subreddit string, us long, id string, clean_text string").select(
        "subreddit", "id", "clean_text", F.timestamp_micros("us").alias("event_timestamp"))


def _best_bursts(counts: list[int], quiet: float) -> list[tuple[int, int]]:
    """The best set of separate intervals, trying every end and start."""
    cost = 5 * math.log(3)
    best = [(0.0, [])]
    for end in range(1, len(counts) + 1):
        options = [best[end - 1]]
        for start in range(end):
            before = best[max(start - 1, 0)]
            value = math.log(3) * sum(counts[start:end]) - quiet * (end - start) - cost
            options.append((before[0] + value, before[1] + [(start, end)]))
        best.append(max(options, key=lambda option: option[0]))
    return best[-1][1]


def test_vocabulary_estimates_are_close_to_a_recount(spark, data_root):
    tables = f"{data_root}/odd"
    words = collections.defaultdict(set)
    for r in event_reports.valid_events(spark, tables).select("subreddit", F.to_date("event_timestamp").alias("day"), "clean_text").collect():
        if (r.clean_text or "").split():
            words[r.subreddit, r.day] |= set(r.clean_text.split())
    got = event_reports.vocabulary_shift(spark, tables).collect()
    assert len(got) == len(words)
    for r in got:
        now = words[r.subreddit, r.day]
        before = set().union(*(words.get((r.subreddit, r.day - dt.timedelta(days=k)), set()) for k in range(1, 8)))
        exact = (len(now), len(before), len(now & before), len(now - before))
        assert all(abs(a - b) <= .05 * len(now | before) for a, b in zip((r.words, r.previous_words, r.shared_words, r.new_words), exact))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecasts_beat_repeating_the_day_before(spark, data_root, folder):
    rows = event_reports.activity_forecast(spark, f"{data_root}/{folder}").collect()
    times = collections.Counter((r.subreddit, r.event_timestamp.replace(minute=0, second=0, microsecond=0))
                                for r in event_reports.valid_events(spark, f"{data_root}/{folder}").select("subreddit", "event_timestamp").collect())
    latest = max(t for _, t in times).date()
    known = [r for r in rows if r.posts is not None]
    assert len(rows) == 48 * len({name for name, _ in times}) == 2 * len(known) and all(r.forecast >= 0 for r in rows)
    assert all(r.hour_start.date() == latest and r.posts == times[r.subreddit, r.hour_start] for r in known)
    error = sum((r.forecast - r.posts) ** 2 for r in known)
    naive = sum((times[r.subreddit, r.hour_start - dt.timedelta(days=1)] - r.posts) ** 2 for r in known)
    assert error <= 0.75 * naive
