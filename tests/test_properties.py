"""Properties over generated posts: round trips, idempotence and consistent totals."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions.payload import encode_post
from postpulse.functions.text import clean_text
from postpulse.functions.times import iso_timestamp
from postpulse.operators import reports
from postpulse.operators.enrich import enrich
from postpulse.operators.parse import parse_posts
from postpulse.operators.windows import window_counts

texts = st.one_of(st.none(), st.text(max_size=80), st.sampled_from(["Py-Spark", "KAFKA!", " \tpython\n ", "😀", ""]))
names = st.one_of(st.none(), st.sampled_from(["a", "A", "a ", "b", "ü"]))
stamps = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2030, 1, 1),
                                           timezones=st.just(dt.timezone.utc)))
posts = st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=12)), names, texts, stamps), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = [(i, s, t, None if ts is None else ts.isoformat()) for i, s, t, ts in rows]
    return spark.createDataFrame(data, "id string, subreddit string, text string, created_at string")


@SETTINGS
@given(rows=posts)
def test_encode_then_parse_is_identity(spark, rows):
    df = _frame(spark, rows)
    encoded = df.select(encode_post().cast("binary").alias("value"))
    assert sorted(map(tuple, parse_posts(encoded).collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


@SETTINGS
@given(rows=posts)
def test_cleaning_is_idempotent_and_times_round_trip(spark, rows):
    df = enrich(_frame(spark, rows))
    again = df.select(clean_text(F.col("clean_text")).alias("c2"), "clean_text",
                      iso_timestamp(F.col("event_timestamp")).alias("iso"), "event_timestamp")
    back = enrich(again.select(F.lit("t").alias("text"), F.col("iso").alias("created_at"),
                               F.col("event_timestamp").alias("want")))
    assert all(r.c2 == r.clean_text for r in again.collect())
    assert all(r.event_timestamp == r.want for r in back.collect())


@SETTINGS
@given(rows=posts)
def test_totals_agree(spark, rows):
    events = enrich(_frame(spark, rows))
    total = reports.summary_metrics(events).first().total_events
    assert sum(r.event_count for r in reports.activity(events).collect()) == total
    assert sum(r.event_count for r in window_counts(events).collect()) == total
