"""Column functions on hand-written edge cases: text, payloads and times."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postpulse.functions import iso_timestamp, mean_one_decimal
from postpulse.operators.enrich import enrich
from postpulse.operators.parse import is_bad, parse_posts

# Text, length, size, (kafka, spark, python) flags and cleaned text.
TEXT_CASES = [
    ("A PYTHON ate 3 eggs!", 20, "short", (0, 0, 1), "a python ate 3 eggs"),
    ("kafka, " * 7, 49, "medium", (1, 0, 0), ("kafka " * 7).strip()),
    (None, None, "long", (0, 0, 0), None),
    ("", 0, "short", (0, 0, 0), ""),
    ("Py-Spark", 8, "short", (0, 1, 0), "pyspark"),
    ("Sparkling, Kafkaesque, Pythonic", 31, "short", (1, 1, 1), "sparkling kafkaesque pythonic"),
    ("s.p.a.r.k", 9, "short", (0, 1, 0), "spark"),
    ("spa rk", 6, "short", (0, 0, 0), "spa rk"),
    (" a - b_2 ", 9, "short", (0, 0, 0), "a  b2"),
    ("\tHi!\n", 5, "short", (0, 0, 0), "\thi\n"),
    ("Café 😀", 6, "short", (0, 0, 0), "caf"),
    ("x" * 44, 44, "short", (0, 0, 0), "x" * 44),
    ("x" * 45, 45, "medium", (0, 0, 0), "x" * 45),
    ("x" * 55, 55, "medium", (0, 0, 0), "x" * 55),
    ("x" * 56, 56, "long", (0, 0, 0), "x" * 56),
]


def test_text_columns(spark):
    df = spark.createDataFrame([(t, "2024-03-01") for t, *_ in TEXT_CASES], "text string, created_at string")
    rows = enrich(df).collect()
    for row, (text, length, size, flags, clean) in zip(rows, TEXT_CASES):
        assert row.text == text
        assert row.text_length == length
        assert row.text_size == size
        assert (row.mentions_kafka, row.mentions_spark, row.mentions_python) == flags
        assert row.clean_text == clean


# Payload and the four fields it must give.  The payloads, broken ones included, are made
# up for the test.
PAYLOAD_CASES = [
    (None, (None, None, None, None)),
    (b"", (None, None, None, None)),
    (b"nope", (None, None, None, None)),
    (b'{"id":"x","text":', (None, None, None, None)),
    (b'[{"id":"x"}]', (None, None, None, None)),
    (b"null", (None, None, None, None)),
    (b"{}", (None, None, None, None)),
    (b'{"id":"x"} y', (None, None, None, None)),
    (b'{"id":"x"}}', (None, None, None, None)),
    (b'{"id":"x"}{"id":"y"}', (None, None, None, None)),
    (b'{"id":"x"', (None, None, None, None)),
    (b' {"id":"x"} \n', ("x", None, None, None)),
    (b'{"ID":"x"}', (None, None, None, None)),
    (b'{"id":"x","extra":1}', ("x", None, None, None)),
    (b"{'id':'x'}", ("x", None, None, None)),
    (b'{"id":7,"text":{"n": 1}}', ("7", None, '{"n":1}', None)),
    (b'{"id":"1","id":"2"}', ("2", None, None, None)),
    (b'{"id": "a\\u00e9", "text": " two  spaces\\ttab "}', ("aé", None, " two  spaces\ttab ", None)),
    (b'{"id": "x", "text": "cut \xff\xfe"}', ("x", None, "cut ��", None)),
]


def test_parse_keeps_one_row_per_message(spark):
    df = spark.createDataFrame([(v,) for v, _ in PAYLOAD_CASES], "value binary")
    rows = parse_posts(df).collect()
    assert len(rows) == len(PAYLOAD_CASES)
    for row, (_, fields) in zip(rows, PAYLOAD_CASES):
        assert tuple(row) == fields


def test_bad_flag(spark):
    df = spark.createDataFrame([(b"{}",), (b'{"text":"x"}',), (None,)], "value binary")
    assert [r[0] for r in parse_posts(df).select(is_bad()).collect()] == [True, False, True]


UTC = dt.timezone.utc
TIME_CASES = [
    ("2024-03-01T10:00:00.123456+00:00", dt.datetime(2024, 3, 1, 10, 0, 0, 123456, UTC), 10),
    ("2024-03-01T10:00:00+00:00", dt.datetime(2024, 3, 1, 10, tzinfo=UTC), 10),
    ("2024-03-01T10:00:00Z", dt.datetime(2024, 3, 1, 10, tzinfo=UTC), 10),
    ("2024-03-01T10:00:00.123Z", dt.datetime(2024, 3, 1, 10, 0, 0, 123000, UTC), 10),
    ("2024-03-01T01:30:00+05:30", dt.datetime(2024, 2, 29, 20, tzinfo=UTC), 20),
    ("2024-03-01T10:00:00.5-04:00", dt.datetime(2024, 3, 1, 14, 0, 0, 500000, UTC), 14),
    ("2024-03-01T10:00", dt.datetime(2024, 3, 1, 10, tzinfo=UTC), 10),
    ("2024-03-01", dt.datetime(2024, 3, 1, tzinfo=UTC), 0),
    ("junk", None, None),
    ("N/A", None, None),
    ("", None, None),
    ("2026/06/01 10:00", None, None),
    ("01-06-2026", None, None),
    ("2024", None, None),
    ("2024-13-01", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_event_time_and_hour(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("t", c) for c, *_ in TIME_CASES], "text string, created_at string")
        rows = enrich(df).select(F.unix_micros("event_timestamp").alias("us"), "event_hour").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for row, (text, expected, hour) in zip(rows, TIME_CASES):
        want = None if expected is None else int(expected.timestamp() * 1_000_000)
        assert (row.us, row.event_hour) == (want, hour), text


def test_strict_time_fails_on_unreadable(spark):
    good = spark.createDataFrame([("t", "2024-03-01"), ("t", None)], "text string, created_at string")
    assert enrich(good, strict=True).count() == 2
    bad = spark.createDataFrame([("t", "junk")], "text string, created_at string")
    with pytest.raises(Exception, match="unreadable created_at"):
        enrich(bad, strict=True).collect()


def test_long_fractions_and_short_offsets_are_read(spark):
    texts = ["2024-03-01T10:00:00.1234567891Z", "2024-03-01T10:00:00+05", "2024-03-01T10:00-04", "2024-03-01T10:00:00.+05", "2024-03-01+05"]
    df = enrich(spark.createDataFrame([("t", t) for t in texts], "text string, created_at string"))
    got = [r.iso for r in df.select(iso_timestamp(F.col("event_timestamp")).alias("iso")).collect()]
    assert got == ["2024-03-01T10:00:00.123456+00:00", "2024-03-01T05:00:00.000000+00:00", "2024-03-01T14:00:00.000000+00:00", None, None]


def test_iso_timestamp_round_trip(spark):
    df = spark.createDataFrame([("2024-03-01T10:00:00+00:00",), ("1969-12-31T23:59:59.999999Z",),
                                ("2026-06-01T01:30:00.000001+05:30",), (None,)], "created_at string")
    df = enrich(df.withColumn("text", F.lit("t")))
    iso = df.select("event_timestamp", iso_timestamp(F.col("event_timestamp")).alias("iso"))
    rows = iso.collect()
    assert [r.iso for r in rows] == ["2024-03-01T10:00:00.000000+00:00", "1969-12-31T23:59:59.999999+00:00",
                                     "2026-05-31T20:00:00.000001+00:00", None]
    back = enrich(iso.select(F.col("iso").alias("created_at"), F.lit("t").alias("text")))
    assert [r.event_timestamp for r in back.collect()] == [r.event_timestamp for r in rows]


@pytest.mark.parametrize("lengths,expected", [
    ([1, 1, 1, 2, None], 1.3), ([1, 2], 1.5), ([0, 0, 0, 1], 0.3), ([23, 0], 11.5),
    ([1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 4], 1.2), ([None], None),
])
def test_mean_rounds_once_half_up(spark, lengths, expected):
    df = spark.createDataFrame([(v,) for v in lengths], "n int")
    got = df.agg(mean_one_decimal(F.sum("n"), F.count("n")).alias("m")).first().m
    assert got == expected
