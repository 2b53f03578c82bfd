"""Helpers that lay out small topics as folders of files, one file per micro-batch."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from postpulse.schema import MESSAGE_SCHEMA

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def post(time: str | None, key: str | None, text: str = "hello", ident: str | None = None) -> bytes:
    """A made-up post message in the producers' JSON shape."""
    created = None if time is None else f"2024-03-01T{time}+00:00"
    return json.dumps({"id": ident, "subreddit": key, "text": text, "created_at": created}).encode()


def write_batches(spark: SparkSession, folder: str, batches: list[list[bytes | None]], start: int = 0) -> None:
    """Write each batch of payloads as its own file, in order, so they stream one per trigger."""
    offset = 1000 + start * 1000
    for n, payloads in enumerate(batches, start=start):
        rows = []
        for value in payloads:
            offset += 1
            rows.append((None, value, "posts", 0, offset, BASE + dt.timedelta(seconds=offset), 0))
        (spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/slice={n:04d}"))
