"""Derived columns of a post."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import KEYWORDS, MEDIUM_MAX, SHORT_BELOW, clean_text, keyword_flags, text_length, text_size
from postpulse.functions.times import event_hour, event_time


def with_event_time(posts: DataFrame, time: str = "created_at") -> DataFrame:
    """``posts`` and their ``event_timestamp``.

    The time is spread by ``inline``, so a later filter or window on it does not read the text again.
    """
    return posts.select("*", F.inline(F.array(F.struct(event_time(F.col(time)).alias("event_timestamp")))))


def enrich(posts: DataFrame, text: str = "text", time: str = "created_at",
           keywords: Sequence[str] = KEYWORDS, short_below: int = SHORT_BELOW,
           medium_max: int = MEDIUM_MAX, strict: bool = False) -> DataFrame:
    """Keep every input column and append the eight derived columns in table order.

    text_length, text_size, clean_text, one mentions_<keyword> flag per keyword,
    event_timestamp and event_hour.  The flags read the clean_text column, so the
    regular expression runs once per row.  With ``strict`` an unreadable time fails
    the job instead of giving NULL.
    """
    first = posts.withColumns({
        "text_length": text_length(F.col(text)),
        "clean_text": clean_text(F.col(text)),
        "event_timestamp": event_time(F.col(time), strict=strict),
    })
    flags = keyword_flags(F.col("clean_text"), keywords)
    second = first.withColumns({
        "text_size": text_size(F.col("text_length"), short_below, medium_max),
        **flags,
        "event_hour": event_hour(F.col("event_timestamp")),
    })
    derived = ["text_length", "text_size", "clean_text", *flags, "event_timestamp", "event_hour"]
    return second.select(*[c for c in posts.columns], *derived)
