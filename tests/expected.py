"""Plain-Python statements of what the topic jobs compute, for row-by-row comparison."""

from __future__ import annotations

import ast
import datetime as dt
import json
import re

FIELDS = ("id", "subreddit", "text", "created_at")
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:T(\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?$")
NOT_KEPT = re.compile(r"[^a-z0-9 \t\n\x0b\f\r]")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def decode(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", errors="replace")


def parse(value: bytes | None) -> tuple:
    text = decode(value)
    if text is None:
        return (None,) * 4
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
        if text.lstrip().startswith("{'"):
            try:
                obj = ast.literal_eval(text)
            except (ValueError, SyntaxError):
                obj = None
    if not isinstance(obj, dict):
        return (None,) * 4

    def field(v):
        if v is None or isinstance(v, str):
            return v
        return json.dumps(v, separators=(",", ":"))
    return tuple(field(obj.get(name)) for name in FIELDS)


def event_us(created: str | None) -> int | None:
    if created is None:
        return None
    m = ISO.match(created)
    if not m:
        return None
    date, hm, sec, zone = m.groups()
    sec = sec or ":00"
    if "." in sec:
        whole, frac = sec.split(".")
        sec = f"{whole}.{frac[:6].ljust(6, '0')}"
    text = f"{date}T{hm or '00:00'}{sec}{'+00:00' if zone in (None, 'Z') else zone}"
    try:
        stamp = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return (stamp - EPOCH) // dt.timedelta(microseconds=1)


def enrich(fields: tuple) -> tuple:
    text, created = fields[2], fields[3]
    length = None if text is None else len(text)
    size = "short" if length is not None and length < 45 else "medium" if length is not None and length <= 55 else "long"
    clean = None if text is None else NOT_KEPT.sub("", text.lower()).strip(" ")
    flags = tuple(1 if clean is not None and word in clean else 0 for word in ("kafka", "spark", "python"))
    us = event_us(created)
    hour = None if us is None else (us // 3_600_000_000) % 24
    return (*fields, length, size, clean, *flags, us, hour)
