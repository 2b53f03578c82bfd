"""Event-time columns.

Minutes, hours and days are computed from epoch microseconds, so results do not depend
on the session time zone; all of them are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60 * 1_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

# Accepted post times: a bare date, or a date and time with optional seconds, fraction
# of any length and offset (Z, +HH:MM or +HH); no offset means UTC.  Each step below rewrites one
# shortened form towards date, 'T', time with seconds, and explicit zone; the last
# step empties anything that is still not in that form.
_COMPLETIONS = (
    (r"^(\d{4}-\d{2}-\d{2})\z", "$1T00:00:00Z"),
    (r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?[+-]\d{2})\z", "$1:00"),
    (r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?\z", "$1:00$2"),
    (r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{9})\d+", "$1"),
    (r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)\z", "$1Z"),
    (r"(?s)^(?!\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?(?:Z|[+-]\d{2}:\d{2})\z).*", ""),
)


def _canonical_time(created_at: Column) -> Column:
    """The accepted forms as date, 'T', time with seconds and zone; anything else empty.

    Every step reads the previous one once, so the text is read once however often
    Spark copies the expression into a pushed-down filter.
    """
    text = created_at
    for pattern, replacement in _COMPLETIONS:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def event_time(created_at: Column, strict: bool = False) -> Column:
    """The instant ``created_at`` names, as a timestamp.

    Missing or unreadable text gives NULL; with ``strict`` an unreadable non-NULL value
    raises an error that fails the job instead.
    """
    parsed = F.try_to_timestamp(_canonical_time(created_at))
    if not strict:
        return parsed
    return F.when(created_at.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unreadable created_at: "), created_at))
                  .cast("timestamp")).otherwise(parsed)


def micros(ts: Column) -> Column:
    """Microseconds since the epoch."""
    return F.unix_micros(ts)


def event_hour(ts: Column) -> Column:
    """Hour of the UTC day, 0 to 23; NULL with the timestamp."""
    return F.pmod(F.floor(micros(ts) / F.lit(HOUR_US)), F.lit(24)).cast("int")


def _floor_to(ts: Column, unit_us: int) -> Column:
    return F.timestamp_micros(F.floor(micros(ts) / F.lit(unit_us)) * F.lit(unit_us))


def minute_start(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return _floor_to(ts, MINUTE_US)


def minute_end(ts: Column) -> Column:
    """Exclusive end of the UTC minute holding ``ts``."""
    return F.timestamp_micros((F.floor(micros(ts) / F.lit(MINUTE_US)) + 1) * F.lit(MINUTE_US))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return _floor_to(ts, HOUR_US)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(DAY_US)).cast("int"))


def iso_timestamp(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffff+00:00`` in UTC, always six fraction digits.

    The wall-clock fields are taken from the UTC day and the microseconds within it, so
    the text is the same under any session time zone.
    """
    us = micros(ts)
    day = F.date_from_unix_date(F.floor(us / F.lit(DAY_US)).cast("int"))
    of_day = F.pmod(us, F.lit(DAY_US))
    hh = F.floor(of_day / F.lit(HOUR_US))
    mm = F.floor(F.pmod(of_day, F.lit(HOUR_US)) / F.lit(MINUTE_US))
    ss = F.floor(F.pmod(of_day, F.lit(MINUTE_US)) / F.lit(1_000_000))
    frac = F.pmod(of_day, F.lit(1_000_000))
    return F.when(ts.isNotNull(), F.concat(
        F.date_format(day, "yyyy-MM-dd"), F.lit("T"),
        F.lpad(hh.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(mm.cast("string"), 2, "0"), F.lit(":"),
        F.lpad(ss.cast("string"), 2, "0"), F.lit("."),
        F.lpad(frac.cast("string"), 6, "0"), F.lit("+00:00"),
    ))


def mean_one_decimal(total: Column, n: Column) -> Column:
    """Mean of non-negative integers rounded once to one decimal, halves away from zero.

    Computes floor((20 * total + n) / (2 * n)) / 10 with an exact integer division (the
    remainder is taken off first), so no binary fraction is rounded on the way; NULL
    when ``n`` is 0.
    """
    a = F.lit(20) * total.cast("long") + n.cast("long")
    b = F.lit(2) * n.cast("long")
    tenths = ((a - F.pmod(a, b)) / b).cast("long")
    return F.when(n > 0, tenths / F.lit(10.0))
