"""Text-derived columns: length, size class, cleaned text and keyword flags."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tracked keywords; each gives a flag column named mentions_<keyword>.
KEYWORDS = ("kafka", "spark", "python")

# Size classes: below 45 code points is short, 45 to 55 is medium, anything else long.
SHORT_BELOW = 45
MEDIUM_MAX = 55

# Everything but lower-case ASCII letters, digits and the six white-space characters
# space, tab, newline, vertical tab, form feed and carriage return.
NOT_KEPT = r"[^a-z0-9 \t\n\x0B\f\r]+"


def text_length(text: Column) -> Column:
    """Number of code points (an emoji counts one); NULL for NULL text."""
    return F.length(text)


def text_size(length: Column, short_below: int = SHORT_BELOW, medium_max: int = MEDIUM_MAX) -> Column:
    """'short', 'medium' or 'long'.  A NULL length fails both tests and is 'long'."""
    return (F.when(length < short_below, F.lit("short"))
            .when(length <= medium_max, F.lit("medium"))
            .otherwise(F.lit("long")))


def clean_text(text: Column) -> Column:
    """Lower-case, delete every character but a-z, 0-9 and white space, trim outer spaces.

    Punctuation and accented letters disappear ('Py-Spark' gives 'pyspark', 'Café' gives
    'caf'); inner white space is kept and only U+0020 is trimmed from the ends.
    """
    return F.trim(F.regexp_replace(F.lower(text), NOT_KEPT, ""))


def keyword_flag(clean: Column, word: str) -> Column:
    """1 when the cleaned text contains ``word`` anywhere, else 0 (also for NULL text)."""
    return F.when(clean.contains(word), F.lit(1)).otherwise(F.lit(0))


def keyword_flags(clean: Column, keywords: Iterable[str] = KEYWORDS) -> dict[str, Column]:
    """``mentions_<word>`` flag columns for every keyword, in the given order."""
    return {f"mentions_{word}": keyword_flag(clean, word) for word in keywords}
