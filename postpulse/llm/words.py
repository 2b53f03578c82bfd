"""Words of a text and hashes of word runs, as column expressions that run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; NULL and blank texts have none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def run_hashes(items: Column, offsets: tuple[int, ...], shortest: int = 0) -> Column:
    """A 64-bit hash, per start, of the items at ``offsets`` from it.

    With ``shortest`` 1, a sequence shorter than one run still gives one hash.
    """
    span = max(offsets) + 1
    return let(items, lambda w: F.slice(
        F.transform(w, lambda _, i: F.xxhash64(*[F.get(w, i + k) for k in offsets])),
        F.lit(1), F.least(F.size(w), F.greatest(F.size(w) - (span - 1), F.lit(shortest)))))
