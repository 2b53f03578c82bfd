"""Delete passages that an earlier document already has.

Texts are cut into lines: at line breaks and after sentence ends.  A passage is copied if
its lines stand one after another in an earlier document too and have ``MIN_WORDS`` words
together.  To find such passages, every line starts a run of just enough lines after it,
and ends a run of just enough lines before it.  The runs inside a passage cover it from
its first line to its last, however uneven the lines are.  So a line is copied exactly
if one of its runs has an earlier holder, and no two texts need to be compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.storage import discard, stored
from postpulse.llm.words import let

MIN_WORDS = 30
LINE = r"[^.!?\n]*(?:[.!?\n]+[ \t\r\n]*|$)"


def lines_of(text: str) -> list[str]:
    """Lines and sentences of a text with the white space after them; joined they give the text."""
    return [line for line in re.findall(LINE, text) if line]


def runs_of(text: str | None, min_words: int = MIN_WORDS) -> tuple[list[int], list[int], list[int]]:
    """Hash, first line and number of lines of each shortest run of ``min_words`` words from a line on or up to a line.

    Lines without words belong to the line before them, at the start of a text to the first one.
    """
    lines = [" ".join(line.split()) for line in lines_of(text or "")]
    at = [k for k, line in enumerate(lines) if line]
    joined, borders = [lines[k] for k in at], [0, *at[1:], len(lines)]
    sizes = [line.count(" ") + 1 for line in joined]
    spans, near, words = [], -1, 0  # near: the last line from which there are enough words up to this end
    for end, size in enumerate(sizes, 1):
        words, fresh = words + size, near + 1
        while words >= min_words:
            near += 1
            words -= sizes[near]
        spans += [(start, end) for start in range(max(0, min(fresh, near)), near + 1)]
    return ([xxhash.xxh64_intdigest("\n".join(joined[a:b])) - (1 << 63) for a, b in spans],
            [borders[a] for a, _ in spans], [borders[b] - borders[a] for a, b in spans])


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, lines, earlier_ids): the lines each document has in common with earlier ones.

    Only documents with such lines have a row.  NULL and empty texts and those shorter
    than ``min_words`` have none, nor do documents without id, which have no place in the
    order.  ``earlier_ids`` are the first holders of the runs found.
    """
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [runs_of(text, min_words) for text in rows.text]
            yield pd.DataFrame({"doc_id": rows.doc_id, "runs": [r for r, _, _ in found],
                                "starts": [s for _, s, _ in found], "lengths": [n for _, _, n in found]})

    held = stored(docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInPandas(
        runs, "doc_id long, runs array<long>, starts array<int>, lengths array<int>").where("size(runs) > 0"), "runs")
    firsts = (held.select("doc_id", F.explode("runs").alias("run")).groupBy("run")
              .agg(F.min("doc_id").alias("earlier_id"), F.max("doc_id").alias("last_id")).where("earlier_id < last_id").drop("last_id"))
    firsts = stored(firsts, "first-holders")  # apart from the join, so that it can split a run that many documents hold
    places = held.select("doc_id", F.inline(F.arrays_zip("runs", "starts", "lengths")).alias("run", "start", "length"))
    shared = stored(places.join(firsts, "run").where("earlier_id < doc_id").drop("run"), "shared-runs")
    discard(held, firsts)
    lines = F.transform(F.collect_set(F.struct("start", "length")), lambda run: F.sequence(run.start, run.start + run.length - 1))
    return shared.groupBy("doc_id").agg(F.sort_array(F.array_distinct(F.flatten(lines))).alias("lines"),
                                        F.sort_array(F.collect_set("earlier_id")).alias("earlier_ids"))


def without(lines: Column, places: Column) -> Column:
    """``lines`` without those at the sorted ``places``: the stretches between them, in time linear in the lines."""
    def between(items: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(places, lambda k: k + 1))
        ends = F.concat(places, F.array(F.size(items)))
        gaps = F.filter(F.zip_with(starts, ends, lambda a, b: F.struct((a + 1).alias("first"), (b - a).alias("size"))), lambda gap: gap.size > 0)
        return F.flatten(F.transform(gaps, lambda gap: F.slice(items, gap.first, gap.size)))
    return let(lines, between)


def _edited(docs: DataFrame, min_words: int) -> DataFrame:
    """``docs`` with the remaining ``text``, and the deleted lines and their first holders as ``_copied``."""
    found = repeated_passages(docs, min_words).select(
        F.col("doc_id").alias("_later"), F.struct("lines", "earlier_ids").alias("_copied"))
    joined = docs.join(found, docs.doc_id == found._later, "left").drop("_later")
    lines = F.regexp_extract_all("text", F.lit(LINE), 0)
    kept = F.array_join(without(lines, F.col("_copied.lines")), "")
    return joined.withColumn("text", F.when(F.col("_copied").isNull(), F.col("text")).otherwise(F.rtrim(kept)))


def delete_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` as :func:`deduplicate_lines` leaves them, with their own columns only."""
    return _edited(docs, min_words).select(*docs.columns)


def deduplicate_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages deleted from ``text``, plus ``removed_lines`` and ``earlier_ids``.

    Every document stays, unchanged unless it holds a passage of at least ``min_words``
    words from a document with a smaller ``doc_id``; a full copy keeps an empty text.  The
    first holder of a passage keeps it.  ``removed_lines`` is 0 and ``earlier_ids`` empty for
    unchanged documents; own columns of these names are replaced.  NULL texts stay NULL.
    """
    docs = docs.drop("removed_lines", "earlier_ids")
    return _edited(docs, min_words).select(
        *docs.columns, F.coalesce(F.size("_copied.lines"), F.lit(0)).alias("removed_lines"),
        F.coalesce("_copied.earlier_ids", F.array().cast("array<bigint>")).alias("earlier_ids"))
