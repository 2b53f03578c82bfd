"""Checks over the stored event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.times import iso_timestamp
from postpulse.operators.enrich import enrich
from postpulse.schema import DERIVED_FIELDS, EVENT_COLUMNS, POST_FIELDS


def duplicate_ids(events: DataFrame) -> DataFrame:
    """Post ids held by two or more rows: ``copies`` rows, ``variants`` distinct rows among them.

    Repeated ids are found first from the id column alone; only their rows are then
    grouped by all twelve columns, so whole rows are shuffled only for the few copies.
    """
    with_id = events.where(F.col("id").isNotNull())
    repeated = with_id.groupBy("id").agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") >= 2)
    rows = (with_id.join(repeated.select("id"), "id", "left_semi")
            .groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_n")))
    return (rows.groupBy("id").agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("variants"))
            .where(F.col("copies") >= 2))


def derived_mismatches(events: DataFrame) -> DataFrame:
    """Rows whose stored derived columns differ from a recomputation, NULL equal to NULL.

    ``mismatched`` lists the differing columns in table order, joined by commas.
    """
    stored = events.select(*POST_FIELDS, *[F.col(c).alias(f"_stored_{c}") for c in DERIVED_FIELDS])
    fresh = enrich(stored)
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_stored_{c}")), F.lit(c)) for c in DERIVED_FIELDS]
    # Spread by inline, so that the filter does not repeat every derivation.
    mismatched = F.inline(F.array(F.struct(F.concat_ws(",", *differs).alias("mismatched"))))
    return (fresh.select("id", "text", "created_at", mismatched)
            .where(F.col("mismatched") != ""))


def normalized_times(events: DataFrame) -> DataFrame:
    """``id``, ``created_at`` and the event time rewritten as UTC ISO-8601 with microseconds."""
    return events.select("id", "created_at", iso_timestamp(F.col("event_timestamp")).alias("event_time_iso"))


def compacted(events: DataFrame, time: str = "event_timestamp") -> DataFrame:
    """The same rows, laid out for fast scans: each partition covers its own range of event time.

    Rows are dealt by time, NULL times last, and sorted within each partition, so every
    file and row group spans little time and a time filter skips most of them.
    """
    order = F.col(time).asc_nulls_last()
    return events.repartitionByRange(order).sortWithinPartitions(order)
