"""Jobs over the stored summary ``window_summary`` and the update log ``summary_updates``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import summary
from postpulse.operators.parse import parse_posts as parse
from postpulse.operators.windows import window_counts
from postpulse.plans.common import open_tables, output_dir
from postpulse.sources.stores import DailySummaryTable


def resolve_summary_updates(spark: SparkSession, tables: str) -> DataFrame:
    """The current count of every window and community according to the update log."""
    return summary.resolve_updates(open_tables(spark, tables, "summary_updates"))


def merge_summary_updates(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """The summary table after merging the pending update log, newest batch winning per key.

    ``target`` is the folder of a lasting summary table, filled from the stored summary on its first
    use; without it the job starts a new table.  A merge rewrites only the days the log
    touches and skips keys already holding as new a batch, so running it again changes nothing.
    """
    table = DailySummaryTable(target or f"{output_dir(spark, 'summary-merge')}/summary")
    updates = open_tables(spark, tables, "summary_updates")
    if not target or not table.exists(spark):
        table.load(open_tables(spark, tables, "window_summary"))
    table.merge(updates)
    return table.read(spark)


def _rewritten(spark: SparkSession, tables: str, target: str | None, name: str, more: DataFrame | None = None) -> DataFrame:
    """The summary with the rows of ``more``, one row per key, in place at ``target`` or as a new table."""
    table = DailySummaryTable(target or f"{output_dir(spark, name)}/summary")
    lasting = bool(target) and table.exists(spark)
    rows = table.stored(spark) if lasting else open_tables(spark, tables, "window_summary")
    if more is not None:
        rows = rows.unionByName(more, allowMissingColumns=True)
    (table.replace if lasting else table.load)(summary.compact_summary(rows))
    return table.read(spark)


def summary_compaction(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """The summary collapsed to one row per key, in place at ``target`` or written as a new table."""
    return _rewritten(spark, tables, target, "summary-compact")


def repair_summary(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """The summary after an outage: missing windows added and too low counts raised, from the event table.

    Each key keeps the larger of its stored count and a recount, in one row, so a second
    repair changes nothing.  A lasting table at ``target`` is repaired in place.
    """
    recount = window_counts(open_tables(spark, tables, "post_events"))
    return _rewritten(spark, tables, target, "summary-repair", recount)


def busiest_windows(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 busiest one-minute windows of the stored summary."""
    return summary.busiest_windows(open_tables(spark, tables, "window_summary"), n=20)


def community_peak_minutes(spark: SparkSession, tables: str) -> DataFrame:
    """Each community's busiest minute and its total counted posts."""
    return summary.peak_minutes(open_tables(spark, tables, "window_summary"))


def summary_daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    """The minute summary rolled up to days per community."""
    return summary.daily_totals(open_tables(spark, tables, "window_summary"))


def count_regressions(spark: SparkSession, tables: str) -> DataFrame:
    """Keys whose running total fell between micro-batches."""
    return summary.count_regressions(open_tables(spark, tables, "summary_updates"))


def replayed_update_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Micro-batches delivered more than once to the update log."""
    return summary.replayed_batches(open_tables(spark, tables, "summary_updates"))


def summary_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Keys whose stored summary count differs from a recount of the event table."""
    recount = window_counts(open_tables(spark, tables, "post_events"))
    return summary.reconcile(open_tables(spark, tables, "window_summary"), recount)


def window_gap_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stretches of minutes the summary lacks although the event table has posts in them.

    A stalled or failed summary stream shows up as one run per community and outage.
    """
    recount = window_counts(open_tables(spark, tables, "post_events"))
    return summary.gaps(open_tables(spark, tables, "window_summary"), recount)


def summary_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """Per community, how far the stored summary trails the newest message on the topic."""
    arrivals = parse(open_tables(spark, tables, "post_messages"), keep=("timestamp",), fields=("subreddit",))
    return summary.freshness(open_tables(spark, tables, "window_summary"), arrivals)
