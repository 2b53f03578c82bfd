"""Replay-safe Parquet stores for micro-batch output.

Each micro-batch writes its own folder ``batch=<id>`` with overwrite, so a batch that
Spark runs again after a failure replaces its own files instead of adding rows twice.
Existing rows stay in read-only base datasets that are never rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from postpulse.functions.times import utc_date
from postpulse.operators.summary import merge_summary, resolve_updates
from postpulse.session import new_work_dir
from postpulse.sources.folded_log import FOLD, FoldedLog, newest_by_key
from postpulse.schema import EVENT_COLUMNS, EVENT_SCHEMA, SUMMARY_COLUMNS, UPDATE_SCHEMA


def _read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All ``batch=<id>`` folders below ``path`` with their ``batch`` column; empty if none yet."""
    try:
        return spark.read.option("basePath", path).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error) and "UNABLE_TO_INFER_SCHEMA" not in str(error):
            raise
        return spark.createDataFrame([], schema.add(StructField("batch", LongType(), True)))


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    head, *rest = parts
    for part in rest:
        head = head.unionByName(part)
    return head


class EventTable:
    """Append-only event table: base datasets plus one folder per micro-batch."""

    def __init__(self, path: str, base: Sequence[str] = ()):
        self.path = path.rstrip("/")
        self.base = tuple(base)

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch; running the same batch again replaces its rows."""
        batch_df.select(*EVENT_COLUMNS).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def add(self, rows: DataFrame) -> DataFrame:
        """Append rows that come from no stream and return them as stored.

        Their folder gets the next free number below 0, which no micro-batch uses.
        """
        spark = rows.sparkSession
        lowest = self.batches(spark).agg(F.min("batch")).first()[0]
        folder = f"{self.path}/batch={min(lowest or 0, 0) - 1}"
        rows.select(*EVENT_COLUMNS).write.parquet(folder)
        return spark.read.parquet(folder)

    def batches(self, spark: SparkSession) -> DataFrame:
        """Rows written by micro-batches, with the ``batch`` that wrote them."""
        return _read_batches(spark, self.path, StructType(list(EVENT_SCHEMA.fields)))

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole table: base rows and every micro-batch's rows."""
        parts = [spark.read.parquet(p).select(*EVENT_COLUMNS) for p in self.base]
        parts.append(self.batches(spark).select(*EVENT_COLUMNS))
        return _union(parts)


class BatchRows:
    """Append-only rows of one stream, a folder per micro-batch."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch; running the same batch again replaces its rows."""
        batch_df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return _read_batches(spark, self.path, StructType(list(schema.fields))).select(*schema.fieldNames())


class LatestState:
    """What a stream carries from one micro-batch to the next, in two folders written in turn.

    A batch reads what the batch before left and overwrites the older folder, so it can run again
    after a failure and old states don't pile up.
    """

    def __init__(self, path: str, schema: StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The state that batch ``batch_id`` starts from; empty for the first one."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/turn={(batch_id - 1) % 2}")

    def save(self, state: DataFrame, batch_id: int) -> None:
        (state.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .parquet(f"{self.path}/turn={batch_id % 2}"))

    def newest(self, spark: SparkSession) -> DataFrame:
        """The state after the last batch that left any row."""
        both = _read_batches(spark, self.path, StructType([*self.schema.fields, StructField("batch_id", LongType())]))
        last = both.agg(F.max("batch_id")).first()[0]
        return both.where(F.col("batch_id") == F.lit(last)).select(*self.schema.fieldNames())


class SummaryTable:
    """Per-minute counts: a base dataset and the totals that micro-batches emitted.

    Reading resolves the totals newest batch first per key and replaces the base rows of
    every such key, so counts are replaced and never added, and a replayed batch changes
    nothing.  Older batches are folded (see :class:`FoldedLog`) unless ``keep_history`` asks
    for every batch's own totals.
    """

    def __init__(self, path: str, base: Sequence[str] = (), keep_history: bool = False):
        self.path = path.rstrip("/")
        self.base = tuple(base)
        self.log = FoldedLog(f"{self.path}/updates", UPDATE_SCHEMA, ("window_start", "subreddit"), None if keep_history else FOLD)

    def record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log the totals one micro-batch emitted."""
        self.log.record(batch_df, batch_id)

    def updates(self, spark: SparkSession) -> DataFrame:
        """Logged totals with the ``batch_id`` that emitted them: of folded batches only each key's newest."""
        return self.log.read(spark)

    def current(self, spark: SparkSession) -> DataFrame:
        """The newest logged total per key, with ``last_batch_id``."""
        return resolve_updates(self.updates(spark))

    def read(self, spark: SparkSession) -> DataFrame:
        """The summary table: base rows with every logged key replaced by its newest total."""
        base = [spark.read.parquet(p) for p in self.base]
        stored = _union([b.select(*SUMMARY_COLUMNS) for b in base]) if base else \
            spark.createDataFrame([], StructType(list(UPDATE_SCHEMA.fields)[1:]))
        return merge_summary(stored, self.updates(spark)).select(*SUMMARY_COLUMNS)


class LatestByKey:
    """Running values per key, kept as a folded log of what each micro-batch emitted.

    Reading returns every key's value from its newest batch; a replayed batch rewrites
    its own folder and changes nothing.
    """

    def __init__(self, path: str, schema: StructType, keys: Sequence[str]):
        self.log = FoldedLog(path, StructType([StructField("batch_id", LongType(), True), *schema.fields]), keys)
        self.columns = schema.fieldNames()

    def record(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.record(batch_df, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return newest_by_key(self.log.read(spark), self.log.keys).select(*self.columns)


BATCH_LOG_SCHEMA = StructType([
    StructField("stream", StringType(), False),
    StructField("batch_id", LongType(), False),
    StructField("rows", LongType(), False),
])


class BatchLog:
    """Row counts of micro-batches, one small record per stream and batch."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def record(self, spark: SparkSession, stream: str, batch_id: int, rows: int) -> None:
        # One row built from literals in the JVM: no Python rows to serialise per batch.
        record = spark.range(1, numPartitions=1).select(
            F.lit(stream).alias("stream"), F.lit(int(batch_id)).cast("long").alias("batch_id"),
            F.lit(int(rows)).cast("long").alias("rows"))
        record.write.mode("overwrite").parquet(f"{self.path}/{stream}/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        try:
            return (spark.read.option("recursiveFileLookup", "true").parquet(self.path)
                    .select(*BATCH_LOG_SCHEMA.fieldNames()))
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error) and "UNABLE_TO_INFER_SCHEMA" not in str(error):
                raise
            return spark.createDataFrame([], BATCH_LOG_SCHEMA)


class DailySummaryTable:
    """A summary table kept in place, partitioned by the UTC day of ``window_start``.

    Merging an update log rewrites only the days the log touches: the stored rows of
    those days are read through partition pruning, merged, staged below the session's
    checkpoint folder (Spark cannot overwrite a path it is reading), and written back
    with dynamic partition overwrite.  Rows keep ``last_batch_id``, so repeating a merge
    after a failure part-way leaves every day as one complete merge would.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    @staticmethod
    def _with_day(df: DataFrame) -> DataFrame:
        return df.withColumn("day", utc_date(F.col("window_start")))

    def _write(self, df: DataFrame, days: str) -> None:
        """Overwrite the days of ``df`` (``dynamic``) or the whole table (``static``), a few files per day."""
        (self._with_day(df).hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", days)
         .partitionBy("day").parquet(self.path))

    def load(self, summary: DataFrame) -> None:
        """Replace the table with ``summary`` (rows never merged before)."""
        stored = summary.select(*SUMMARY_COLUMNS).withColumn("last_batch_id", F.lit(None).cast("long"))
        self._write(stored, "static")

    def exists(self, spark: SparkSession) -> bool:
        try:
            spark.read.parquet(self.path)
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            return False
        return True

    def replace(self, summary: DataFrame) -> None:
        """Replace the table with rows derived from it; they are staged first, as for a merge."""
        staged = new_work_dir(summary.sparkSession, "summary-rows")
        summary.select(*SUMMARY_COLUMNS, "last_batch_id").write.parquet(staged)
        self._write(summary.sparkSession.read.parquet(staged), "static")

    def merge(self, updates: DataFrame) -> None:
        """Merge an update log into the days it touches; other days are not read or written."""
        spark = updates.sparkSession
        days = [r.day for r in self._with_day(updates).select("day").distinct().collect()]
        if not days:
            return
        stored = spark.read.parquet(self.path).where(F.col("day").isin(days)).drop("day")
        staged = new_work_dir(spark, "summary-days")
        merge_summary(stored, updates).write.mode("overwrite").parquet(staged)
        self._write(spark.read.parquet(staged), "dynamic")

    def read(self, spark: SparkSession) -> DataFrame:
        return self.stored(spark).select(*SUMMARY_COLUMNS)

    def stored(self, spark: SparkSession) -> DataFrame:
        """The table with ``last_batch_id``, the newest batch merged into each row."""
        return spark.read.parquet(self.path).drop("day")
