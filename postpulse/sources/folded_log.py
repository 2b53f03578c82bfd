"""A log of values per key by micro-batch that stays short however long its stream runs.

Every ``fold`` batches, the finished ones are folded into one folder that holds each key's
newest row; every ``fold`` of those folders are folded into one of the next level, and so on.
A row is rewritten once per level, and a reader opens at most ``fold`` folders of each level
and those not yet replaced.  Rows keep their batch number, so reading a row twice does no harm.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.session import remove_folder

FOLD = 32


def newest_by_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of every key with the largest ``batch_id``; NULL is a key value of its own."""
    values = [name for name in log.columns if name not in (*keys, "batch_id")]
    return log.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"), *[F.max_by(v, "batch_id").alias(v) for v in values])


class FoldedLog:
    """Rows of ``schema``, whose first column is ``batch_id``: a folder per batch, and folded ones on levels from 1.

    Only finished batches are folded, at the start of a later one: a batch that runs again after a
    failure finds everything it needs.  Replaced folders stay for another ``fold`` batches, for readers
    that have listed them; then those written by this object are deleted.  Folders that an earlier run
    left are no longer read.  ``fold=None`` keeps every batch.
    """

    def __init__(self, path: str, schema: StructType, keys: Sequence[str], fold: int | None = FOLD):
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = tuple(keys)
        self.fold = fold
        self._written: set[tuple[int, int]] = set()

    def _folder(self, level: int, batch_id: int | str) -> str:
        """The folder whose last batch is ``batch_id``."""
        return f"{self.path}/folded={level}/batch={batch_id}" if level else f"{self.path}/batch={batch_id}"

    def _folders(self, spark: SparkSession) -> set[tuple[int, int]]:
        """(level, last batch) of every folder; folded ones count once they are written to their end."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        batches = [(0, found.getPath().getName()) for found in files.globStatus(path(self._folder(0, "*"))) or []]
        folded = [found.getPath().getParent() for found in files.globStatus(path(f"{self.path}/folded=*/batch=*/_SUCCESS")) or []]
        batches += [(int(folder.getParent().getName().split("=")[1]), folder.getName()) for folder in folded]
        return {(level, int(name.split("=")[1])) for level, name in batches}

    def _replaced(self, folders: set[tuple[int, int]]) -> set[tuple[int, int]]:
        """Those of ``folders`` whose batches a folder of a higher level holds too."""
        folded = [(level, last) for level, last in folders if level]
        return {(k, b) for k, b in folders if any(level > k and last - self.fold ** level < b <= last for level, last in folded)}

    def _rows(self, spark: SparkSession, folders: set[tuple[int, int]]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[self._folder(*folder) for folder in sorted(folders)])

    def _write(self, rows: DataFrame, level: int, batch_id: int) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._folder(level, batch_id))
        self._written.add((level, batch_id))

    def _fold_before(self, spark: SparkSession, batch_id: int) -> None:
        """Fold the batches before ``batch_id`` on every level that is full."""
        there = self._folders(spark)
        for folder in self._written & self._replaced(there):
            remove_folder(spark, self._folder(*folder))
            self._written.remove(folder)
            there.remove(folder)
        level, last = 1, batch_id - 1
        while batch_id % self.fold ** level == 0:
            parts = {(k, b) for k, b in there if k == level - 1 and last - self.fold ** level < b <= last}
            if parts and (level, last) not in there:
                self._write(newest_by_key(self._rows(spark, parts), self.keys), level, last)
                there.add((level, last))
            level += 1

    def record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch; running the same batch again replaces its rows."""
        if self.fold and batch_id and batch_id % self.fold == 0:
            self._fold_before(batch_df.sparkSession, batch_id)
        self._write(batch_df.withColumn("batch_id", F.lit(batch_id).cast("long")), 0, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of all batches: of folded ones each key's newest."""
        there = self._folders(spark)
        return self._rows(spark, there - self._replaced(there) if self.fold else there)
