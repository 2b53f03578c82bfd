"""Intermediate tables kept in the cluster's shared folder, so a lost executor loses no result."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from postpulse.session import new_work_dir

_made: ContextVar[list[DataFrame] | None] = ContextVar("made", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder and read back."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_at = path
    if _made.get() is not None:
        _made.get().append(table)
    return table


def settled(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """``build()`` as a stored table, after which the tables it stored on the way are deleted."""
    made: list[DataFrame] = []
    outer = _made.set(made)
    try:
        result = stored(build(), name)
    finally:
        _made.reset(outer)
    discard(*[table for table in made if table is not result])
    return result


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` returned, once everything derived from them is stored itself."""
    for table in tables:
        remove_folder(table.sparkSession, table.stored_at)
