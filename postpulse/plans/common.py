"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.session import new_work_dir, use_utc
from postpulse.sources.tables import read_table


def open_tables(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read one stored table with the session set to UTC."""
    use_utc(spark)
    return read_table(spark, tables, name)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's output below the checkpoint root."""
    return new_work_dir(spark, name)
