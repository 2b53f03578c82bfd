"""Ties a store to the checkpoint of the stream that fills it.

Batch numbers restart at 0 with every new checkpoint.  A second checkpoint over the same
store would overwrite stored batches, or lose its totals to older ones with larger
numbers.  Store and checkpoint therefore hold the same random name, and a stream starts
only if they agree.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def _name_in(spark: SparkSession, path: str) -> str | None:
    try:
        row = spark.read.text(path).first()
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return None
    return row and row.value


def checkpoint_name(spark: SparkSession, checkpoint: str) -> str:
    """The random name of a checkpoint, given to it when first asked for."""
    name = _name_in(spark, f"{checkpoint}/store_owner")
    if not name:
        name = uuid.uuid4().hex
        spark.range(1, numPartitions=1).selectExpr(f"'{name}' AS value").write.text(f"{checkpoint}/store_owner")
    return name


def refuse(store: str, checkpoint: str) -> None:
    raise ValueError(f"{store} is filled by another checkpoint than {checkpoint}; "
                     "restart with that checkpoint or choose a new store")


def claim(spark: SparkSession, store: str, checkpoint: str) -> None:
    """Let ``checkpoint`` fill ``store``; fails, writing nothing, if another one does already."""
    owner = _name_in(spark, f"{store}/_owner")
    if owner and owner != _name_in(spark, f"{checkpoint}/store_owner"):
        refuse(store, checkpoint)
    if not owner:
        name = checkpoint_name(spark, checkpoint)
        spark.range(1, numPartitions=1).selectExpr(f"'{name}' AS value").write.text(f"{store}/_owner")
