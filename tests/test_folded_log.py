"""A log folded on several levels answers like one that keeps every batch."""

from __future__ import annotations

import os
import random

from pyspark.sql.types import LongType, StringType, StructField, StructType

from postpulse.sources.folded_log import FoldedLog
from postpulse.sources.stores import LatestByKey

VALUES = StructType([StructField("name", StringType()), StructField("total", LongType())])


def test_folded_batches_keep_the_newest_value_of_every_key(spark, scratch):
    pick = random.Random(5)
    table, expected = LatestByKey(f"{scratch}/log", VALUES, keys=("name",)), {}
    table.log.fold = 3
    for batch_id in range(29):
        rows = {name: pick.choice([None, pick.randrange(99)]) for name in pick.sample([None, *"abcdefgh"], pick.randint(0, 3))}
        batch = spark.createDataFrame(list(rows.items()), VALUES).coalesce(1)
        table.record(batch, batch_id)
        if batch_id in (3, 9, 10, 27):  # a batch that runs again after its folds, once in a new process
            if batch_id != 10:
                table = LatestByKey(f"{scratch}/log", VALUES, keys=("name",))
                table.log.fold = 3
            table.record(batch, batch_id)
        expected |= rows
        if batch_id % 4 == 0 or batch_id > 25:
            assert {r.name: r.total for r in table.read(spark).collect()} == expected
    read = table.log.read(spark).inputFiles()
    assert len({os.path.dirname(file) for file in read}) <= 3


def test_replaced_folders_leave_one_fold_later(spark, scratch):
    log = FoldedLog(f"{scratch}/log", StructType([StructField("batch_id", LongType()), *VALUES.fields]), ("name",), fold=4)
    for batch_id in range(9):
        listed = log.read(spark)
        log.record(spark.createDataFrame([("a", batch_id)], VALUES).coalesce(1), batch_id)
        assert listed.count() <= batch_id  # still readable after the batch that replaced its folders
    assert sorted(name for name in os.listdir(f"{scratch}/log") if name.startswith("batch=")) == [f"batch={k}" for k in range(4, 9)]
    assert [(r.batch_id, r.total) for r in log.read(spark).orderBy("batch_id").collect()] == [(3, 3), (7, 7), (8, 8)]


def test_a_log_without_folds_keeps_every_batch(spark, scratch):
    log = FoldedLog(f"{scratch}/log", StructType([StructField("batch_id", LongType()), *VALUES.fields]), ("name",), fold=None)
    assert log.read(spark).count() == 0
    for batch_id in range(3):
        log.record(spark.createDataFrame([("a", 1)], VALUES).coalesce(1), batch_id)
    assert log.read(spark).count() == 3
