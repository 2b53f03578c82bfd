"""Streams that recognise producer retries: each post stored once, and retries paired with first deliveries.

Each micro-batch is matched as a whole with a stored table of the posts that may still come
again, which then replaces that table.  The clock that forgets old posts is the newest broker
time.  No watermark is involved, so no message is ever dropped for being late.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from postpulse.functions.times import micros
from postpulse.operators.enrich import enrich
from postpulse.operators.parse import parse_posts
from postpulse.schema import POST_FIELDS
from postpulse.sources.stores import BatchLog, BatchRows, EventTable, LatestState
from postpulse.streaming.queries import counted, start_stream

REMEMBER_US = 24 * 3600 * 1_000_000
RETRY_US = 10 * 60 * 1_000_000

SEEN_SCHEMA = StructType([StructField("post", StringType()), StructField("last_us", LongType())])


def identified_posts(messages: DataFrame) -> DataFrame:
    """The posts of a topic with their broker time and ``post``, a hash of all four fields; NULL without id."""
    content = F.sha2(F.to_json(F.struct(*POST_FIELDS), {"ignoreNullFields": "false"}).cast("binary"), 256)
    return parse_posts(messages, keep=("timestamp",)).select(
        F.when(F.col("id").isNotNull(), content).alias("post"), micros(F.col("timestamp")).alias("last_us"), *POST_FIELDS)


class FirstCopies:
    """Lets a post through if no copy of it is remembered; every copy renews the memory.

    Copies have the same id and equal community, text and time; posts without id all pass.  A post
    is forgotten when the newest message is ``remember_us`` past its last copy.
    """

    def __init__(self, path: str, remember_us: int = REMEMBER_US):
        self.seen = LatestState(path, SEEN_SCHEMA)
        self.remember_us = remember_us

    def pass_on(self, batch_df: DataFrame, batch_id: int, write: Callable[[DataFrame, int], None]) -> None:
        """Give ``write`` the new posts of a batch of :func:`identified_posts`, then remember them."""
        seen = self.seen.before(batch_df.sparkSession, batch_id)
        batch_df.persist()
        try:
            known = batch_df.where(F.col("post").isNotNull())
            fresh = known.select("post", *POST_FIELDS).distinct().join(seen, "post", "left_anti")
            write(fresh.select(*POST_FIELDS).unionByName(batch_df.where(F.col("post").isNull()).select(*POST_FIELDS)), batch_id)
            sent = seen.unionByName(known.select("post", "last_us"))
            newest = sent.agg(F.max("last_us")).first()[0] or 0
            self.seen.save(sent.where(F.col("last_us") >= newest - self.remember_us)
                           .groupBy("post").agg(F.max("last_us").alias("last_us")), batch_id)
        finally:
            batch_df.unpersist()


def start_unique_events(messages: DataFrame, table: EventTable, checkpoint: str, trigger: dict | None = None,
                        log: BatchLog | None = None, name: str = "unique_events") -> StreamingQuery:
    """Append every post of the topic to ``table`` once, however often producers sent it."""
    copies, append = FirstCopies(f"{table.path}/_seen"), counted(table.append, name, log)

    def store(batch_df: DataFrame, batch_id: int) -> None:
        copies.pass_on(batch_df, batch_id, lambda posts, number: append(enrich(posts), number))

    return start_stream(identified_posts(messages), store, checkpoint, trigger, "append", name,
                        table.path, log and f"{log.path}/{name}")


FIRST_SCHEMA = "id string, first_partition int, first_offset long, first_us long"
PAIR_SCHEMA = f"{FIRST_SCHEMA}, retry_partition int, retry_offset long, retry_us long"
# ``retried`` is set for first deliveries only, ``last`` for the newest of its id.
FOUND_SCHEMA = f"{PAIR_SCHEMA}, retried boolean, last boolean"


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def pair_deliveries(deliveries: DataFrame, within_us: int = RETRY_US) -> DataFrame:
    """Pairs each delivery with the first one of its id at most ``within_us`` before it, and lists the first ones.

    ``deliveries`` has the columns of ``FIRST_SCHEMA`` and ``retried``, which is set for an id's
    first delivery known from before and NULL for new messages.
    """
    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, retried = None, False
        for batch in batches:
            found = []
            for *sent, known in zip(*(batch[c].tolist() for c in batch.columns)):
                if first is not None and sent[0] == first[0] and sent[3] - first[3] <= within_us:
                    found.append((*first, *sent[1:], None, None))
                    retried = True
                    continue
                if first is not None:
                    found.append((*first, None, None, None, retried, sent[0] != first[0]))
                first, retried = sent, known is True
            yield table(found)
        if first is not None:
            yield table([(*first, None, None, None, retried, True)])

    def table(found: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(found, columns=_columns(FOUND_SCHEMA)).astype(
            {"retry_partition": "Int32", "retry_offset": "Int64", "retry_us": "Int64", "retried": "boolean", "last": "boolean"})

    in_order = deliveries.repartition("id").sortWithinPartitions(
        "id", F.col("retried").asc_nulls_last(), "first_us", "first_partition", "first_offset")
    return in_order.select(*_columns(FIRST_SCHEMA), "retried").mapInPandas(pair, FOUND_SCHEMA)


class RetryTable:
    """Retries beside their first deliveries, and first deliveries without retry once their time has passed.

    First deliveries that may still get a retry are kept apart and rewritten per batch.
    """

    def __init__(self, path: str, within_us: int = RETRY_US):
        self.path = path.rstrip("/")
        self.within_us = within_us
        self.finished = BatchRows(f"{self.path}/finished")
        self.waiting = LatestState(f"{self.path}/waiting", StructType.fromDDL(f"{FIRST_SCHEMA}, retried boolean"))

    def fold(self, batch_df: DataFrame, batch_id: int) -> None:
        """Match one batch of :func:`identified_deliveries`; running the same batch again changes nothing."""
        before = self.waiting.before(batch_df.sparkSession, batch_id)
        found = pair_deliveries(before.unionByName(batch_df.withColumn("retried", F.lit(None).cast("boolean"))), self.within_us).persist()
        try:
            newest = found.agg(F.max(F.coalesce("retry_us", "first_us"))).first()[0] or 0
            waits = F.coalesce("last", F.lit(False)) & (F.col("first_us") >= newest - self.within_us)
            over = F.col("retried").isNull() | (~F.col("retried") & ~waits)
            self.finished.append(found.where(over).select(*_columns(PAIR_SCHEMA)), batch_id)
            self.waiting.save(found.where(waits).select(*_columns(FIRST_SCHEMA), "retried"), batch_id)
        finally:
            found.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """Every retry, and every first delivery without one so far."""
        schema = StructType.fromDDL(PAIR_SCHEMA)
        alone = self.waiting.newest(spark).where("NOT retried").drop("retried")
        return self.finished.read(spark, schema).unionByName(alone, allowMissingColumns=True)


def identified_deliveries(messages: DataFrame) -> DataFrame:
    """Id, position and broker time of every message with an id."""
    rows = parse_posts(messages, keep=("partition", "offset", "timestamp"), fields=("id",)).where("id IS NOT NULL")
    return rows.select("id", F.col("partition").alias("first_partition"), F.col("offset").alias("first_offset"),
                       micros(F.col("timestamp")).alias("first_us"))


def start_retry_pairs(messages: DataFrame, table: RetryTable, checkpoint: str, trigger: dict | None = None,
                      name: str = "retry_pairs") -> StreamingQuery:
    """Keep ``table`` up to date with the topic's retries and first deliveries."""
    return start_stream(identified_deliveries(messages), table.fold, checkpoint, trigger, "append", name, table.path)
