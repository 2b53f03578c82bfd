"""Relational-database stores through Spark's JDBC data source.

Rows move between executors and the database with Spark's JDBC writer and reader, in
parallel.  What must happen atomically (moving a staged batch into the target table and
recording the batch id) runs in one transaction on one connection opened on the driver
through the JVM's ``java.sql`` API, the usual route for statements Spark's writer does
not issue.  A batch id found in the ledger is skipped, so replays change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.summary import resolve_updates
from postpulse.schema import EVENT_COLUMNS, SUMMARY_COLUMNS
from postpulse.sources.ownership import checkpoint_name, refuse

OWNER = -1  # the ledger's batch id of the row that names the checkpoint filling the table


class JdbcTarget:
    """A table reached over JDBC, with a ledger table of applied batch ids."""

    def __init__(self, url: str, table: str, properties: dict[str, str] | None = None,
                 ledger: str | None = None):
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.ledger = ledger or f"{table}_batches"

    def _connection(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for key, value in self.properties.items():
            props.setProperty(key, value)
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.format("jdbc").option("url", self.url).option("dbtable", table) \
            .options(**self.properties).mode(mode).save()

    def read(self, spark: SparkSession, partition_column: str | None = None, lower: str | None = None,
             upper: str | None = None, partitions: int | None = None) -> DataFrame:
        """The table, read in ``partitions`` parallel ranges of ``partition_column`` if given.

        Spark adds ``OR column IS NULL`` to the first range, so rows with a NULL
        partition value are read too.
        """
        reader = spark.read.format("jdbc").option("url", self.url).option("dbtable", self.table) \
            .options(**self.properties)
        if partition_column:
            reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                      .option("upperBound", upper).option("numPartitions", str(partitions)))
        return reader.load()

    def _ensure_ledger(self, conn) -> None:
        meta = conn.getMetaData()
        for name in (self.ledger, self.ledger.upper(), self.ledger.lower()):
            if meta.getTables(None, None, name, None).next():
                return
        conn.createStatement().execute(
            f"CREATE TABLE {self.ledger} (stream VARCHAR(200) NOT NULL, batch_id BIGINT NOT NULL)")

    def claim(self, spark: SparkSession, checkpoint: str) -> None:
        """Let ``checkpoint`` fill the table; fails if another one does, whose batch ids the ledger holds."""
        name = checkpoint_name(spark, checkpoint)
        conn = self._connection(spark)
        try:
            self._ensure_ledger(conn)
            owner = conn.createStatement().executeQuery(f"SELECT stream FROM {self.ledger} WHERE batch_id = {OWNER}")
            if not owner.next():
                conn.createStatement().execute(f"INSERT INTO {self.ledger} (stream, batch_id) VALUES ('{name}', {OWNER})")
            elif owner.getString(1) != name:
                refuse(self.table, checkpoint)
        finally:
            conn.close()

    def _applied(self, conn, stream: str, batch_id: int, or_later: bool) -> bool:
        found = ">=" if or_later else "="
        stmt = conn.prepareStatement(f"SELECT 1 FROM {self.ledger} WHERE stream = ? AND batch_id {found} ?")
        stmt.setString(1, stream)
        stmt.setLong(2, batch_id)
        return stmt.executeQuery().next()

    def apply(self, spark: SparkSession, staged: DataFrame, stream: str, batch_id: int,
              statements: Sequence[str], or_later: bool = False) -> bool:
        """Stage ``staged``, then run ``statements`` and record the batch in one transaction.

        ``{stage}`` in a statement names the staging table.  Returns False when the
        batch, or with ``or_later`` a newer one, had already been applied; ``staged`` is then
        still run once, so that whoever observes its row count gets an answer.
        """
        stage = f"{self.table}_stage"
        conn = self._connection(spark)
        try:
            self._ensure_ledger(conn)
            if self._applied(conn, stream, batch_id, or_later):
                staged.write.format("noop").mode("overwrite").save()
                return False
            self._write(staged, stage, "overwrite")
            conn.setAutoCommit(False)
            for sql in statements:
                conn.createStatement().execute(sql.format(stage=stage, target=self.table))
            mark = conn.prepareStatement(f"INSERT INTO {self.ledger} (stream, batch_id) VALUES (?, ?)")
            mark.setString(1, stream)
            mark.setLong(2, batch_id)
            mark.executeUpdate()
            conn.commit()
            return True
        except Exception:
            if not conn.getAutoCommit():
                conn.rollback()
            raise
        finally:
            conn.close()


class JdbcEventTable(JdbcTarget):
    """Append-only event table in a database; each micro-batch is appended once."""

    def append(self, batch_df: DataFrame, batch_id: int, stream: str = "events") -> None:
        spark = batch_df.sparkSession
        rows = batch_df.select(*EVENT_COLUMNS)
        self._write(spark.createDataFrame([], rows.schema), self.table, "append")
        columns = ", ".join(EVENT_COLUMNS)
        self.apply(spark, rows, stream, batch_id,
                   [f"INSERT INTO {{target}} ({columns}) SELECT {columns} FROM {{stage}}"])


class JdbcSummaryTable(JdbcTarget):
    """Summary table in a database, upserted by key with NULL equal to NULL."""

    REPLACE = (
        "DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {stage} s "
        "WHERE s.window_start = {target}.window_start AND (s.subreddit = {target}.subreddit "
        "OR (s.subreddit IS NULL AND {target}.subreddit IS NULL)))",
        "INSERT INTO {target} (window_start, window_end, subreddit, event_count) "
        "SELECT window_start, window_end, subreddit, event_count FROM {stage}",
    )

    def upsert(self, batch_df: DataFrame, batch_id: int, stream: str = "summary") -> None:
        """Replace the stored rows of every key in the batch with the batch's total."""
        self.apply(batch_df.sparkSession, batch_df.select(*SUMMARY_COLUMNS), stream, batch_id,
                   self.REPLACE)

    record = upsert  # the name under which the summary stream writes

    def merge_log(self, updates: DataFrame, stream: str = "summary_log") -> None:
        """Apply a pending update log: newest total per key, as one atomic step.

        The step is recorded under the log's largest batch id; any grouping of
        consecutive batches gives the same table because the newest batch wins.
        """
        last = updates.agg(F.max("batch_id")).first()[0]
        if last is None:
            return
        newest = resolve_updates(updates).select(*SUMMARY_COLUMNS)
        self.apply(updates.sparkSession, newest, stream, int(last), self.REPLACE, or_later=True)
