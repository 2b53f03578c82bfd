"""Order-insensitive comparison of Spark results with DuckDB or Python results."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, TimestampType

from postpulse.sources.tables import TABLES, table_path

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def normal(value):
    """A comparable form: instants as epoch microseconds, dates as text, floats rounded."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return (value - EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows with instants as epoch microseconds, computed in Spark to avoid zone shifts."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, TimestampType):
            c = F.unix_micros(c)
        elif isinstance(field.dataType, DateType):
            c = c.cast("string")
        elif isinstance(field.dataType, DoubleType):
            c = F.round(c, 6)
        cols.append(c.alias(field.name))
    return [tuple(normal(v) for v in row) for row in df.select(*cols).collect()]


def duckdb_rows(sql: str, tables: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables, name)}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(normal(v) for v in row) for row in cur.fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    if ordered:
        assert actual == expected
        return
    a, e = collections.Counter(actual), collections.Counter(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
