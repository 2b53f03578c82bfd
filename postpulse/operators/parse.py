"""Topic messages to post rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postpulse.functions.payload import decode_payload, parse_payload
from postpulse.schema import POST_FIELDS


def post_schema(fields: Sequence[str] = POST_FIELDS) -> StructType:
    """A string-only schema holding just ``fields``, so the JSON reader skips the rest."""
    return StructType([StructField(name, StringType(), True) for name in fields])


def parse_posts(messages: DataFrame, value: str = "value", keep: Sequence[str] = (),
                fields: Sequence[str] = POST_FIELDS) -> DataFrame:
    """One row per message: the columns in ``keep`` followed by the post ``fields``.

    No message is dropped; an unreadable payload gives NULL fields.  Asking for fewer
    fields parses only those, which matters for wide texts.

    The parsed struct is spread into columns by ``inline``.  Spark never pushes a filter
    on generated columns below the generator, so a later filter on a post field (or on
    anything derived from one) cannot copy the JSON parse into its condition: every
    payload is parsed exactly once.
    """
    post = parse_payload(decode_payload(F.col(value)), post_schema(fields))
    return messages.select(*keep, F.inline(F.array(post)))


def is_bad(fields: Sequence[str] = POST_FIELDS) -> Column:
    """True when every post field is NULL: the payload gave nothing usable."""
    return F.coalesce(*[F.col(name) for name in fields]).isNull()
