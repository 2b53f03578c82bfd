"""Message payloads: bytes to text, JSON to the post struct and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from postpulse.schema import POST_FIELDS, POST_SCHEMA


def decode_payload(value: Column) -> Column:
    """Payload bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(value.cast("string"))


def parse_payload(text: Column, schema: StructType = POST_SCHEMA) -> Column:
    """The JSON object in ``text`` as a struct of the schema's string fields.

    Never fails: NULL, empty, truncated or non-object text, text after the object, and a
    bare ``null``, give NULL or a struct of NULLs.  Fields match by exact name, other fields
    are ignored, a repeated field keeps its last value, single quotes are accepted and a
    non-string value is kept as its compact JSON text.

    Spark's reader stops at the end of the first value.  The text is therefore read as a
    field of an outer object, whose next field is only reached if nothing else follows.
    """
    outer = StructType([StructField("post", schema), StructField("whole", BooleanType())])
    wrapped = F.concat(F.lit('{"post":'), text, F.lit(',"whole":true}'))
    read = F.from_json(wrapped, outer, {"mode": "PERMISSIVE", "allowSingleQuotes": "true"})
    # The lambda names the parsed value, so that it is evaluated once.
    return F.transform(F.array(read), lambda value: F.when(value["whole"], value["post"]))[0]


def encode_post(*fields: str) -> Column:
    """One JSON object holding the post fields, JSON null for NULL, as text."""
    names = fields or POST_FIELDS
    return F.to_json(F.struct(*[F.col(name) for name in names]), {"ignoreNullFields": "false"})
