"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""

from postpulse.functions.payload import decode_payload, encode_post, parse_payload
from postpulse.functions.text import (
    KEYWORDS, clean_text, keyword_flag, keyword_flags, text_length, text_size,
)
from postpulse.functions.times import (
    event_hour, event_time, hour_start, iso_timestamp, mean_one_decimal, minute_end,
    minute_start, micros, utc_date,
)

__all__ = [
    "KEYWORDS", "clean_text", "decode_payload", "encode_post", "event_hour", "event_time",
    "hour_start", "iso_timestamp", "keyword_flag", "keyword_flags", "mean_one_decimal",
    "micros", "minute_end", "minute_start", "parse_payload", "text_length", "text_size",
    "utc_date",
]
