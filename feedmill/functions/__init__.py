"""Column functions: pure ``Column -> Column`` building blocks."""

from feedmill.functions.messages import (
    decode_value,
    encode_record,
    epoch_seconds_to_utc,
    iso_text_to_utc,
    parse_value,
    post_fields,
    value_to_text,
)
from feedmill.functions.urls import author_or_placeholder, first_url, post_url, source_url

__all__ = [
    "author_or_placeholder",
    "decode_value",
    "encode_record",
    "epoch_seconds_to_utc",
    "first_url",
    "iso_text_to_utc",
    "parse_value",
    "post_fields",
    "post_url",
    "source_url",
    "value_to_text",
]
