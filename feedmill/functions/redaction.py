"""Take an author's name out of a JSON message and leave every other byte as it is."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill import settings

_BLANK = re.compile(r"[ \t\r\n]*")
# Numbers stay text: their value plays no part, and very long ones would be refused.
_JSON = json.JSONDecoder(parse_int=str, parse_float=str)


def replace_author(message: bytes, name: str) -> bytes:
    """``message``, one JSON object, with ``name`` as the value of each of its own "author" keys.

    Keys of nested objects, repeated keys, spacing and invalid UTF-8 stay as they are.
    """
    text = message.decode("utf-8", "surrogateescape")
    skip = lambda at: _BLANK.match(text, at).end()
    parts, copied, at = [], 0, skip(skip(0) + 1)
    while text[at] != "}":
        key, at = _JSON.raw_decode(text, at)
        begin = skip(skip(at) + 1)
        _, end = _JSON.raw_decode(text, begin)
        if key == "author":
            parts += [text[copied:begin], json.dumps(name)]
            copied = end
        at = skip(end)
        if text[at] == ",":
            at = skip(at + 1)
    return "".join([*parts, text[copied:]]).encode("utf-8", "surrogateescape")


def without_author(value: Column, placeholder: str = settings.AUTHOR_PLACEHOLDER) -> Column:
    """Message bytes with the placeholder as their author; NULL stays NULL.

    Built-in JSON functions would drop unknown keys or refuse repeated ones, so this
    runs in Python.  Give it only the messages to change and NULL for all others.
    """

    @F.pandas_udf("binary")
    def replaced(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else replace_author(bytes(v), placeholder))

    return replaced(value)
