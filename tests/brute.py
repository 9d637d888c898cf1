"""Plain-Python versions of the message rules, to check the Spark queries against.

They decode one message at a time with the standard json module and pick
earliest messages by sorting, which is slow but obviously right.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

FIELDS = ["id", "text", "author", "subreddit", "upvotes", "downvotes", "num_comments", "created_utc", "url", "source_url"]
STRINGS = {"id", "text", "author", "subreddit", "url", "source_url"}
INTS = {"upvotes", "downvotes", "num_comments"}
EPOCH = dt.datetime(1970, 1, 1)
LOW = dt.datetime(1, 1, 1)
HIGH = dt.datetime(9999, 12, 31, 23, 59, 59, 999999)
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)?$")


def to_text(value: bytes | None) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", "replace")


def _from_epoch(x) -> dt.datetime | None:
    try:
        d = Decimal(repr(x) if isinstance(x, float) else int(x)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    except (InvalidOperation, ValueError, OverflowError):
        return None
    if not (Decimal(-62135596800) <= d < Decimal(253402300800)):
        return None
    return EPOCH + dt.timedelta(microseconds=int(d * 1_000_000))


def _from_iso(s: str) -> dt.datetime | None:
    if not ISO.match(s):
        return None
    t = s.replace("t", "T").replace("z", "Z")
    frac = re.search(r"\.(\d+)", t)
    if frac and len(frac.group(1)) > 6:
        t = t.replace(frac.group(0), "." + frac.group(1)[:6])
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    if v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v if LOW <= v <= HIGH else None


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def decode(text: str | None) -> dict:
    empty = dict.fromkeys(FIELDS)
    if not text:
        return empty
    try:
        obj = json.loads(text, parse_constant=_refuse)
    except ValueError:
        return empty
    if not isinstance(obj, dict):
        return empty
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if f in STRINGS:
            if isinstance(v, (bool, dict, list)):
                v = None
            out[f] = str(v) if isinstance(v, (int, float)) else v
        elif f in INTS:
            out[f] = v if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31 else None
        else:
            if isinstance(v, bool) or v is None:
                out[f] = None
            elif isinstance(v, (int, float)):
                out[f] = _from_epoch(v)
            elif isinstance(v, str):
                out[f] = _from_iso(v)
            else:
                out[f] = None
    return out


def decoded_rows(messages: list[dict]) -> list[dict]:
    """Each message dict (envelope columns) plus its ten decoded fields."""
    return [{**m, **decode(to_text(m["value"]))} for m in messages]


def is_valid(r: dict) -> bool:
    return r["id"] is not None and r["text"] is not None


def position(r: dict):
    return (r["timestamp"], r["partition"], r["offset"])


def earliest_valid(rows: list[dict]) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for r in rows:
        if is_valid(r) and (r["id"] not in best or position(r) < position(best[r["id"]])):
            best[r["id"]] = r
    return best
