"""Topic-side queries checked against the plain-Python message rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from feedmill.plans import reports
from feedmill.sources.tables import read_messages, read_stored, table_path
from tests import brute
from tests.compare import spark_rows
from tests.helpers import norm_ts, tables

SETS = ["odd", "sf0.01"]


def _utc_micros(t: dt.datetime) -> int:
    return int((t.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


@pytest.fixture(scope="module", params=SETS)
def topic(request, spark):
    folder = tables(request.param)
    raw = read_messages(spark, table_path(folder, "topic_messages"))
    rows = []
    for r in raw.selectExpr("value", "topic", "partition", "offset", "unix_micros(timestamp) AS ts").collect():
        rows.append({"value": r["value"], "topic": r["topic"], "partition": r["partition"], "offset": r["offset"], "timestamp": r["ts"]})
    stored = {r["id"] for r in read_stored(spark, table_path(folder, "stored_posts")).select("id").collect()}
    return folder, brute.decoded_rows(rows), stored


def _expected_fields(r: dict) -> tuple:
    return tuple(norm_ts(r[f]) if f == "created_utc" else r[f] for f in brute.FIELDS)


def test_value_to_string(spark, topic):
    folder, rows, _ = topic
    got = Counter(spark_rows(reports.value_to_string(spark, folder)))
    want = Counter((r["topic"], r["partition"], r["offset"], brute.to_text(r["value"])) for r in rows)
    assert got == want


def test_json_decode(spark, topic):
    folder, rows, _ = topic
    got = Counter(spark_rows(reports.json_decode(spark, folder)))
    want = Counter((r["topic"], r["partition"], r["offset"], *_expected_fields(r)) for r in rows)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def test_epoch_to_timestamp(spark, topic):
    folder, rows, _ = topic
    got = Counter(spark_rows(reports.epoch_to_timestamp(spark, folder)))
    want = Counter((r["topic"], r["partition"], r["offset"], norm_ts(r["created_utc"])) for r in rows)
    assert got == want


def test_enforce_constraints(spark, topic):
    folder, rows, _ = topic
    got = Counter(spark_rows(reports.enforce_constraints(spark, folder)))
    want = Counter(_expected_fields(r) for r in brute.earliest_valid(rows).values())
    assert got == want


def test_rejected_messages(spark, topic):
    folder, rows, _ = topic
    got = Counter(spark_rows(reports.rejected_messages(spark, folder)))
    want = Counter(
        (r["topic"], r["partition"], r["offset"], None if r["value"] is None else bytes(r["value"]).hex().upper(),
         "no id" if r["id"] is None else "no text")
        for r in rows
        if not brute.is_valid(r)
    )
    assert got == want and sum(want.values()) > 0


def test_earliest_message_per_id(spark, topic):
    folder, rows, _ = topic
    counts = Counter(r["id"] for r in rows if brute.is_valid(r))
    got = Counter(spark_rows(reports.earliest_message_per_id(spark, folder)))
    want = Counter(
        (i, r["partition"], r["offset"], r["timestamp"], counts[i]) for i, r in brute.earliest_valid(rows).items()
    )
    assert got == want


def test_repeated_post_messages(spark, topic):
    folder, rows, _ = topic
    by_id: dict[str, list] = {}
    for r in rows:
        if brute.is_valid(r):
            by_id.setdefault(r["id"], []).append(_expected_fields(r))
    want = Counter((i, len(v), len(set(v))) for i, v in by_id.items() if len(v) >= 2)
    assert Counter(spark_rows(reports.repeated_post_messages(spark, folder))) == want


def test_anti_join_stored(spark, topic):
    folder, rows, stored = topic
    want = Counter((r["topic"], r["partition"], r["offset"], r["id"]) for r in rows if brute.is_valid(r) and r["id"] not in stored)
    assert Counter(spark_rows(reports.anti_join_stored(spark, folder))) == want


def test_message_outcomes(spark, topic):
    folder, rows, stored = topic
    chosen = {(r["topic"], r["partition"], r["offset"]) for i, r in brute.earliest_valid(rows).items() if i not in stored}

    def outcome(r):
        if r["id"] is None:
            return "no id"
        if r["text"] is None:
            return "no text"
        if r["id"] in stored:
            return "stored before"
        return "appended" if (r["topic"], r["partition"], r["offset"]) in chosen else "repeat"

    want = Counter((r["topic"], r["partition"], r["offset"], r["id"], outcome(r)) for r in rows)
    got = Counter(spark_rows(reports.message_outcomes(spark, folder)))
    assert got == want
    assert sum(1 for k in got if k[4] == "appended") == len(chosen)


def test_rejections_by_day(spark, topic):
    folder, rows, _ = topic
    want = Counter()
    for r in rows:
        if not brute.is_valid(r):
            day = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=r["timestamp"])).date()
            want[(day, "no id" if r["id"] is None else "no text")] += 1
    got = {(r["day"], r["reason"]): r["messages"] for r in reports.rejections_by_day(spark, folder).collect()}
    assert got == dict(want)
