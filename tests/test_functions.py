"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest

from feedmill.functions import decode_value, encode_record, epoch_seconds_to_utc, first_url, value_to_text
from feedmill.schemas import POST_FIELDS

# Bodies, messages and byte strings below are made up for the test; many are
# deliberately malformed.
FIRST_URL_CASES = [
    ("", None),
    (None, None),
    ("no link here", None),
    ("see https://a.example.org/1 and http://b.example.org/", "https://a.example.org/1"),
    ("[src](http://c.example.org/1).", "http://c.example.org/1)."),
    ("HTTPS://D.EXAMPLE.ORG/1", None),
    ("https://e.example.org/1 tail", "https://e.example.org/1"),
    ("xhttp://f.example.org", "http://f.example.org"),
    ("https:// gap", None),
    ("https:// gap then http://z.example.org/q", "http://z.example.org/q"),
    ("ftp://g.example.org www.example.org", None),
    ("https://h.example.org/é?q=1#x\nnext", "https://h.example.org/é?q=1#x"),
    ("https://i.example.org/a　b", "https://i.example.org/a"),
    ("https://j.example.org/a b", "https://j.example.org/a"),
    ("https://k.example.org/a​b", "https://k.example.org/a​b"),
    ("https://l.example.org/a\x1cb", "https://l.example.org/a"),
]


def test_first_url(spark):
    df = spark.createDataFrame([(t,) for t, _ in FIRST_URL_CASES], "body string")
    got = [r[0] for r in df.select(first_url("body")).collect()]
    assert got == [want for _, want in FIRST_URL_CASES]


UTC = dt.datetime(2023, 11, 14, 22, 13, 20)

DECODE_CASES = [
    # Repeated keys are no fault, whatever the text starts with.
    ('{"id":"a","text":"[OC] hi","x":1,"x":2}', {"id": "a", "text": "[OC] hi"}),
    ('{"x":[{}],"id":"{b}","text":"{new} hi","x":{"x":1,"x":2}}', {"id": "{b}", "text": "{new} hi"}),
    ('{"id":"true","text":"false","flair":1,"flair":"[x]"}', {"id": "true", "text": "false"}),
    ('{"id":"a","text":"old","text":"[new]"}', {"id": "a", "text": "[new]"}),
    ('{"id":"a","text":["[OC] hi"],"x":1,"x":2}', {"id": "a", "text": None}),
    ('{"id":{"a":1,"a":2},"text":true,"x":1,"x":2}', {"id": None, "text": None}),
    ('{"id":"a","text":"t","created_utc":1700000000.0}', {"id": "a", "text": "t", "created_utc": UTC}),
    ('{"id":"a","text":"t","created_utc":1700000000}', {"created_utc": UTC}),
    ('{"id":"a","text":"t","created_utc":1.7E9}', {"created_utc": UTC}),
    ('{"id":"a","text":"t","created_utc":"2023-11-14T22:13:20Z"}', {"created_utc": UTC}),
    ('{"id":"a","text":"t","created_utc":"2023-11-15T00:13:20+02:00"}', {"created_utc": UTC}),
    ('{"id":"a","text":"t","created_utc":"2023-11-14T22:13:20"}', {"created_utc": UTC}),
    ('{"id":"a","text":"t","created_utc":1700000000.25}', {"created_utc": UTC + dt.timedelta(microseconds=250000)}),
    ('{"id":"a","text":"t","created_utc":1e300}', {"id": "a", "created_utc": None}),
    ('{"id":"a","text":"t","created_utc":"soon"}', {"id": "a", "created_utc": None}),
    ('{"id":"a","text":"t","created_utc":"1700000000"}', {"created_utc": None}),
    ('{"id":"a","text":"t","upvotes":"7"}', {"id": "a", "upvotes": None}),
    ('{"id":"a","text":"t","upvotes":1.5}', {"upvotes": None}),
    ('{"id":"a","text":"t","upvotes":3000000000}', {"upvotes": None}),
    ('{"id":"a","text":"t","upvotes":-2147483648}', {"upvotes": -2147483648}),
    ('{"id":"a","text":"t","title":"x","flair":"y"}', {"id": "a", "text": "t"}),
    ('{"id":5,"text":"t"}', {"id": "5"}),
    ('{"id":"a","text":"t","downvotes":null}', {"downvotes": None}),
    ('{"id":"a","text":"t"}', {"downvotes": None}),
    ('{"ID":"a","text":"t"}', {"id": None, "text": "t"}),
    ('{"id":"a"}', {"id": "a", "text": None}),
    ('{"id":"a","text":""}', {"text": ""}),
    ('{"id":"a","text":"caf\\u00e9 \\ud83d\\ude00"}', {"text": "café \U0001f600"}),
]

# Malformed and mistyped messages, made up for the test.
DECODE_CASES += [
    ('{"id":true,"text":"t"}', {"id": None, "text": "t"}),
    ('{"id":{"x":1},"text":"t","url":[1]}', {"id": None, "text": "t", "url": None}),
    ('{"id":"true","text":"{x"}', {"id": "true", "text": "{x"}),
    ('{"id":1e2,"text":5}', {"id": "100.0", "text": "5"}),
    ('{"id":"a","text":"t","created_utc":"2025-01-02t03:04:05z"}', {"created_utc": dt.datetime(2025, 1, 2, 3, 4, 5)}),
]

ALL_NULL = [
    '{"id":"a","text":"t"} garbage', '{"id":"a","text":"t"}}', '{"id":"a","text":"t"}{"id":"b","text":"t"}',
    '{"id":"a","text":"t"},{"id":"b","text":"t"}', "{'id':'a','text':'t'}", '{"id":"a","text":"t","x":NaN}', '{"id":"a","text":"t"}]',
    "{oops", "{}", "null", "[1,2]", "", None, "﻿{\"id\":\"a\",\"text\":\"t\"}", '{"id":"a","text":"t"', '"text"']


@pytest.mark.parametrize("text,expect", DECODE_CASES)
def test_decode_fields(spark, text, expect):
    row = spark.createDataFrame([(text,)], "v string").select(decode_value("v").alias("p")).first()["p"]
    for k, v in expect.items():
        assert row[k] == v, (text, k, row[k])


@pytest.mark.parametrize("text", ALL_NULL)
def test_decode_not_an_object(spark, text):
    row = spark.createDataFrame([(text,)], "v string").select(decode_value("v").alias("p")).first()["p"]
    assert row is None or all(row[f] is None for f in POST_FIELDS)


def test_epoch_is_zone_free(spark):
    df = spark.createDataFrame([(1710054000.0,), (1699164000.0,), (-62135596800.0,), (253402300800.0,), (None,)], "x double")
    got = [r[0] for r in df.select(epoch_seconds_to_utc("x")).collect()]
    # Moments of the 2024 and 2023 daylight-saving changes in New York, then the range ends.
    assert got == [dt.datetime(2024, 3, 10, 7, 0), dt.datetime(2023, 11, 5, 6, 0), dt.datetime(1, 1, 1), None, None]


def test_value_to_text_replaces_invalid_bytes(spark):
    raw = [b"ok \xff\xfe x", b"\xe2\x82", b"\xef\xbb\xbf{}", b"", None, b"caf\xc3\xa9"]
    df = spark.createDataFrame([(b,) for b in raw], "b binary")
    got = [r[0] for r in df.select(value_to_text("b")).collect()]
    assert got == [None if b is None else b.decode("utf-8", "replace") for b in raw]


def test_encode_keeps_nulls_and_text(spark):
    row = ("p1", "  tabs\tand émoji \U0001f600  ", None, "Feed", 3, 0, None, 1.7e9, "u", None)
    df = spark.createDataFrame([row], "id string, text string, author string, subreddit string, upvotes int, "
                               "downvotes int, num_comments int, created_utc double, url string, source_url string")
    import json

    value = json.loads(df.select(encode_record(*POST_FIELDS)).first()[0])
    assert list(value) == POST_FIELDS
    assert value["text"] == row[1] and value["author"] is None and value["created_utc"] == 1.7e9
    back = df.select(decode_value(encode_record(*POST_FIELDS)).alias("p")).first()["p"]
    assert back["text"] == row[1] and back["created_utc"] == dt.datetime(2023, 11, 14, 22, 13, 20)
