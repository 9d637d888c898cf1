"""Laws checked on generated rows: round trip, dense numbering, cursors never fall."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedmill.functions import encode_record
from feedmill.operators.messages import decode_text
from feedmill.operators.positions import positions_within, with_max_before
from feedmill.schemas import CURSOR, FEED, POST_FIELDS, RECORD

TEXT = st.one_of(st.none(), st.text(max_size=40))
INT32 = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
EPOCH = st.one_of(st.none(), st.integers(min_value=-62135596800, max_value=253402300799).map(float))
RECORDS = st.lists(
    st.tuples(st.text(min_size=1, max_size=10), TEXT, TEXT, TEXT, INT32, INT32, INT32, EPOCH, TEXT, TEXT),
    min_size=1,
    max_size=25,
)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(rows=RECORDS)
def test_decoding_an_encoded_record_returns_it(spark, rows):
    df = spark.createDataFrame(rows, RECORD)
    back = decode_text(df.select(encode_record(*POST_FIELDS).alias("v")), "v", keep=[]).collect()
    for want, got in zip(rows, back):
        for name, w, g in zip(POST_FIELDS, want, got):
            if name == "created_utc":
                w = None if w is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=w)
            assert w == g, (name, w, g)


@SLOW
@given(
    groups=st.lists(st.integers(min_value=0, max_value=4), min_size=1, max_size=120),
    hot=st.integers(min_value=0, max_value=200),
)
def test_positions_are_dense_and_ordered_within_groups(spark, groups, hot):
    # A hot group holds a large share of the rows.
    keys = groups + [9] * hot
    rows = [(g, i * 7 % 1001, i) for i, g in enumerate(keys)]
    df = spark.createDataFrame(rows, "g int, o int, u int").repartition(5)
    got = positions_within(df, "g", ["o", "u"], name="pos").collect()
    by_group = defaultdict(list)
    for r in got:
        by_group[r["g"]].append(((r["o"], r["u"]), r["pos"]))
    assert len(got) == len(rows)
    for members in by_group.values():
        ordered = [p for _, p in sorted(members)]
        assert ordered == list(range(len(members)))


@SLOW
@given(
    rows=st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.floats(-1e6, 1e6))), min_size=1, max_size=120),
    hot=st.integers(min_value=0, max_value=150),
)
def test_running_max_of_earlier_rows(spark, rows, hot):
    # A hot group holds a large share of the rows.
    data = [(g, i, v) for i, (g, v) in enumerate(rows)] + [(7, len(rows) + j, float(j % 13)) for j in range(hot)]
    df = spark.createDataFrame(data, "g int, o int, v double").repartition(4)
    got = {r["o"]: r["m"] for r in with_max_before(df, "g", ["o"], "v", name="m").collect()}
    assert len(got) == len(data)
    for g, o, _ in data:
        earlier = [v for g2, o2, v in data if g2 == g and o2 < o and v is not None]
        assert got[o] == (max(earlier) if earlier else None)


PIECES = st.sampled_from(
    ["http://", "https://", "HTTPS://", "xhttp://", "ftp://", "a", "é", "/", ").", " ", "\t", "\n", "\xa0",
     "　", " ", "​", "\x1c", "\x85", " ", "﻿", "q=1#x"]
)


@SLOW
@given(bodies=st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=1, max_size=30))
def test_first_url_matches_python_whitespace(spark, bodies):
    import re

    from feedmill.functions import first_url

    # Python's \s on str is exactly the white-space class the pattern lists.
    pattern = re.compile(r"https?://[^\s]+")
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in df.select(first_url("body")).collect()]
    want = [(m.group(0) if (m := pattern.search(b)) else None) for b in bodies]
    assert got == want
