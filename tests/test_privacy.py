"""Names of deleted accounts are erased from every table, against plain Python."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from feedmill import schemas
from feedmill.functions.redaction import replace_author
from feedmill.plans import privacy
from feedmill.plans.snapshot import Snapshot
from feedmill.plans.workspace import fresh_workspace
from feedmill.sources.versions import Quarantine, VersionedTable
from tests import brute
from tests.compare import spark_rows
from tests.helpers import tables


# All messages here are made up.
@pytest.mark.parametrize(
    "before, after",
    [
        (b'{"id":"a","author":"ann","x":{"author":"bob"}}', b'{"id":"a","author":"None","x":{"author":"bob"}}'),
        (b' { "author" : 12.50 , "n" : 1e400, "text":"\\"author\\":\\"ann\\"" } ', b' { "author" : "None" , "n" : 1e400, "text":"\\"author\\":\\"ann\\"" } '),
        (b'{"\\u0061uthor":"ann","author":"ann","k":[1,{"author":2}]}', b'{"\\u0061uthor":"None","author":"None","k":[1,{"author":2}]}'),
        (b'{"text":"\xff\xc3","author":"a\xffn","n":' + b"9" * 5000 + b"}", b'{"text":"\xff\xc3","author":"None","n":' + b"9" * 5000 + b"}"),
        (b"{}", b"{}"),
    ],
)
def test_only_the_own_author_changes(before, after):
    assert replace_author(before, "None") == after


def named(author) -> bool:
    return author is not None and author != "None"


def cleaned(value: bytes | None) -> object:
    """A message as parsed, with the placeholder as its author."""
    return {**json.loads(bytes(value).decode("utf-8", "replace")), "author": "None"}


def plain(row) -> dict:
    return {k: bytes(v) if isinstance(v, bytearray) else v for k, v in row.asDict().items()}


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_names_go_from_all_tables(spark, name, monkeypatch):
    s = Snapshot(spark, tables(name))
    ws = fresh_workspace(s, "test-erase")
    listings = VersionedTable(f"{ws.root}/listings", schemas.SUBMISSION, s.path("submissions"))
    messages = VersionedTable(f"{ws.root}/messages", schemas.ENVELOPE, s.path("topic_messages"))
    run = lambda: privacy.erase_deleted_authors(spark, listings, ws.target, messages, ws.quarantined)

    latest = {}
    for r in s.submissions.collect():
        place = (r.fetched_at, r.fetch_id, -r.hot_rank)
        if r.id not in latest or place >= latest[r.id][0]:
            latest[r.id] = place, r.author
    gone = {i for i, (_, author) in latest.items() if author is None}
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for at, rows in enumerate((s.submissions, s.stored)):
        for r in rows.select("id", "author").collect():
            if r.id in gone and named(r.author):
                counts[r.id][at] += 1
    position, topic = ("topic", "partition", "offset"), {}
    for at, table in ((2, messages), (3, ws.quarantined)):
        rows = [plain(r) for r in table.scan(spark).selectExpr("topic", "partition", "offset", "value", "unix_micros(timestamp) AS timestamp").collect()]
        want = Counter()
        for r, d in zip(rows, brute.decoded_rows(rows)):
            hit = d["id"] in gone and named(d["author"])
            if hit:
                counts[d["id"]][at] += 1
            want[(*(r[k] for k in position), json.dumps(cleaned(r["value"]), sort_keys=True) if hit else r["value"])] += 1
        topic[at] = want, {r[:3] for r in want if isinstance(r[3], str)}

    # The job dies when it has cleaned all but the quarantine; the next one cleans the rest.
    class Stopped(Exception):
        pass

    def stop(*_args, **_kwargs):
        raise Stopped

    whole = {i: tuple(c) for i, c in counts.items()}
    assert whole
    if any(c[3] for c in whole.values()):
        with monkeypatch.context() as patch:
            patch.setattr(Quarantine, "replace", stop)
            with pytest.raises(Stopped):
                run()
        assert {r[0]: r[1:] for r in spark_rows(run())} == {i: (0, 0, 0, c[3]) for i, c in whole.items() if c[3]}
    else:
        assert {r[0]: r[1:] for r in spark_rows(run())} == whole
    assert run().count() == 0

    assert listings.scan(spark).count() == s.submissions.count()
    assert not [r for r in listings.scan(spark).select("id", "author").collect() if r.id in gone and named(r.author)]
    erased = lambda r: (*r[:2], "None", *r[3:]) if r[0] in gone and named(r[2]) else r
    assert Counter(spark_rows(ws.target.scan(spark))) == Counter(map(erased, spark_rows(s.stored)))
    for at, table in ((2, messages), (3, ws.quarantined)):
        want, changed = topic[at]
        got = Counter()
        for r in map(plain, table.scan(spark).select(*position, "value").collect()):
            place = tuple(r[k] for k in position)
            text = place in changed and (*place, json.dumps(cleaned(r["value"]), sort_keys=True))
            got[text if text in want else (*place, r["value"])] += 1
        assert got == want


def test_report_of_a_whole_run(spark, tmp_path):
    """Made-up posts: "a" lost its author, "b" has one again, "c" never had a name."""
    import datetime as dt

    at = [dt.datetime(2025, 5, day) for day in (1, 2)]
    listing = lambda post, author, day: (post, "t", "", "u", "/p", author, "f", 1, 1, 1.0, 1, day, at[day])
    rows = [listing("a", "ann", 0), listing("a", "ann", 0), listing("a", None, 1), listing("b", None, 0), listing("b", "bob", 1), listing("c", None, 0)]
    value = lambda post, author: json.dumps({"id": post, "author": author, "more": [1]}).encode()
    message = lambda post, author, offset: (None, value(post, author), "t", 0, offset, at[1], 0)
    table = lambda name, schema, rows: (t := VersionedTable(f"{tmp_path}/{name}", schema), t.append(spark.createDataFrame(rows, schema)))[0]
    stored = [("a", "t", "ann", "f", 1, 0, 1, None, "u", "u"), ("b", "t", "bob", "f", 1, 0, 1, None, "u", "u")]
    four = (
        table("listings", schemas.SUBMISSION, rows), table("stored", schemas.STORED, stored),
        table("messages", schemas.ENVELOPE, [message("a", "ann", 0), message("b", "bob", 1), message("a", "None", 2), (None, None, "t", 0, 3, at[1], 0)]),
        table("quarantine", schemas.QUARANTINED, [("t", 0, 9, value("a", "ann"), "no text", at[1])]),
    )
    assert spark_rows(privacy.erase_deleted_authors(spark, *four)) == [("a", 2, 1, 1, 1)]
    assert Counter(r.value and bytes(r.value) for r in four[2].scan(spark).collect()) == Counter([value("a", "None"), value("a", "None"), value("b", "bob"), None])
    assert privacy.erase_deleted_authors(spark, *four).count() == 0
