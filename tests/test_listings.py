"""Producer edge cases on small listings built here (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from feedmill.operators import listings
from feedmill.schemas import CURSOR, FEED, SUBMISSION

T0 = dt.datetime(2025, 3, 1, 6, 0)
T1 = dt.datetime(2025, 3, 2, 6, 0)


def _entry(id_, feed, rank, fetch, at, created, title="t", body="", author="a"):
    return (id_, title, body, f"https://x.example/{id_}", f"/r/{feed}/comments/{id_}/s/", author, feed, 1, 0, created,
            rank, fetch, at)


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        # Feed "Alpha" (configured as "alpha", limit 2): an old fetch, then the latest.
        _entry("a1", "Alpha", 1, 10, T0, 100.0),
        _entry("a9", "Alpha", 2, 10, T0, 900.0),
        _entry("a2", "Alpha", 1, 11, T1, 200.0),
        _entry("a2", "Alpha", 1, 11, T1, 200.0),  # an exact copy of the row above
        _entry("a3", "Alpha", 5, 11, T1, 300.0),  # rank gap: still the second entry
        _entry("a4", "Alpha", 6, 11, T1, 400.0),  # third entry: beyond N
        # Feed "Beta" (limit NULL -> default): the cursor equals one entry, another has no time.
        _entry("b1", "Beta", 1, 20, T1, 50.0),
        _entry("b2", "Beta", 2, 20, T1, None),
        _entry("b3", "Beta", 3, 20, T1, 51.0, author=None),
        _entry("b3", "Beta", 4, 20, T1, 51.0, author=None),  # the same id at a second rank
        # A disabled feed and an unconfigured one.
        _entry("c1", "Gamma", 1, 30, T1, 999.0),
        _entry("d1", "Delta", 1, 40, T1, 999.0),
    ]
    subs = spark.createDataFrame(rows, SUBMISSION)
    feeds = spark.createDataFrame(
        [("alpha", 2, True, T0), ("Beta", None, True, T0), ("Gamma", 5, False, T0), ("Empty", 3, True, T0)], FEED
    )
    # Beta's cursor: a manual reset wrote a lower value after 50.0; alpha has no cursor yet.
    cursors = spark.createDataFrame([("beta", 50.0, T0), ("BETA", 10.0, T1), ("beta", None, T1)], CURSOR)
    return subs, feeds, cursors


def test_feed_select_ignores_case_and_drops_disabled_and_unknown(tables):
    subs, feeds, _ = tables
    got = {r["id"] for r in listings.feed_select(subs, feeds).collect()}
    assert got == {"a1", "a9", "a2", "a3", "a4", "b1", "b2", "b3"}


def test_top_n_counts_entries_not_ranks_and_copies_once(tables):
    subs, feeds, _ = tables
    got = sorted((r["fetch_id"], r["hot_rank"], r["id"]) for r in listings.feed_top_n(subs, feeds, 1000).collect())
    assert got == [(10, 1, "a1"), (10, 2, "a9"), (11, 1, "a2"), (11, 5, "a3"),
                   (20, 1, "b1"), (20, 2, "b2"), (20, 3, "b3"), (20, 4, "b3")]


def test_run_records(tables):
    subs, feeds, cursors = tables
    recs = {r["id"]: r for r in listings.run_records(subs, feeds, cursors).collect()}
    # Only the latest fetch counts; a4 is beyond N; b1 ties the cursor; b2 has no time;
    # b3 is listed twice and published once, with the placeholder author.
    assert set(recs) == {"a2", "a3", "b3"}
    assert recs["b3"]["author"] == "None" and recs["b3"]["downvotes"] == 0
    assert recs["a2"]["url"] == "https://www.feeds.example/r/Alpha/comments/a2/s/"
    assert recs["a2"]["source_url"] == "https://x.example/a2"
