"""Replays, refreshes and repairs of stored posts, scheduled runs and activity, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedmill import schemas
from feedmill.operators.positions import with_previous
from feedmill.operators.sites import source_sites
from feedmill.plans import reports, runs, upkeep
from feedmill.plans.ingest import reported_ingest
from feedmill.plans.snapshot import Snapshot
from feedmill.plans.workspace import fresh_workspace
from feedmill.sources.versions import Quarantine, VersionedTarget
from feedmill.session import new_run_dir
from tests import brute
from tests.compare import spark_rows
from tests.helpers import norm_ts, tables


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def snapshot(request, spark) -> Snapshot:
    return Snapshot(spark, tables(request.param))


def decoded(messages) -> list[dict]:
    rows = messages.selectExpr("value", "topic", "partition", "offset", "unix_micros(timestamp) AS timestamp").collect()
    return brute.decoded_rows([r.asDict() for r in rows])


def quarantined(s: Snapshot):
    return s.spark.read.parquet(s.path("quarantined_messages"))


def fields(r: dict) -> tuple:
    return tuple(norm_ts(r[f]) if f == "created_utc" else r[f] for f in brute.FIELDS)


class Stopped(Exception):
    """Stands for a job that dies at this point."""


def stop(*_args, **_kwargs):
    raise Stopped


# Quarantine -----------------------------------------------------------------


def expected_replay(s: Snapshot) -> tuple[Counter, set]:
    stored, best, failing = {r.id for r in s.stored.select("id").collect()}, {}, set()
    for r in decoded(quarantined(s)):
        place = (r["timestamp"], r["topic"], r["partition"], r["offset"])
        if not brute.is_valid(r):
            failing.add((*place, None if r["value"] is None else bytes(r["value"]), "no id" if r["id"] is None else "no text"))
        elif r["id"] not in stored and (r["id"] not in best or place < best[r["id"]][0]):
            best[r["id"]] = place, r
    return Counter(fields(r) for _, r in best.values()), failing


def still_held(ws) -> list[tuple]:
    rows = ws.quarantined.scan(ws.spark).selectExpr("unix_micros(timestamp) AS at", "topic", "partition", "offset", "value", "reason").collect()
    return [(r.at, r.topic, r.partition, r.offset, None if r.value is None else bytes(r.value), r.reason) for r in rows]


def test_quarantine_replay(spark, snapshot, monkeypatch):
    ws = fresh_workspace(snapshot, "test-replay")
    want, failing = expected_replay(snapshot)
    before = len(still_held(ws))
    # The job dies after the append: posts are stored, the quarantine is as it was.
    with monkeypatch.context() as patch:
        patch.setattr(Quarantine, "replace", stop)
        with pytest.raises(Stopped):
            upkeep.replay_quarantine(spark, ws.quarantined, ws.target)
    assert len(still_held(ws)) == before
    assert upkeep.replay_quarantine(spark, ws.quarantined, ws.target).count() == 0
    assert Counter(spark_rows(ws.target.added(spark))) == want and want
    held = still_held(ws)
    assert len(held) == len(failing) < before and set(held) == failing
    assert upkeep.replay_quarantine(spark, ws.quarantined, ws.target).count() == 0
    assert set(still_held(ws)) == failing


def test_loads_go_on_after_a_replay(spark):
    s = Snapshot(spark, tables("odd"))
    ws = fresh_workspace(s, "test-replay-then-load")
    upkeep.replay_quarantine(spark, ws.quarantined, ws.target)
    kept = {r[1:4] for r in still_held(ws)}
    runs._load(ws)
    rejected = {(r["topic"], r["partition"], r["offset"]) for r in decoded(s.messages) if not brute.is_valid(r)}
    held = [r[1:4] for r in still_held(ws)]
    assert len(held) == len(set(held)) and set(held) == kept | rejected


# Versioned target -------------------------------------------------------------


def test_failed_rewrite_leaves_the_table(spark, monkeypatch):
    target = VersionedTarget(new_run_dir(spark, "test-versions"))
    target.ensure(spark)
    target.append(spark.createDataFrame([("a", "old")], "id string, text string"))
    new = target.scan(spark).withColumn("text", F.lit("new"))
    broken = new.withColumn("text", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        target.replace(broken)
    # All rows written, but the job dies before the commit.
    with monkeypatch.context() as patch:
        patch.setattr(spark, "range", stop)
        with pytest.raises(Stopped):
            target.replace(new)
    assert [(r.text, r.downvotes) for r in target.scan(spark).collect()] == [("old", 0)] and target.version(spark) == 0
    old = target.scan(spark)
    target.replace(new)
    target.append(spark.createDataFrame([("b", "later")], "id string, text string"))
    assert sorted(r.text for r in target.scan(spark).collect()) == ["later", "new"] and target.version(spark) == 1
    assert [r.text for r in old.collect()] == ["old"]


def test_second_refresh_changes_nothing(spark, snapshot):
    ws = fresh_workspace(snapshot, "test-refresh")
    upkeep.refresh_figures(ws.target, snapshot.submissions)
    once = Counter(spark_rows(ws.target.scan(spark)))
    assert once != Counter(spark_rows(snapshot.stored)) and sum(once.values()) == snapshot.stored.count()
    upkeep.refresh_figures(ws.target, snapshot.submissions)
    assert Counter(spark_rows(ws.target.scan(spark))) == once


def test_repaired_creation_times(spark, snapshot):
    sent, listed = {}, {}
    for r in decoded(snapshot.messages):
        place = (r["timestamp"], r["partition"], r["offset"])
        if brute.is_valid(r) and r["created_utc"] is not None and (r["id"] not in sent or place < sent[r["id"]][0]):
            sent[r["id"]] = place, norm_ts(r["created_utc"])
    for r in snapshot.submissions.where("created_utc is not null").collect():
        place = (r.fetched_at, r.fetch_id, r.hot_rank)
        if r.id not in listed or place < listed[r.id][0]:
            listed[r.id] = place, norm_ts(brute._from_epoch(r.created_utc))
    at, want = brute.FIELDS.index("created_utc"), Counter()
    for row in spark_rows(snapshot.stored):
        known = row[at] or sent.get(row[0], (0, None))[1] or listed.get(row[0], (0, None))[1]
        want[(*row[:at], known, *row[at + 1 :])] += 1
    got = Counter(spark_rows(runs.repair_creation_times(spark, snapshot.root)))
    assert got == want and want != Counter(spark_rows(snapshot.stored))


# Scheduled runs -----------------------------------------------------------------


def test_scheduled_runs(spark, snapshot):
    rows = runs.scheduled_runs(spark, snapshot.root).collect()
    feeds = {r.subreddit for r in snapshot.feeds.where("enabled").collect()}
    by_run = {run: {r.subreddit: r for r in rows if r.run == run} for run in (1, 2)}
    assert len(rows) == 2 * len(feeds) and set(by_run[1]) == set(by_run[2]) == feeds
    assert all(0 <= r.stored <= r.sent for r in rows) and sum(r.sent for r in rows) > 0
    cursors = {r.subreddit: r.last_processed for r in reports.cursor_read(spark, snapshot.root).collect()}
    for feed in feeds:
        first, second = by_run[1][feed], by_run[2][feed]
        assert cursors[feed] <= first.last_processed <= second.last_processed
        assert first.sent or first.last_processed == cursors[feed]
        assert second.sent or second.last_processed == first.last_processed


def test_report_counts_what_the_run_stored(spark, tmp_path):
    # Made-up listings: "a" is stored already, "b" is on the topic, "c" has no title, "d" is new.
    at = dt.datetime(2025, 5, 1)
    listing = lambda post, title, rank: (post, title, "", "u", "/p", "x", "Feed", 1, 1, 100.0 + rank, rank, 1, at)
    s = spark.createDataFrame([listing("a", "A", 1), listing("b", "B", 2), listing("c", None, 3), listing("d", "D", 4)], schemas.SUBMISSION)
    feeds = spark.createDataFrame([("feed", None, True, at), ("empty", None, True, at), ("off", None, False, at)], schemas.FEED)
    for name, schema in (("topic_messages", schemas.ENVELOPE), ("stored_posts", schemas.STORED), ("cursors", schemas.CURSOR)):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    ws = fresh_workspace(Snapshot(spark, str(tmp_path)), "test-report")
    ws.target.ensure(spark)
    ws.target.append(spark.createDataFrame([("a", "A")], "id string, text string"))
    run = lambda: {r.subreddit: tuple(r)[1:] for r in reported_ingest(s, feeds, ws.cursors, ws.topic, ws.target, ws.checkpoint(), ws.quarantine).collect()}
    assert run() == {"feed": (4, 2, 104.0), "empty": (0, 0, 0.0)}
    assert run() == {"feed": (0, 0, 104.0), "empty": (0, 0, 0.0)}


# Activity -----------------------------------------------------------------------


def test_posts_per_hour(spark, snapshot):
    ids = defaultdict(set)
    for r in decoded(snapshot.messages):
        if brute.is_valid(r) and r["created_utc"] is not None:
            ids[r["subreddit"], r["created_utc"].replace(minute=0, second=0, microsecond=0)].add(r["id"])
    got = {(r.subreddit, r.hour): r.posts for r in runs.posts_per_hour(spark, snapshot.root).collect()}
    assert got == {key: len(found) for key, found in ids.items()}


def test_ingest_delays(spark, snapshot):
    delays = defaultdict(list)
    for r in brute.earliest_valid(decoded(snapshot.messages)).values():
        if r["created_utc"] is not None:
            delays[r["subreddit"]].append((r["timestamp"] - round((r["created_utc"] - brute.EPOCH) / dt.timedelta(microseconds=1))) / 1e6)
    rows = {r.subreddit: r for r in reports.ingest_delays(spark, snapshot.root).collect()}
    assert set(rows) == set(delays)
    for feed, found in delays.items():
        found.sort()
        r, at = rows[feed], lambda percent: found[max(0, -(-len(found) * percent // 100) - 1)]
        assert r.posts == len(found) and r.max_delay == pytest.approx(found[-1])
        assert at(49) - 1e-6 <= r.median_delay <= at(51) + 1e-6 and at(94) - 1e-6 <= r.p95_delay <= at(96) + 1e-6


def test_trace_posts(spark, snapshot):
    want = defaultdict(lambda: [None, set(), None, 0, False])
    least = lambda a, b: b if a is None else min(a, b)
    for r in snapshot.submissions.selectExpr("id", "fetch_id", "unix_micros(fetched_at) AS at").collect():
        want[r.id][0] = least(want[r.id][0], r["at"])
        want[r.id][1].add(r.fetch_id)
    for r in filter(brute.is_valid, decoded(snapshot.messages)):
        want[r["id"]][2] = least(want[r["id"]][2], r["timestamp"])
        want[r["id"]][3] += 1
    for r in snapshot.stored.collect():
        want[r.id][4] = True
    got = spark_rows(reports.trace_posts(spark, snapshot.root))
    assert len(got) == len(want)
    assert {r[0]: r[1:] for r in got} == {i: (a, len(b), c, d, e) for i, (a, b, c, d, e) in want.items()}


def test_row_before_across_tasks(spark):
    # One group fills several tasks, others begin and end inside one.
    rows = [("big", i, i * i % 7) for i in range(3000)] + [(f"g{i % 40}", i, i) for i in range(200)]
    got = with_previous(spark.createDataFrame(rows, "g string, o int, v int").repartition(5), "g", ["o"], ["v"]).collect()
    last, want = {}, {}
    for g, o, v in sorted(rows):
        want[g, o], last[g] = last.get(g), v
    assert {(r.g, r.o): r.previous and r.previous.v for r in got} == want and len(got) == len(rows)


def test_site_of_links(spark):
    links = {
        "http://A.example/x": "a.example", "HTTPS://user@b.example:8080).": "b.example", "https://c.example?q=@d": "c.example", "https://[::1]:80/": "[::1]",
        "ftp://e.example": None, "https://": None, "https:///path": None, "https://ü.example:": "ü.example", "http://x@y@z.example#f": "z.example", None: None,
    }
    rows = [(str(i), link, None, i) for i, link in enumerate(links)] + [("own", "http://own.example", "http://own.example", 5), ("more", "http://a.example", "u", None)]
    got = {r.site: (r.posts, r.upvotes, r.place) for r in source_sites(spark.createDataFrame(rows, "id string, source_url string, url string, upvotes int")).collect()}
    assert set(got) == {site for site in links.values() if site}
    assert got["a.example"] == (2, 0, 1) and got["z.example"][2] == 2 and got["b.example"][2] == 6


def test_jobs_on_a_lasting_state(spark, tmp_path):
    from feedmill import __main__ as command

    landed, state = tables("odd"), str(tmp_path / "state")
    first = {r.subreddit: r for r in command.scheduled_run(spark, landed, state).collect()}
    second = {r.subreddit: r for r in command.scheduled_run(spark, landed, state).collect()}
    assert sum(r.sent for r in first.values()) > 0 and not any(r.sent or r.stored for r in second.values())
    assert {f: r.last_processed for f, r in first.items()} == {f: r.last_processed for f, r in second.items()}
    assert command.replay(spark, landed, state).count() > 0 and command.replay(spark, landed, state).count() == 0
    refreshed = command.refresh(spark, landed, state)
    repaired = command.repair(spark, landed, state)
    missing = lambda rows: rows.where("created_utc is null").count()
    assert refreshed.count() == repaired.count() and missing(repaired) < missing(refreshed)
