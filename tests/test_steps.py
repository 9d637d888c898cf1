"""The steps a run must take, observed on a staged workspace."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from feedmill.plans.ingest import ingest
from feedmill.plans.producer import publish_new_posts
from feedmill.plans.snapshot import Snapshot
from feedmill.plans.workspace import fresh_workspace, open_workspace, with_messages
from feedmill.sources.topic import FileTopic
from feedmill.streaming import load
from tests.compare import spark_rows
from tests.helpers import tables

ENVELOPE_KEYS = ["topic", "partition", "offset"]


def test_rate_limited_load_takes_small_batches_and_commits_each(spark):
    s = Snapshot(spark, tables("sf0.01"))
    ws = with_messages(fresh_workspace(s, "steps-rate"), s.messages, 1000)
    # Without a quarantine each batch is read once, so Spark's row counts are its sizes.
    q = load.run_load(spark, ws.topic, ws.target, ws.checkpoint(), max_per_trigger=1)
    sizes = [p["numInputRows"] for p in q.recentProgress if p["numInputRows"]]
    assert len(sizes) > 1 and max(sizes) <= 1000 and sum(sizes) == s.messages.count()
    commits = os.listdir(ws.checkpoint().removeprefix("file:") + "/commits")
    assert len([c for c in commits if c.isdigit()]) == len(q.recentProgress)


def test_publish_leaves_existing_messages_untouched(spark):
    s = Snapshot(spark, tables("odd"))
    ws = fresh_workspace(s, "steps-publish")
    ws.topic.ensure(spark)
    before = Counter(spark_rows(ws.topic.read(spark)))
    run = publish_new_posts(s.submissions, s.feeds, ws.cursors, ws.topic)
    after = Counter(spark_rows(ws.topic.read(spark)))
    new = Counter(spark_rows(run.messages))
    assert after - new == before and sum(new.values()) == run.records.count() > 0


def test_rerunning_a_whole_ingest_changes_nothing(spark):
    s = Snapshot(spark, tables("sf0.001"))
    ws = fresh_workspace(s, "steps-rerun")
    sent, results = [], []
    for _ in range(2):
        again = open_workspace(s, ws.root)  # as a later run would find it
        run = ingest(s.submissions, s.feeds, again.cursors, again.topic, again.target, again.checkpoint(), again.quarantine)
        sent.append(sum(r["posts"] for r in run.counts.collect()))
        results.append(Counter(spark_rows(again.target.scan(spark))))
    assert results[0] == results[1] and sent[0] > 0 and sent[1] == 0


def test_run_writes_only_what_is_new(spark):
    s = Snapshot(spark, tables("sf0.001"))
    ws = fresh_workspace(s, "steps-new-only")
    run = ingest(s.submissions, s.feeds, ws.cursors, ws.topic, ws.target, ws.checkpoint(), ws.quarantine)
    assert set(os.listdir(ws.root.removeprefix("file:"))) == {"topic", "target", "cursors", "quarantine", "checkpoints"}
    assert spark.read.parquet(ws.topic.path).count() == run.records.count() > 0
    assert ws.target.added(spark).join(s.stored, "id", "left_semi").isEmpty()
    assert ws.target.added(spark).count() + s.stored.count() == ws.target.scan(spark).count()
    assert spark.read.parquet(ws.cursors.path).count() == run.records.select("feed").distinct().count()


def test_failed_publish_leaves_the_cursors(spark):
    class Unreachable:
        def publish(self, records):
            raise ConnectionError("no broker")

    s = Snapshot(spark, tables("sf0.001"))
    ws = fresh_workspace(s, "steps-no-publish")
    with pytest.raises(ConnectionError):
        ingest(s.submissions, s.feeds, ws.cursors, Unreachable(), ws.target, ws.checkpoint())
    assert ws.cursors.read(spark).count() == s.cursors.count()


def test_segmented_topic_is_read_in_offset_order(spark):
    s = Snapshot(spark, tables("sf0.01"))
    ws = with_messages(fresh_workspace(s, "steps-order"), s.messages, 100)
    out = ws.root + "/tally"
    load.run_partition_tally(ws.topic.read_stream(spark, max_files_per_trigger=1), out, ws.checkpoint("tally"))
    rows = spark.read.parquet(out).collect()
    per_batch = Counter()
    last_seen: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["partition"], r["batch_id"])):
        per_batch[r["batch_id"]] += r["messages"]
        assert r["first_offset"] > last_seen.get(r["partition"], -1)
        last_seen[r["partition"]] = r["last_offset"]
    assert max(per_batch.values()) <= 100 and sum(per_batch.values()) == s.messages.count()


def test_segments_are_written_by_one_job_and_streamed_in_offset_order(spark, tmp_path):
    # Made-up messages of two partitions, the second one shorter, written in two goes.
    topic = FileTopic(str(tmp_path / "topic"))
    messages = spark.range(240).selectExpr(
        "cast(null as binary) AS key", "cast(cast(id as string) as binary) AS value", "'feed_posts' AS topic", "cast(id % 3 = 0 as int) AS partition",
        "id AS offset", "timestamp_micros(id) AS timestamp", "0 AS timestampType",
    )
    for low in (0, 120):
        topic.write(messages.where(F.col("offset").between(low, low + 119)).repartition(5), segment_size=10)
    files = sorted((tmp_path / "topic").glob("partition=*/*.parquet"), key=lambda f: f.stat().st_mtime_ns)
    writes = [re.search(r"part-\d+-([0-9a-f-]{36})", f.name)[1] for f in files]
    assert len(set(writes)) == 2 and writes == sorted(writes, key=writes.index)
    seen = {0: [], 1: []}
    for f in files:
        offsets = [r["offset"] for r in spark.read.parquet(str(f)).select("offset").collect()]
        assert len(offsets) <= 10
        seen[int(f.parent.name[-1])] += offsets
    assert seen == {0: [i for i in range(240) if i % 3], 1: list(range(0, 240, 3))}
