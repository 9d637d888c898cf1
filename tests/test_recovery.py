"""Failures between steps: every id still ends up stored exactly once."""

from __future__ import annotations

import os
import time
from pathlib import Path

from collections import Counter
from datetime import datetime

from feedmill import schemas, session
from feedmill.plans import runs
from feedmill.plans.snapshot import Snapshot
from feedmill.plans.workspace import fresh_workspace, with_messages
from feedmill.sources.tables import read_stored, table_path
from feedmill.sources.target import DERBY_DDL, JdbcTarget
from feedmill.streaming import load
from tests.compare import spark_rows
from tests.helpers import tables


def test_append_without_checkpoint_commit_then_rerun(spark):
    # The batch is appended, then the job dies before its offsets are
    # committed; the rerun reads the same messages again.
    s = Snapshot(spark, tables("sf0.001"))
    ws = fresh_workspace(s, "crash-after-append")
    ws.topic.ensure(spark)
    ws.target.ensure(spark)
    sink = load.insert_if_absent(ws.target, ws.quarantine)
    sink(load.decoded_stream(ws.topic.read(spark)), 0)
    once = Counter(spark_rows(ws.target.scan(spark)))
    load.run_load(spark, ws.topic, ws.target, ws.checkpoint(), ws.quarantine)
    assert Counter(spark_rows(ws.target.scan(spark))) == once
    ids = [r[0] for r in ws.target.ids(spark).collect()]
    assert len(ids) == len(set(ids))


def test_rerun_with_kept_checkpoint_adds_nothing(spark):
    s = Snapshot(spark, tables("sf0.001"))
    ws = fresh_workspace(s, "rerun-kept")
    load.run_load(spark, ws.topic, ws.target, ws.checkpoint(), ws.quarantine)
    first = Counter(spark_rows(ws.target.scan(spark)))
    q = load.run_load(spark, ws.topic, ws.target, ws.checkpoint(), ws.quarantine)
    assert all(p["numInputRows"] == 0 for p in q.recentProgress)
    assert Counter(spark_rows(ws.target.scan(spark))) == first


def test_quarantine_slice_is_replaced_on_retry(spark):
    s = Snapshot(spark, tables("odd"))
    ws = fresh_workspace(s, "quarantine-retry")
    ws.topic.ensure(spark)
    ws.target.ensure(spark)
    sink = load.insert_if_absent(ws.target, ws.quarantine)
    batch = load.decoded_stream(ws.topic.read(spark))
    sink(batch, 3)
    sink(batch, 3)
    rejected = spark.read.parquet(ws.quarantine)
    assert rejected.count() == rejected.select("topic", "partition", "offset").distinct().count() > 0


def test_jdbc_target_keeps_constraints(spark, tmp_path):
    # A throwaway embedded database made up for the test; no credentials.
    target = JdbcTarget(
        url=f"jdbc:derby:{tmp_path}/db;create=true",
        table="posts",
        properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
        ddl=DERBY_DDL,
    )
    target.ensure(spark)
    target.ensure(spark)
    stored = read_stored(spark, table_path(tables("sf0.001"), "stored_posts"))
    target.append(stored)
    assert Counter(spark_rows(target.scan(spark))) == Counter(spark_rows(stored))
    try:
        target.append(stored.limit(1))
        raised = False
    except Exception:
        raised = True
    assert raised, "the primary key must refuse a second row with the same id"


def test_files_with_old_times_are_loaded(spark):
    # Restored files keep their times; both halves of the topic must arrive.
    s = Snapshot(spark, tables("sf0.001"))
    ws = with_messages(fresh_workspace(s, "late-files"), s.messages.where("offset % 2 = 0"))
    out, checkpoint = f"{ws.root}/scan", ws.checkpoint("scan")
    load.run_to_files(ws.topic.read_stream(spark), out, checkpoint)
    before = set(Path(ws.topic.path).rglob("*.parquet"))
    ws.topic.write(s.messages.where("offset % 2 = 1"))
    month_ago = time.time() - 30 * 86400
    for file in set(Path(ws.topic.path).rglob("*.parquet")) - before:
        os.utime(file, (month_ago, month_ago))
    load.run_to_files(ws.topic.read_stream(spark), out, checkpoint)
    assert spark.read.parquet(out).count() == s.messages.count()


def test_replay_quarantines_each_message_once(spark):
    s = Snapshot(spark, tables("odd"))
    ws = fresh_workspace(s, "quarantine-replay")
    for checkpoint in ("first", "second"):
        load.run_load(spark, ws.topic, ws.target, ws.checkpoint(checkpoint), ws.quarantine)
    rejected = spark.read.parquet(ws.quarantine)
    assert rejected.count() == rejected.select("topic", "partition", "offset").distinct().count() > 0


def test_similar_table_name_does_not_stop_creation(spark, tmp_path):
    # A throwaway embedded database made up for the test; no credentials.
    settings = {"url": f"jdbc:derby:{tmp_path}/db;create=true", "properties": {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}, "ddl": DERBY_DDL}
    JdbcTarget(table="newxposts", **settings).ensure(spark)
    wanted = JdbcTarget(table="new_posts", **settings)
    assert not wanted.exists(spark)
    wanted.ensure(spark)
    assert wanted.exists(spark)


def test_resumed_load_keeps_what_the_first_half_stored(spark, tmp_path):
    # Made-up messages of one partition: the second half repeats a post with an
    # earlier time, which comes too late to be the one that is stored.
    def message(offset, post, text, second):
        value = bytearray(f'{{"id":"{post}","text":"{text}"}}', "utf-8")
        return (None, value, "feed_posts", 0, offset, datetime(2024, 1, 1, 0, 0, second), 0)

    rows = [message(0, "a", "first", 30), message(1, "b", "b", 31), message(2, "a", "late", 5), message(3, "c", "c", 33)]
    spark.createDataFrame(rows, schemas.ENVELOPE).write.parquet(table_path(str(tmp_path), "topic_messages"))
    spark.createDataFrame([], schemas.STORED).write.parquet(table_path(str(tmp_path), "stored_posts"))
    got = {r["id"]: r["text"] for r in runs.resume_load_after_stop(spark, str(tmp_path)).collect()}
    assert got == {"a": "first", "b": "b", "c": "c"}
    whole = {r["id"]: r["text"] for r in runs.load_new_posts(spark, str(tmp_path)).collect()}
    assert whole == {"a": "late", "b": "b", "c": "c"}


def test_load_to_jdbc_table_with_a_work_folder_given_as_uri(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "work_root", lambda _: f"file://{tmp_path}")
    ids = [r["id"] for r in runs.load_to_jdbc_table(spark, tables("sf0.001")).select("id").collect()]
    stored = read_stored(spark, table_path(tables("sf0.001"), "stored_posts"))
    assert len(ids) == len(set(ids)) and set(ids) > {r["id"] for r in stored.collect()}
