"""Producer runs, loads and recovery, checked against plain-Python expectations."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedmill.plans import reports, runs
from feedmill.plans.sql import reference_sql
from feedmill.sources.tables import read_messages, read_stored, table_path
from tests import brute
from tests.compare import duck_connection, spark_rows
from tests.helpers import norm_ts, tables

SETS = ["odd", "sf0.001"]


def _stored_rows(spark, folder):
    return spark_rows(read_stored(spark, table_path(folder, "stored_posts")))


def _topic(spark, folder):
    raw = read_messages(spark, table_path(folder, "topic_messages"))
    rows = [
        {"value": r["value"], "topic": r["topic"], "partition": r["partition"], "offset": r["offset"], "timestamp": r["ts"]}
        for r in raw.selectExpr("value", "topic", "partition", "offset", "unix_micros(timestamp) AS ts").collect()
    ]
    return brute.decoded_rows(rows)


def _fields(r: dict) -> tuple:
    return tuple(norm_ts(r[f]) if f == "created_utc" else r[f] for f in brute.FIELDS)


def _records(folder, from_start=False):
    """Records of one run, from the reference SQL, as stored rows."""
    con = duck_connection(folder)
    if from_start:
        con.execute("CREATE OR REPLACE VIEW cursors AS SELECT * FROM read_parquet('%s') WHERE false" % table_path(folder, "cursors"))
    out = {}
    for row in con.execute(reference_sql("publish_new_posts")).fetchall():
        r = dict(zip(brute.FIELDS, row))
        r["created_utc"] = brute._from_epoch(r["created_utc"]) if r["created_utc"] is not None else None
        out[r["id"]] = r
    return out


def _final_table(spark, folder, extra: dict[str, dict] | None = None) -> Counter:
    """Stored rows, plus per other id its earliest valid message, else its extra record."""
    stored = _stored_rows(spark, folder)
    stored_ids = {r[0] for r in stored}
    best = brute.earliest_valid(_topic(spark, folder))
    rows = list(stored)
    for i, r in best.items():
        if i not in stored_ids:
            rows.append(_fields(r))
    for i, r in (extra or {}).items():
        if i not in stored_ids and i not in best and r["text"] is not None:
            rows.append(_fields(r))
    return Counter(rows)


@pytest.fixture(scope="module", params=SETS)
def folder(request):
    return tables(request.param)


def test_load_new_posts_appends_earliest_of_new_ids(spark, folder):
    got = Counter(spark_rows(runs.load_new_posts(spark, folder)))
    stored_ids = {r[0] for r in _stored_rows(spark, folder)}
    best = brute.earliest_valid(_topic(spark, folder))
    assert got == Counter(_fields(r) for i, r in best.items() if i not in stored_ids)


@pytest.mark.parametrize(
    "name", ["replay_earliest", "resume_load_after_stop", "load_to_jdbc_table", "insert_if_absent"]
)
def test_load_variants_end_with_each_post_once(spark, folder, name):
    got = Counter(spark_rows(getattr(runs, name)(spark, folder)))
    assert got == _final_table(spark, folder)


def test_load_in_micro_batches(spark, folder):
    got = spark_rows(runs.load_in_micro_batches(spark, folder))
    stored = _stored_rows(spark, folder)
    rows = _topic(spark, folder)
    valid: dict[str, set] = {}
    for r in rows:
        if brute.is_valid(r):
            valid.setdefault(r["id"], set()).add(_fields(r))
    ids = [r[0] for r in got]
    assert len(ids) == len(set(ids))
    stored_ids = {r[0] for r in stored}
    assert set(ids) == stored_ids | set(valid)
    assert Counter(r for r in got if r[0] in stored_ids) == Counter(stored)
    best = brute.earliest_valid(rows)
    for r in got:
        if r[0] not in stored_ids:
            assert r in valid[r[0]]
            if len(valid[r[0]]) == 1:
                assert r == _fields(best[r[0]])


def test_history_ingest(spark, folder):
    con = duck_connection(folder)
    sql = reference_sql("backfill_publish_history")
    hist = {(f, i) for f, i, *_ in con.execute(sql).fetchall()}
    recs = con.execute(
        "SELECT s.fetch_id, s.hot_rank, s.fetched_at, r.* FROM (" + reference_sql("post_record") + ") r "
        "JOIN (SELECT DISTINCT fetch_id, hot_rank, fetched_at FROM submissions) s USING (fetch_id, hot_rank)"
    ).fetchall()
    first: dict[str, tuple] = {}
    for fetch_id, hot_rank, fetched_at, *rec in recs:
        rid = rec[2]
        if (fetch_id, rid) not in hist:
            continue
        key = (fetched_at, fetch_id, hot_rank)
        if rid not in first or key < first[rid][0]:
            first[rid] = (key, rec[2:])
    extra = {}
    for rid, (_, rec) in first.items():
        r = dict(zip(brute.FIELDS, rec))
        r["created_utc"] = brute._from_epoch(r["created_utc"]) if r["created_utc"] is not None else None
        extra[rid] = r
    got = Counter(spark_rows(runs.history_ingest(spark, folder)))
    assert got == _final_table(spark, folder, extra)


def test_drain_and_stop_counts_every_message_once(spark, folder):
    got = {r["partition"]: (r["messages"], r["first_offset"], r["last_offset"]) for r in runs.drain_and_stop(spark, folder).collect()}
    msgs = read_messages(spark, table_path(folder, "topic_messages"))
    want = {
        r[0]: (r[1], r[2], r[3])
        for r in msgs.groupBy("partition").agg(F.count("*"), F.min("offset"), F.max("offset")).collect()
    }
    assert got == want


def test_topic_stream_scan_is_the_topic(spark, folder):
    got = Counter(spark_rows(runs.topic_stream_scan(spark, folder)))
    assert got == Counter(spark_rows(read_messages(spark, table_path(folder, "topic_messages"))))


def test_flatten_post_equals_batch_decode(spark, folder):
    got = Counter(spark_rows(runs.flatten_post(spark, folder)))
    want = Counter(r[3:] for r in spark_rows(reports.json_decode(spark, folder)))
    assert got == want


def test_ensure_target_table_creates_only_if_absent(spark, tmp_path):
    from feedmill.sources.target import ParquetTarget

    target = ParquetTarget(str(tmp_path / "target"))
    target.ensure(spark)
    assert target.scan(spark).count() == 0
    one = spark.createDataFrame([("a", "t")], "id string, text string")
    target.append(one)
    target.ensure(spark)
    rows = target.scan(spark).collect()
    assert len(rows) == 1 and rows[0]["downvotes"] == 0
