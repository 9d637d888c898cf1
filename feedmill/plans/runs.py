"""Jobs that publish and load, run in a fresh workspace over landed tables.

Each function opens a workspace (``feedmill.plans.workspace``), runs the
producer and/or the streaming load there exactly as a deployment would, and
returns what the job's outcome is read back as: records, messages, cursors
or the final target table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import schemas
from feedmill.functions.messages import value_to_text
from feedmill.operators import cursors as cur
from feedmill.operators import history, listings
from feedmill.operators.messages import drop_stored
from feedmill.operators.positions import positions_within
from feedmill.plans import privacy, upkeep
from feedmill.plans.ingest import ingest, reported_ingest
from feedmill.plans.producer import publish_new_posts as run_producer
from feedmill.plans.snapshot import Snapshot
from feedmill.plans.workspace import Workspace, fresh_workspace, with_messages
from feedmill.session import bounded_broadcast, count_bound, pin
from feedmill.sources.target import DERBY_DDL, JdbcTarget, ParquetTarget
from feedmill.sources.topic import FileTopic
from feedmill.sources.versions import VersionedTable
from feedmill.streaming import activity, load

POST_FIELDS = schemas.POST_FIELDS
ENVELOPE_KEYS = ["topic", "partition", "offset"]

# Messages per micro-batch of the rate-limited load.
MICRO_BATCH_MESSAGES = 1000

# Streams that share the rate-limited load.
LANES = 8


def _load(ws: Workspace, checkpoint: str = "load") -> None:
    load.run_load(ws.spark, ws.topic, ws.target, ws.checkpoint(checkpoint), ws.quarantine)


# Producer -------------------------------------------------------------------


def publish_new_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily producer run: publish each enabled feed's new posts, then commit cursors."""
    s = Snapshot(spark, tables_dir)
    ws = fresh_workspace(s, "publish")
    run = run_producer(s.submissions, s.feeds, ws.cursors, ws.topic)
    return run.records.select(*POST_FIELDS)


def topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's records published to the topic, read back with their new positions."""
    s = Snapshot(spark, tables_dir)
    ws = fresh_workspace(s, "topic-publish")
    run = run_producer(s.submissions, s.feeds, ws.cursors, ws.topic, commit=False)
    keys = run.messages.select(*ENVELOPE_KEYS) if run.messages is not None else s.messages.limit(0).select(*ENVELOPE_KEYS)
    back = ws.topic.read(spark).join(keys, ENVELOPE_KEYS, "left_semi")
    parsed = back.select(*ENVELOPE_KEYS, "timestamp", F.from_json(value_to_text("value"), schemas.RECORD).alias("_r"))
    return parsed.select(*ENVELOPE_KEYS, "timestamp", *[F.col(f"_r.{f}").alias(f) for f in POST_FIELDS])


def cursor_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a run, append its high-water marks to the cursor state, read the state back."""
    s = Snapshot(spark, tables_dir)
    ws = fresh_workspace(s, "cursor-commit")
    run_producer(s.submissions, s.feeds, ws.cursors, ws.topic)
    return cur.cursor_read(s.feeds, ws.cursors.read(spark))


# Target ---------------------------------------------------------------------


def ensure_target_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the target if absent (here it exists, so it is kept as is) and read it back."""
    target = ParquetTarget(Snapshot(spark, tables_dir).path("stored_posts"))
    target.ensure(spark)
    return target.scan(spark)


def table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the posts a run would add to the target, then read the target back."""
    from feedmill.plans.reports import new_posts_preview

    s = Snapshot(spark, tables_dir)
    ws = fresh_workspace(s, "table-append")
    ws.target.append(new_posts_preview(spark, tables_dir))
    return ws.target.scan(spark)


# Loads ----------------------------------------------------------------------


def load_new_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming load of the whole topic; returns the rows it appended."""
    s = Snapshot(spark, tables_dir)
    ws = fresh_workspace(s, "load")
    _load(ws)
    return ws.target.added(spark)


def load_in_micro_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load with at most 1000 messages per micro-batch; the final target table.

    The topic is dealt out to lanes by post id, and each lane is a stream of its own:
    small batches mostly wait, so several go on side by side.  No two lanes share a
    post, so each needs to know only the target as it was and what it added itself.
    """
    s = Snapshot(spark, tables_dir)
    ws = fresh_workspace(s, "load-batches")
    ws.target.ensure(spark)
    lane = F.pmod(F.xxhash64(F.coalesce("id", F.col("offset").cast("string"))), F.lit(LANES)).alias("lane")
    dealt = f"{ws.root}/lanes"
    load.decoded_stream(s.messages).select(*s.messages.columns, lane).write.partitionBy("lane").parquet(dealt)
    messages, folder, quarantine = spark.read.parquet(dealt), ws.target.folder(spark), ws.quarantine

    def run_lane(k: int) -> None:
        topic = FileTopic(f"{ws.root}/topic/{k}")
        topic.write(messages.where(F.col("lane") == k), MICRO_BATCH_MESSAGES)
        target = ParquetTarget(f"{folder}/{k}", ws.target.landed)
        kept: list[DataFrame] = []
        try:
            load.run_load(spark, topic, target, ws.checkpoint(f"load-{k}"), quarantine, 1, partial(load.insert_small_batches, kept=kept))
        finally:
            for frame in kept:
                frame.unpersist()

    with ThreadPoolExecutor(LANES) as lanes:
        list(lanes.map(run_lane, range(LANES)))
    return ws.target.scan(spark)


def replay_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, then replay the whole topic with a fresh checkpoint; the target is unchanged."""
    s = Snapshot(spark, tables_dir)
    ws = fresh_workspace(s, "replay")
    _load(ws, "first")
    _load(ws, "replay")
    return ws.target.scan(spark)


def resume_load_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the first half of each partition, stop, then resume from the checkpoint."""
    s = Snapshot(spark, tables_dir)
    msgs = s.messages
    sizes = msgs.groupBy("partition").agg(F.floor(F.count(F.lit(1)) / 2).alias("_half"))
    placed = positions_within(msgs, "partition", ["offset"], name="_pos").join(
        bounded_broadcast(sizes, count_bound(sizes)), "partition"
    )
    first = placed.where(F.col("_pos") < F.col("_half")).drop("_pos", "_half")
    rest = placed.where(F.col("_pos") >= F.col("_half")).drop("_pos", "_half")
    ws = with_messages(fresh_workspace(s, "resume"), first)
    _load(ws)
    ws.topic.write(rest)
    _load(ws)
    return ws.target.scan(spark)


def load_to_jdbc_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load into a relational table over JDBC (embedded Derby in the run folder)."""
    s = Snapshot(spark, tables_dir)
    ws = fresh_workspace(s, "jdbc")
    # The path alone: to Derby, two slashes after its name mean a server.
    target = JdbcTarget(
        url=f"jdbc:derby:{urlsplit(ws.root).path}/derby;create=true",
        table="feed_posts_target",
        properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"},
        ddl=DERBY_DDL,
    )
    target.ensure(spark)
    target.append(s.stored)
    _load(replace(ws, target=target))
    return target.scan(spark)


def insert_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The insert-only sink applied to one micro-batch per UTC day, in day order."""
    s = Snapshot(spark, tables_dir)
    ws = fresh_workspace(s, "insert-by-day")
    day = F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("bigint").alias("day")
    # The decoded topic is written once, partitioned by day, so each batch
    # reads only its own day's files.  Posts stored before all batches are left
    # out here, so each batch is compared only with what the batches added.
    by_day = f"{ws.root}/messages_by_day"
    drop_stored(load.decoded_stream(s.messages), s.stored).withColumn("day", day).write.partitionBy("day").parquet(by_day)
    decoded = spark.read.parquet(by_day)
    # One value per calendar day, read from the partition folders: bounded by
    # the time the topic spans.
    days = [r["day"] for r in decoded.select("day").distinct().orderBy("day").collect()]
    ws.target.ensure(spark)
    sink = load.insert_if_absent(replace(ws.target, landed=None))
    for batch_id, d in enumerate(days):
        sink(decoded.where(F.col("day") == d).drop("day"), batch_id)
    return ws.target.scan(spark)


# Streams read back ----------------------------------------------------------


def topic_stream_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic as a stream from the earliest offsets, drained to files and read back."""
    s = Snapshot(spark, tables_dir)
    ws = fresh_workspace(s, "stream-scan")
    out = f"{ws.root}/scan"
    load.run_to_files(ws.topic.read_stream(spark), out, ws.checkpoint("scan"))
    return spark.read.schema(schemas.ENVELOPE).parquet(out)


def flatten_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded in the stream into the ten flat post columns."""
    s = Snapshot(spark, tables_dir)
    ws = fresh_workspace(s, "flatten")
    out = f"{ws.root}/flat"
    load.run_to_files(load.flat_posts(ws.topic.read_stream(spark)), out, ws.checkpoint("flat"))
    return spark.read.schema(schemas.STORED).parquet(out)


def drain_and_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stream that processes every present message once and stops by itself."""
    s = Snapshot(spark, tables_dir)
    ws = fresh_workspace(s, "drain")
    out = f"{ws.root}/tally"
    load.run_partition_tally(ws.topic.read_stream(spark), out, ws.checkpoint("tally"))
    return (
        spark.read.parquet(out)
        .groupBy("partition")
        .agg(
            F.sum("messages").cast("bigint").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
    )


def posts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per feed and UTC hour of creation, counted as a stream of the topic."""
    ws = fresh_workspace(Snapshot(spark, tables_dir), "posts-per-hour")
    out = f"{ws.root}/posts_per_hour"
    activity.run_posts_per_hour(ws.topic.read_stream(spark), out, ws.checkpoint("posts_per_hour"))
    return activity.read_posts_per_hour(spark.read.schema("subreddit string, hour timestamp_ntz, posts bigint").parquet(out))


# Upkeep ---------------------------------------------------------------------


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the quarantined messages again; returns the posts that this added to the target."""
    ws = fresh_workspace(Snapshot(spark, tables_dir), "quarantine-replay")
    upkeep.replay_quarantine(spark, ws.quarantined, ws.target)
    return ws.target.added(spark)


def refresh_stored_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring scores and comment counts in the target up to date from the listings; the whole target."""
    s = Snapshot(spark, tables_dir)
    ws = fresh_workspace(s, "refresh")
    upkeep.refresh_figures(ws.target, s.submissions)
    return ws.target.scan(spark)


def repair_creation_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the target's missing creation times from the topic, else the listings; the whole target."""
    s = Snapshot(spark, tables_dir)
    ws = fresh_workspace(s, "repair")
    upkeep.repair_creation_times(ws.target, s.messages, s.submissions)
    return ws.target.scan(spark)


def erase_deleted_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase the names of deleted accounts from listings, target, topic and quarantine; rows changed per post."""
    s = Snapshot(spark, tables_dir)
    ws = fresh_workspace(s, "erase")
    listings = VersionedTable(f"{ws.root}/listings", schemas.SUBMISSION, s.path("submissions"))
    messages = VersionedTable(f"{ws.root}/messages", schemas.ENVELOPE, s.path("topic_messages"))
    return privacy.erase_deleted_authors(spark, listings, ws.target, messages, ws.quarantined)


# Whole runs -----------------------------------------------------------------


def scheduled_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two daily runs on the same state, the first without the last day's listings; a report of both."""
    s = Snapshot(spark, tables_dir)
    ws = fresh_workspace(s, "scheduled")
    micros_of_day = 86_400_000_000
    newest = s.submissions.agg(F.unix_micros(F.max("fetched_at"))).first()[0] or 0
    last_day = newest // micros_of_day * micros_of_day
    reports = []
    for run, landed in enumerate((s.submissions.where(F.col("fetched_at") < F.timestamp_micros(F.lit(last_day))), s.submissions), 1):
        report = reported_ingest(landed, s.feeds, ws.cursors, ws.topic, ws.target, ws.checkpoint(), ws.quarantine)
        reports.append(report.select(F.lit(run).alias("run"), "*"))
    return reports[0].union(reports[1])


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled run: publish new posts, then always load; the final target table."""
    s = Snapshot(spark, tables_dir)
    ws = fresh_workspace(s, "ingest")
    ingest(s.submissions, s.feeds, ws.cursors, ws.topic, ws.target, ws.checkpoint(), ws.quarantine)
    return ws.target.scan(spark)


def backfill_missing_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run with every cursor taken as 0, then the load: posts the cursor skipped get stored."""
    s = Snapshot(spark, tables_dir)
    ws = fresh_workspace(s, "backfill")
    ingest(s.submissions, s.feeds, ws.cursors, ws.topic, ws.target, ws.checkpoint(), ws.quarantine, from_start=True)
    return ws.target.scan(spark)


def rerun_after_failed_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish, fail before the commit, retry (publishing again), then load."""
    s = Snapshot(spark, tables_dir)
    ws = fresh_workspace(s, "rerun")
    run_producer(s.submissions, s.feeds, ws.cursors, ws.topic, commit=False)
    ingest(s.submissions, s.feeds, ws.cursors, ws.topic, ws.target, ws.checkpoint(), ws.quarantine)
    return ws.target.scan(spark)


def history_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish everything the history replay yields, in replay order, then load once."""
    s = Snapshot(spark, tables_dir)
    ws = fresh_workspace(s, "history")
    replayed = history.history_replay(listings.feed_top_n(s.submissions, s.feeds))
    records = pin(listings.post_record(replayed, keep=("feed", "fetch_id", "replay_seq")))
    if not records.isEmpty():
        ws.topic.publish(records, delay_ms="replay_seq")
    _load(ws)
    return ws.target.scan(spark)
