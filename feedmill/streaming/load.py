"""The load: a Structured Streaming query from the topic to the target table.

The topic is read from its earliest offsets and decoded in the stream.  Each
micro-batch then goes through an insert-if-absent step: invalid messages are
written to a quarantine, the rest are reduced to the earliest valid message
per id, ids already in the target are dropped, and the remainder is
appended.  The target is reread in every batch, so it is the deduplication
state; nothing expires.  A batch that is run twice (after a failure before
its commit) finds its own earlier rows there and appends nothing new, and
its quarantine slice is overwritten, not doubled.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmill.operators import messages as msg
from feedmill.schemas import POST_FIELDS

log = logging.getLogger(__name__)


def decoded_stream(stream: DataFrame) -> DataFrame:
    """Envelope columns plus the ten decoded fields of every message, in the stream."""
    return msg.decode_messages(stream)


def flat_posts(stream: DataFrame) -> DataFrame:
    """Only the ten post fields of every message; malformed ones give all-NULL rows."""
    return decoded_stream(stream).select(*POST_FIELDS)


def write_batch_slice(rows: DataFrame, path: str, batch_id: int) -> None:
    """Rows of one micro-batch under ``batch_id=<n>``, replacing any earlier try of it."""
    (
        rows.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _quarantined(spark: SparkSession, path: str, load_id: str, batch_id: int) -> DataFrame | None:
    """Keys of the messages that other batches and loads have put in quarantine; None if nothing was rejected yet."""
    try:
        held = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    return held.where((F.col("load_id") != load_id) | (F.col("batch_id") != batch_id)).select(*msg.ENVELOPE_KEYS)


def quarantine_batch(rejected: DataFrame, path: str, load_id: str, batch_id: int) -> None:
    """Write a micro-batch's rejected messages, once each over all loads.

    The batch has a folder of its own, which a retry replaces.  Messages that
    another batch or an earlier load has put in quarantine are left out.
    """
    others = _quarantined(rejected.sparkSession, path, load_id, batch_id)
    if others is not None:
        rejected = rejected.join(others, msg.ENVELOPE_KEYS, "left_anti")
    rejected.write.mode("overwrite").parquet(f"{path}/load_id={load_id}/batch_id={batch_id}")


def insert_if_absent(target, quarantine: str | None = None, load_id: str = "batch") -> Callable[[DataFrame, int], None]:
    """The per-batch step: validate, keep the earliest message per id, append absent ids.

    ``target`` is a ParquetTarget or JdbcTarget.  The batch's rows must carry
    the decoded fields (``decoded_stream``).  ``load_id`` names the load in the
    quarantine; batch ids are unique within it.  The batch is read once for the
    quarantine and once for the append, which costs less than storing it.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        if quarantine is not None:
            quarantine_batch(msg.rejected_messages(batch, keep=("timestamp",)), quarantine, load_id, batch_id)
        chosen = msg.earliest_per_id(batch)
        target.append(msg.drop_stored(chosen, target.ids(batch.sparkSession)).select(*POST_FIELDS))

    return apply


def _drop_held(rows: DataFrame, few: DataFrame, held: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` without those in ``held``, which may be large and stays where it is; ``few`` has the keys of all rows."""
    found = held.select(*keys).join(F.broadcast(few.select(*keys)), keys, "left_semi")
    return rows.join(F.broadcast(found), keys, "left_anti")


def insert_small_batches(
    target, quarantine: str | None = None, load_id: str = "batch", *, kept: list[DataFrame]
) -> Callable[[DataFrame, int], None]:
    """``insert_if_absent`` for loads of very many batches, each small enough for one task.

    What the target and the quarantine hold when the load begins is read once and kept
    in memory, in frames put into ``kept`` for the caller to unpersist after the load.
    Each batch then reads only the ids added to the files of ``target``, a ParquetTarget.
    A load meets no message twice, so its own rejections are not compared.
    """
    ids: list[DataFrame] = []
    rejections: list[DataFrame] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.coalesce(1).persist()
        if not ids:
            ids.append(target.ids(spark).persist())
            earlier = None if quarantine is None else _quarantined(spark, quarantine, load_id, batch_id)
            if earlier is not None and not earlier.isEmpty():
                rejections.append(earlier.persist())
            kept.extend(ids + rejections)
        if quarantine is not None:
            rejected = msg.rejected_messages(batch, keep=("timestamp",))
            for earlier in rejections:
                rejected = _drop_held(rejected, rejected, earlier, msg.ENVELOPE_KEYS)
            rejected.write.mode("overwrite").parquet(f"{quarantine}/load_id={load_id}/batch_id={batch_id}")
        stored = ids[0].union(target.added(spark).select("id"))
        target.append(_drop_held(msg.earliest_per_id(batch), batch, stored, ["id"]).select(*POST_FIELDS))
        batch.unpersist()

    return apply


def run_load(
    spark: SparkSession,
    topic,
    target,
    checkpoint: str,
    quarantine: str | None = None,
    max_per_trigger: int | None = None,
    step: Callable[..., Callable[[DataFrame, int], None]] = insert_if_absent,
) -> StreamingQuery:
    """Create the target if absent, then load every available message and stop.

    ``checkpoint`` keeps the consumed offsets: a rerun with it reads only
    messages that arrived since, and a fresh one replays the whole topic
    (adding nothing that is already stored).  ``max_per_trigger`` caps a
    micro-batch: files for a file topic, offsets for Kafka.  ``step`` makes the
    per-batch step: ``insert_if_absent`` or ``insert_small_batches``.
    """
    target.ensure(spark)
    try:
        if max_per_trigger and hasattr(topic, "bootstrap_servers"):
            stream = topic.read_stream(spark, max_offsets_per_trigger=max_per_trigger)
        elif max_per_trigger:
            stream = topic.read_stream(spark, max_files_per_trigger=max_per_trigger)
        else:
            stream = topic.read_stream(spark)
    except Exception:
        log.warning("The topic stream could not be set up", exc_info=True)
        raise
    query = (
        decoded_stream(stream)
        .writeStream.foreachBatch(step(target, quarantine, hashlib.md5(checkpoint.encode()).hexdigest()))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def run_to_files(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Drain a stream into parquet files (exactly once, via the sink's log) and stop."""
    query = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def run_partition_tally(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Drain a stream, recording per batch and partition how many messages it took.

    Each batch writes its own slice (overwritten if the batch is retried), so
    the tally counts every message exactly once.
    """

    def tally(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("partition").agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        write_batch_slice(counts, path, batch_id)

    query = (
        stream.writeStream.foreachBatch(tally)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
