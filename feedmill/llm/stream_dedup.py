"""Exact deduplication as a stream with lasting keyed state.

Documents arrive as fingerprints: the digest of the text without white space,
the document's id, its length and a locator of its content.  A Structured
Streaming aggregation keeps one state row for each digest in RocksDB on disk,
without watermark or expiry: the document that stays, where its content lies
and how many arrived.  Running again with the same ``state`` folder continues
from that state, so later documents are compared with all earlier ones.
Texts that share a digest are compared byte by byte before any is dropped.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm.common import SPACES, read_table, run_dir, saved, text_of

ARRIVAL = "digest binary, id {id}, chars int, locator string"


def bare_text(text_col: str = "text") -> Column:
    """The text without its ASCII white space; NULL is the empty text."""
    return F.translate(text_of(text_col), SPACES, "")


def remember(spark: SparkSession, arrivals: str, schema: str, state: str) -> DataFrame:
    """Drain new files of ``arrivals`` into the keyed state; returns all groups seen so far.

    Columns: digest, keep (chars, id and locator of the document that stays)
    and group_size.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    # Without this every state partition reserves megabytes of disk for its log.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    groups = (
        session.readStream.schema(schema).option("maxFileAge", "36500d").parquet(arrivals)
        .groupBy("digest")
        .agg(
            F.min(F.struct((-F.col("chars")).alias("longest"), "id", "locator")).alias("keep"),
            F.count(F.lit(1)).alias("group_size"),
        )
    )
    changed = f"{state}/groups"
    (
        groups.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(lambda rows, batch: rows.write.mode("overwrite").parquet(f"{changed}/batch={batch}"))
        .start()
        .awaitTermination()
    )
    # A group is written again whenever it grows, so its largest size is its latest state.
    return spark.read.parquet(changed).groupBy("digest").agg(F.max_by("keep", "group_size").alias("keep"), F.max("group_size").alias("group_size"))


def _arrive(rows: DataFrame, folder: str) -> None:
    """Write a delivery's fingerprints, unless an earlier try has written them."""
    try:
        rows.sparkSession.read.parquet(folder)
    except AnalysisException as error:  # no file of it is there: a failed try leaves none
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        rows.write.mode("overwrite").parquet(folder)


def deduplicate(docs: DataFrame, state: str, id_col: str = "doc_id", text_col: str = "text", delivery: str | None = None) -> DataFrame:
    """Which documents are copies, and which one of each group stays.

    Texts are equal when they agree after deleting ASCII white space.  Of equal
    texts, the row with the most code points stays, then the smallest id.
    Returns for every row: the id column, keep_id, group_size, kept and
    text_sha256.  NULL counts as the empty text; rows that repeat the kept id
    and text are all marked kept; an empty table gives an empty result; other
    columns are not read.

    ``delivery`` names ``docs`` within ``state``.  A call that failed can be repeated under
    the same name: its documents count once.  Without a name, each call is a new delivery.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.sha2(bare_text(text_col), 256).alias("sha"), F.length(text_of(text_col)).alias("chars"), F.input_file_name().alias("locator"))
    kind = docs.schema[id_col].dataType.simpleString()
    arrivals = f"{state}/arrivals/*"
    _arrive(texts.select(F.unhex("sha").alias("digest"), "id", "chars", "locator"), f"{state}/arrivals/{delivery or uuid.uuid4().hex}")
    groups = saved(remember(spark, arrivals, ARRIVAL.format(id=kind), state), f"{run_dir(spark, 'exact-groups')}/groups")
    _compare_bytes(docs, text_col)
    seen = spark.read.schema(ARRIVAL.format(id=kind)).parquet(arrivals)
    return seen.join(groups, "digest").select(
        F.col("id").alias(id_col),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep.id")) & (F.col("chars") == -F.col("keep.longest"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _compare_bytes(docs: DataFrame, text_col: str) -> None:
    """Stop if two different texts share a digest.

    The least and the greatest text of each digest are equal exactly when all
    are; copies collapse before the shuffle, however many there are.
    """
    text = bare_text(text_col)
    ends = docs.select(F.sha2(text, 256).alias("sha"), text.alias("bare")).groupBy("sha").agg(F.min("bare").alias("least"), F.max("bare").alias("greatest"))
    if not ends.where("least <> greatest").isEmpty():
        raise ValueError("different texts share a digest; nothing was dropped")


def drop_copies(docs: DataFrame, state: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; one row of each group."""
    kept = deduplicate(docs, state, id_col, text_col).where("kept").select(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_sha"))
    once = kept.distinct()
    rows = docs.withColumn("_sha256", F.sha2(bare_text(text_col), 256))
    stays = rows.join(once, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_sha256") == F.col("_sha")), "left_semi")
    if kept.count() > once.count():  # a kept row is there more than once
        stays = stays.dropDuplicates([id_col, "_sha256"])
    return stays.drop("_sha256")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts."""
    return deduplicate(read_table(spark, tables_dir, "documents"), run_dir(spark, "exact-dedup"))
