"""Upkeep of a running deployment: replay rejected messages, refresh and repair stored posts.

Each job takes the tables that it changes as versioned tables
(``feedmill.sources.versions``): what it writes becomes visible in one step, a
failed run leaves everything as it was, and a second run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.messages import epoch_seconds_to_utc
from feedmill.operators import messages as msg
from feedmill.schemas import POST_FIELDS
from feedmill.session import pin
from feedmill.sources.versions import Quarantine, VersionedTarget


def replay_quarantine(spark: SparkSession, quarantine: Quarantine, target) -> DataFrame:
    """Decode the quarantined messages again, store the posts that now pass, and return these.

    The target comes first.  If the run stops before the quarantine is rewritten, the
    next one finds the posts stored, adds none of them again and finishes the rewrite.
    Of several messages of a post the earliest counts; posts already stored stay as they
    are.  What still fails stays in quarantine, once, with the reason of today.
    """
    held = quarantine.scan(spark).dropDuplicates(msg.ENVELOPE_KEYS)
    decoded = pin(msg.decode_messages(held))
    chosen = msg.earliest_per_id(decoded, position=["timestamp", *msg.ENVELOPE_KEYS])
    new = pin(msg.drop_stored(chosen, target.ids(spark)).select(*POST_FIELDS))
    target.append(new)
    quarantine.replace(msg.rejected_messages(decoded, keep=("timestamp",)))
    return new


def latest_figures(submissions: DataFrame) -> DataFrame:
    """Per post id, its latest known score and its latest known comment count.

    Latest by fetch time, then fetch, then the lowest rank.  A listing without a figure
    does not hide an earlier one.  Both are ordinary aggregates, so a post listed
    in very many fetches costs one row per task before the shuffle.
    """
    place = [F.col("fetched_at"), F.col("fetch_id"), (-F.col("hot_rank")).alias("_rank")]
    latest = lambda name: F.max(F.when(F.col(name).isNotNull(), F.struct(*place, F.col(name).alias("value"))))["value"]
    return submissions.groupBy("id").agg(latest("score").alias("_score"), latest("num_comments").alias("_comments"))


def refresh_figures(target: VersionedTarget, submissions: DataFrame) -> None:
    """Give every stored post its latest known score and comment count; all else stays."""
    stored = target.scan(submissions.sparkSession)
    fresh = stored.join(latest_figures(submissions), "id", "left")
    figures = {"upvotes": F.coalesce("_score", "upvotes"), "num_comments": F.coalesce("_comments", "num_comments")}
    target.replace(fresh.withColumns(figures))


def known_creation_times(ids: DataFrame, messages: DataFrame, submissions: DataFrame) -> DataFrame:
    """Creation times of the posts in ``ids``: from the earliest valid message that has one, else the earliest listing."""
    wanted = lambda rows: rows.join(ids, "id", "left_semi")
    first = lambda *order: F.min(F.struct(*order, "created_utc"))["created_utc"]
    sent = wanted(msg.valid_messages(msg.decode_messages(messages)).where("created_utc is not null"))
    sent = sent.groupBy("id").agg(first("timestamp", "partition", "offset").alias("_sent"))
    listed = wanted(submissions.where("created_utc is not null").select("id", "fetched_at", "fetch_id", "hot_rank", "created_utc"))
    listed = listed.groupBy("id").agg(epoch_seconds_to_utc(first("fetched_at", "fetch_id", "hot_rank")).alias("_listed"))
    return sent.join(listed, "id", "full").select("id", F.coalesce("_sent", "_listed").alias("_created"))


def repair_creation_times(target: VersionedTarget, messages: DataFrame, submissions: DataFrame) -> None:
    """Fill the NULL creation times of stored posts where a message or listing still knows them."""
    stored = target.scan(submissions.sparkSession)
    times = known_creation_times(stored.where("created_utc is null").select("id"), messages, submissions)
    target.replace(stored.join(times, "id", "left").withColumn("created_utc", F.coalesce("created_utc", "_created")))
