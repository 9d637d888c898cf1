"""What posts did over time: where each was seen, how its score grew, how many came per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.messages import is_valid
from feedmill.operators.positions import with_previous


def trace_posts(submissions: DataFrame, decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """For every post id: when it was first listed and sent, how often, and whether it is stored.

    ``decoded`` holds the topic's messages; only valid ones count.  The tables are put
    below each other and summed up per id, so there is one shuffle and no join, and an
    id with very many rows costs one row per task.
    """
    absent = {"listed": "timestamp", "listing": "bigint", "sent": "timestamp", "message": "bigint", "stored": "boolean"}

    def part(rows: DataFrame, **given):
        return rows.select("id", *[F.expr(given.get(name, "null")).cast(kind).alias(name) for name, kind in absent.items()])

    # One row per listing first: a listing can hold a post several times.
    listings = submissions.groupBy("id", "fetch_id").agg(F.min("fetched_at").alias("fetched_at"))
    everywhere = (
        part(listings, listed="fetched_at", listing="1")
        .union(part(decoded.where(is_valid()), sent="timestamp", message="1"))
        .union(part(stored, stored="true"))
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return everywhere.groupBy("id").agg(
        F.min("listed").alias("first_listed"),
        total("listing").alias("listings"),
        F.min("sent").alias("first_message"),
        total("message").alias("messages"),
        F.coalesce(F.bool_or("stored"), F.lit(False)).alias("stored"),
    )


def score_growth(submissions: DataFrame) -> DataFrame:
    """What each post's score gained from one listing to the next, in all and per hour.

    Listings without a score are passed over.  gained is NULL for a post's first
    listing, points_per_hour also where no time has passed.
    """
    first = F.min(F.struct("hot_rank", "fetched_at", "score"))
    known = submissions.where("score is not null").groupBy("id", "fetch_id").agg(first.alias("_row"))
    known = known.select("id", "fetch_id", "_row.fetched_at", "_row.score")
    grown = with_previous(known, "id", ["fetched_at", "fetch_id"], ["fetched_at", "score"], "_before")
    gained = F.col("score").cast("bigint") - F.col("_before.score")
    hours = (F.unix_micros("fetched_at") - F.unix_micros("_before.fetched_at")) / F.lit(3_600_000_000)
    return grown.select("id", "fetch_id", "fetched_at", "score", gained.alias("gained"), F.when(hours > 0, gained / hours).alias("points_per_hour"))


def hours_of_posts(decoded: DataFrame) -> DataFrame:
    """Feed, UTC hour of creation and id of every valid message that has a creation time."""
    # By date and hour: date_trunc would go through the session's time zone.
    hour = F.expr("cast(to_date(created_utc) as timestamp_ntz) + make_dt_interval(0, hour(created_utc))")
    return decoded.where(is_valid() & F.col("created_utc").isNotNull()).select("subreddit", hour.alias("hour"), "id")
