"""How far stored posts lag behind the listings.

Stored rows are never refreshed: a post keeps the score and comment count it
had when first loaded.  This compares them with the latest listing entry of
each post, so a team can see how stale the table's figures are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_listing_per_id(submissions: DataFrame) -> DataFrame:
    """Per post id, its entry in the latest fetch listing it (then the lowest rank).

    A partial aggregation over a struct led by (fetched_at, fetch_id): a post
    listed in very many fetches costs one row per task before the shuffle.
    """
    latest = F.max(
        F.struct(
            F.col("fetched_at"),
            F.col("fetch_id"),
            (-F.col("hot_rank")).alias("neg_rank"),
            F.col("score"),
            F.col("num_comments"),
        )
    )
    return submissions.groupBy("id").agg(latest.alias("_l")).select(
        "id",
        F.col("_l.fetched_at").alias("listed_at"),
        F.col("_l.fetch_id").alias("fetch_id"),
        F.col("_l.score").alias("listed_score"),
        F.col("_l.num_comments").alias("listed_comments"),
    )


def stale_scores(stored: DataFrame, submissions: DataFrame) -> DataFrame:
    """Stored posts whose latest listing shows another score or comment count.

    A figure that the listing lacks is no change.
    """
    latest = latest_listing_per_id(submissions)
    joined = stored.select("id", "upvotes", "num_comments").join(latest, "id", "inner")
    changed = lambda stored, listed: F.col(listed).isNotNull() & ~F.col(stored).eqNullSafe(F.col(listed))
    differs = changed("upvotes", "listed_score") | changed("num_comments", "listed_comments")
    return joined.where(differs).select(
        "id",
        F.col("upvotes").alias("stored_upvotes"),
        "listed_score",
        F.col("num_comments").alias("stored_comments"),
        "listed_comments",
        "fetch_id",
        "listed_at",
    )
