"""Catch-up over the whole landed history of every enabled feed.

Replaying a feed's fetches in time order, each compared with the cursor left
by the previous ones, publishes in a fetch exactly the entries created after
the greatest created_utc of all earlier fetches' first N entries (and after
the initial cursor).  So the carried cursor is a running maximum over one row
per fetch, and the replay needs no loop: a partial aggregation to one row
per fetch, a distributed running maximum over those rows per feed, and one
join back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill import settings
from feedmill.operators.listings import first_per_id_in_fetch
from feedmill.operators.positions import positions_within, with_max_before


def fetch_cursors(top: DataFrame, initial: float = settings.INITIAL_CURSOR) -> DataFrame:
    """One row per fetch: feed, fetch_id, fetched_at, replay sequence and cursor_before.

    replay_seq numbers a feed's fetches from 1 in replay order; cursor_before
    is the initial cursor or the greatest created_utc of the feed's earlier
    fetches, whichever is greater.  Both come from range-sorted, distributed
    scans, so a feed with a very large number of fetches is still spread over
    many tasks.
    """
    per_fetch = top.groupBy("feed", "fetch_id", "fetched_at").agg(F.max("created_utc").alias("fetch_max"))
    order = ["fetched_at", "fetch_id"]
    carried = with_max_before(per_fetch, "feed", order, "fetch_max", name="prior_max")
    numbered = positions_within(carried, "feed", order, name="_seq")
    return numbered.select(
        "feed",
        "fetch_id",
        "fetched_at",
        (F.col("_seq") + 1).alias("replay_seq"),
        F.greatest(F.lit(float(initial)), F.coalesce(F.col("prior_max"), F.lit(float(initial)))).alias("cursor_before"),
    )


def history_replay(top: DataFrame, initial: float = settings.INITIAL_CURSOR) -> DataFrame:
    """Entries the replay publishes, one per (fetch_id, id), with cursor_before and replay_seq.

    ``top`` holds the first N entries of every fetch of the enabled feeds
    (``feed_top_n``), with all listing columns.
    """
    cursors = fetch_cursors(top, initial).select("fetch_id", "replay_seq", "cursor_before")
    published = top.join(cursors, "fetch_id", "inner").where(F.col("created_utc") > F.col("cursor_before"))
    return first_per_id_in_fetch(published)


def lost_posts(top: DataFrame, replayed: DataFrame) -> DataFrame:
    """Ids listed in some fetch's first N that the replay never published.

    first_fetch_id is the earliest such fetch by (fetched_at, fetch_id);
    times_listed counts distinct fetches listing the id within their first N.
    """
    listed = top.groupBy("id").agg(
        F.min(F.struct("fetched_at", "fetch_id", "subreddit")).alias("_first"),
        F.count_distinct("fetch_id").alias("times_listed"),
    )
    never = listed.join(replayed.select("id"), "id", "left_anti")
    return never.select(
        "id",
        F.col("_first.subreddit").alias("subreddit"),
        F.col("_first.fetch_id").alias("first_fetch_id"),
        F.col("times_listed"),
    )
