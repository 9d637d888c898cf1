"""Producer-side operators: from landed listings to the post records of a run.

A run takes, for every enabled feed, its current listing (the latest fetch),
the first N entries of it in listing order, and keeps those created strictly
after the feed's cursor.  The limit comes before the cursor filter, so a post
just below the top N is never published, whatever its age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill import settings
from feedmill.functions.urls import author_or_placeholder, post_url, source_url
from feedmill.session import bounded_broadcast, count_bound

FEED_KEY = "feed_key"


def feed_key(col: str = "subreddit"):
    """Feed names match ignoring case, and only ignoring case."""
    return F.lower(F.col(col))


def enabled_feeds(feeds: DataFrame, default_limit: int = settings.DEFAULT_FETCH_LIMIT) -> DataFrame:
    """Enabled feeds with their match key and listing limit N."""
    return feeds.where(F.col("enabled")).select(
        F.col("subreddit").alias("feed"),
        feed_key().alias(FEED_KEY),
        F.coalesce(F.col("fetch_limit"), F.lit(default_limit)).alias("n"),
    )


def _feeds_side(feeds: DataFrame, default_limit: int) -> DataFrame:
    # Feeds is configuration: one row per configured feed.  Its row count is
    # the size proof for broadcasting it (and anything with one row per feed).
    return bounded_broadcast(enabled_feeds(feeds, default_limit), count_bound(feeds))


def feed_select(submissions: DataFrame, feeds: DataFrame) -> DataFrame:
    """Listing rows of enabled, configured feeds, all columns unchanged."""
    side = _feeds_side(feeds, settings.DEFAULT_FETCH_LIMIT).select(FEED_KEY)
    return submissions.join(side, feed_key() == side[FEED_KEY], "left_semi")


def _with_feed(submissions: DataFrame, feeds: DataFrame, default_limit: int) -> DataFrame:
    side = _feeds_side(feeds, default_limit)
    return submissions.join(side, feed_key() == side[FEED_KEY], "inner").drop(side[FEED_KEY])


# Sub-groups a fetch is split into before ranking, so that a fetch with a
# very large number of entries is ranked by many tasks.
RANK_SPLIT = 16


def _first_n(entries: DataFrame) -> DataFrame:
    """First N distinct entries of each fetch, by hot_rank then id, with ``position``.

    Exact copies of a row share (fetch_id, hot_rank); they are collapsed
    first by an aggregation that combines them map-side, so even a huge
    group of copies never reaches one task.  Ranking then runs in two exact
    steps: within sub-groups of a fetch (a hash of hot_rank), keeping each
    sub-group's first N, and within the fetch over those candidates, at most
    RANK_SPLIT x N of them.  Every entry among the fetch's first N is among
    its sub-group's first N, so nothing is lost, and no task ever holds a
    whole large fetch.
    """
    order = [F.col("hot_rank").asc(), F.col("id").asc()]
    distinct = entries.dropDuplicates(["fetch_id", "hot_rank"])
    split = distinct.withColumn("_split", F.pmod(F.xxhash64("hot_rank"), F.lit(RANK_SPLIT)))
    local = Window.partitionBy("fetch_id", "_split").orderBy(*order)
    candidates = (
        split.withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= F.col("n"))
        .drop("_local", "_split")
    )
    ranked = candidates.withColumn("position", F.row_number().over(Window.partitionBy("fetch_id").orderBy(*order)))
    return ranked.where(F.col("position") <= F.col("n"))


def feed_top_n(
    submissions: DataFrame, feeds: DataFrame, default_limit: int = settings.DEFAULT_FETCH_LIMIT
) -> DataFrame:
    """First N entries of every fetch of every enabled feed.

    Adds ``feed`` (the name as configured), ``n`` and ``position`` (1..N).
    """
    return _first_n(_with_feed(submissions, feeds, default_limit))


def feed_plan(
    submissions: DataFrame,
    feeds: DataFrame,
    cursors: DataFrame,
    default_limit: int = settings.DEFAULT_FETCH_LIMIT,
    initial: float = settings.INITIAL_CURSOR,
) -> DataFrame:
    """One row per enabled feed that has a fetch: feed, n, fetch_id of its latest fetch, cursor.

    The latest fetch has the greatest fetched_at, then the greatest fetch_id.
    It comes from a partial aggregation over three listing columns, so one
    row per feed and task is shuffled.  The result has at most one row per
    configured feed, which is the proof that it can be broadcast.
    """
    side = _feeds_side(feeds, default_limit)
    latest = (
        submissions.select("subreddit", "fetch_id", "fetched_at")
        .join(side, feed_key() == side[FEED_KEY], "inner")
        .groupBy("feed", "n")
        .agg(F.max(F.struct("fetched_at", "fetch_id"))["fetch_id"].alias("fetch_id"))
    )
    cur = cursor_per_feed(feeds, cursors, initial).select("feed", "cursor")
    return latest.join(bounded_broadcast(cur, count_bound(feeds)), "feed", "inner")


def current_listing(submissions: DataFrame, plan: DataFrame, feeds: DataFrame) -> DataFrame:
    """First N entries of each enabled feed's latest fetch, with feed, n and cursor.

    A fetch belongs to one feed, so the listing rows are found by fetch_id
    alone.  The plan has one row per configured feed; its fetch ids go into the
    scan as a filter, so that Parquet skips the rest of the listing history.
    """
    spark = submissions.sparkSession
    current = plan.collect()
    rows = submissions.where(F.col("fetch_id").isin([r["fetch_id"] for r in current]))
    rows = rows.join(F.broadcast(spark.createDataFrame(current, plan.schema)), "fetch_id", "inner")
    return _first_n(rows)


def cursor_per_feed(feeds: DataFrame, cursors: DataFrame, initial: float = settings.INITIAL_CURSOR) -> DataFrame:
    """Current cursor of every configured feed: (feed, feed_key, cursor).

    The greatest non-NULL committed value wins, so repeated commits and manual
    resets to a lower value never move a cursor back.  A feed without any
    commit starts at ``initial``.
    """
    n_feeds = count_bound(feeds)
    keys = feeds.select(F.col("subreddit").alias("feed"), feed_key().alias(FEED_KEY))
    marks = (
        cursors.join(bounded_broadcast(keys.select(FEED_KEY), n_feeds), feed_key() == F.col(FEED_KEY), "left_semi")
        .groupBy(feed_key().alias(FEED_KEY))
        .agg(F.max("last_processed").alias("mark"))
    )
    return keys.join(bounded_broadcast(marks, n_feeds), FEED_KEY, "left").select(
        "feed", FEED_KEY, F.coalesce(F.col("mark"), F.lit(float(initial))).alias("cursor")
    )


def run_listing(
    submissions: DataFrame,
    feeds: DataFrame,
    cursors: DataFrame,
    default_limit: int = settings.DEFAULT_FETCH_LIMIT,
    initial: float = settings.INITIAL_CURSOR,
) -> DataFrame:
    """The current listing of every enabled feed, each entry with its feed's cursor."""
    plan = feed_plan(submissions, feeds, cursors, default_limit, initial)
    return current_listing(submissions, plan, feeds)


def newer_than_cursor(
    submissions: DataFrame,
    feeds: DataFrame,
    cursors: DataFrame,
    default_limit: int = settings.DEFAULT_FETCH_LIMIT,
    initial: float = settings.INITIAL_CURSOR,
) -> DataFrame:
    """Entries of the current listings created strictly after their feed's cursor."""
    return fresh_entries(run_listing(submissions, feeds, cursors, default_limit, initial))


def fresh_entries(listing: DataFrame) -> DataFrame:
    """Entries of a run's listing created strictly after their feed's cursor."""
    return listing.where(F.col("created_utc") > F.col("cursor"))


def not_newer_than_cursor(
    submissions: DataFrame,
    feeds: DataFrame,
    cursors: DataFrame,
    default_limit: int = settings.DEFAULT_FETCH_LIMIT,
    initial: float = settings.INITIAL_CURSOR,
) -> DataFrame:
    """Entries of the current listings that the cursor filter drops, one per id."""
    listing = run_listing(submissions, feeds, cursors, default_limit, initial)
    dropped = listing.where(~F.coalesce(F.col("created_utc") > F.col("cursor"), F.lit(False)))
    return first_per_id_in_fetch(dropped)


def first_per_id_in_fetch(entries: DataFrame) -> DataFrame:
    """One row per (fetch_id, id): the entry listed first.

    A post belongs to one feed and a fetch to one feed, so within a run this
    is one row per id.  The window reuses the partitioning by fetch_id.
    """
    w = Window.partitionBy("fetch_id", "id").orderBy(F.col("hot_rank").asc())
    return entries.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def post_record(
    listing: DataFrame,
    base_url: str = settings.BASE_URL,
    placeholder: str = settings.AUTHOR_PLACEHOLDER,
    keep: tuple[str, ...] = ("fetch_id", "hot_rank"),
) -> DataFrame:
    """Reshape listing rows into the ten-field post record.

    text is the title; author gets the placeholder when NULL; upvotes is the
    score; downvotes is 0; url is the absolute post URL; source_url is the
    body's first link, else the submission's link.  ``keep`` columns go first.
    """
    return listing.select(
        *[F.col(c) for c in keep],
        F.col("id"),
        F.col("title").alias("text"),
        author_or_placeholder("author", placeholder).alias("author"),
        F.col("subreddit"),
        F.col("score").alias("upvotes"),
        F.lit(0).alias("downvotes"),
        F.col("num_comments"),
        F.col("created_utc"),
        post_url("permalink", base_url).alias("url"),
        source_url("selftext", "url").alias("source_url"),
    )


def run_records(
    submissions: DataFrame,
    feeds: DataFrame,
    cursors: DataFrame,
    default_limit: int = settings.DEFAULT_FETCH_LIMIT,
    initial: float = settings.INITIAL_CURSOR,
    base_url: str = settings.BASE_URL,
    placeholder: str = settings.AUTHOR_PLACEHOLDER,
) -> DataFrame:
    """The post records one producer run publishes, one per id.

    Keeps ``feed`` (the configured name) and ``fetch_id`` beside the ten
    record fields, for per-feed cursors and reports.
    """
    fresh = first_per_id_in_fetch(newer_than_cursor(submissions, feeds, cursors, default_limit, initial))
    return post_record(fresh, base_url, placeholder, keep=("feed", "fetch_id"))
