"""The scheduled run: publish the feeds' new posts, then load the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.operators.cursors import cursor_read
from feedmill.operators.messages import drop_stored
from feedmill.plans.producer import ProducerRun, publish_new_posts
from feedmill.session import bounded_broadcast, count_bound, pin
from feedmill.streaming.load import run_load


def ingest(
    submissions: DataFrame,
    feeds: DataFrame,
    cursor_state,
    topic,
    target,
    checkpoint: str,
    quarantine: str | None = None,
    **producer_options,
) -> ProducerRun:
    """Publish, then load, even when nothing was published.

    All state lives in the arguments, so the next run carries on from it.  A
    publish that fails stops the run and leaves the cursors where they were.
    """
    run = publish_new_posts(submissions, feeds, cursor_state, topic, **producer_options)
    run_load(submissions.sparkSession, topic, target, checkpoint, quarantine)
    return run


def reported_ingest(
    submissions: DataFrame,
    feeds: DataFrame,
    cursor_state,
    topic,
    target,
    checkpoint: str,
    quarantine: str | None = None,
    **producer_options,
) -> DataFrame:
    """``ingest``, and what it did for each enabled feed.

    Returns subreddit, sent (records published), stored (how many of their ids the
    target has now and had not before) and last_processed (the feed's cursor now).
    The report is pinned: later runs do not change it.
    """
    spark = submissions.sparkSession
    run = publish_new_posts(submissions, feeds, cursor_state, topic, **producer_options)
    target.ensure(spark)
    # What the target lacks has to be known before the load.
    missing = pin(drop_stored(run.records.select("id", "feed"), target.ids(spark)))
    run_load(spark, topic, target, checkpoint, quarantine)
    stored = missing.join(target.ids(spark), "id", "left_semi").groupBy(F.col("feed").alias("subreddit")).agg(F.count_distinct("id").alias("stored"))
    bound = count_bound(feeds)
    cursors = cursor_read(feeds, cursor_state.read(spark))
    report = run.counts.join(bounded_broadcast(stored, bound), "subreddit", "left").join(bounded_broadcast(cursors, bound), "subreddit")
    return pin(report.select("subreddit", F.col("posts").alias("sent"), F.coalesce("stored", F.lit(0)).alias("stored"), "last_processed"))
