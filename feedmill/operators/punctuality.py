"""Whether fetches and messages come on time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmill.operators.listings import feed_key
from feedmill.operators.messages import earliest_per_id

_MICROS_OF_DAY = 86_400_000_000


def utc_day(time: str) -> Column:
    """UTC calendar day of a timestamp, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(_MICROS_OF_DAY)).cast("int"))


def ingest_delays(decoded: DataFrame) -> DataFrame:
    """Seconds from a post's creation to its first message: median, 95th percentile and greatest per feed.

    Only the earliest valid message of a post counts, if it knows the creation time.  The
    percentiles are approximate, to a ten-thousandth of the feed's posts.
    """
    first = earliest_per_id(decoded, payload=["subreddit", "created_utc"]).where("created_utc is not null")
    # The fields of the wall time are taken one by one: no time zone plays a part.
    created = F.expr("unix_date(to_date(created_utc)) * 86400L + hour(created_utc) * 3600 + minute(created_utc) * 60 + extract(SECOND FROM created_utc)")
    delay = (F.unix_micros("timestamp") / F.lit(1_000_000).cast("decimal(10,0)") - created).cast("double")
    found = first.select("subreddit", delay.alias("delay")).groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("posts"), F.percentile_approx("delay", [0.5, 0.95], 10_000).alias("_p"), F.max("delay").alias("max_delay")
    )
    return found.select("subreddit", "posts", F.col("_p")[0].alias("median_delay"), F.col("_p")[1].alias("p95_delay"), "max_delay")


def missed_fetches(submissions: DataFrame, feeds: DataFrame) -> DataFrame:
    """Stretches of days on which an enabled feed should have been fetched and was not.

    Fetches are due on every UTC day from the first to the last one that any feed was fetched on,
    from the day on which the feed was configured.  Returns subreddit, first_day, last_day, days
    and last_fetch (the feed's latest fetch before the stretch).
    """
    fetched = submissions.groupBy(feed_key().alias("_key"), utc_day("fetched_at").alias("day")).agg(F.max("fetched_at").alias("at"))
    first, last = fetched.agg(F.min("day"), F.max("day")).first()
    due = F.explode(F.sequence(F.greatest(F.lit(first).cast("date"), utc_day("added_at")), F.lit(last).cast("date")))
    expected = feeds.where(F.col("enabled") & (utc_day("added_at") <= F.lit(last).cast("date"))).select("subreddit", feed_key().alias("_key"), due.alias("day"))
    missing = expected.join(fetched, ["_key", "day"], "left_anti")
    # Days in a row lie equally far from their number; a feed has one row per day at most.
    number = F.row_number().over(Window.partitionBy("_key").orderBy("day"))
    stretches = missing.withColumn("_run", F.date_sub("day", number)).groupBy("subreddit", "_key", "_run")
    stretches = stretches.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days")).drop("_run")
    before = fetched.select(F.col("_key").alias("_feed"), "day", "at")
    earlier = stretches.join(before, (F.col("_key") == F.col("_feed")) & (F.col("day") < F.col("first_day")), "left")
    return earlier.groupBy("subreddit", "first_day", "last_day", "days").agg(F.max("at").alias("last_fetch"))
