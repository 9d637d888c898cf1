"""Forecast of a post's score at its second listing, from what its first listing shows.

Scores grow in proportion to what they are, small ones less regularly.  So the model is
the median growth of earlier posts whose first score was of about the same size: one
number per power of two, learned by ordinary aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Posts listed for the first time in these last days get a forecast; earlier listings teach the model.
FORECAST_DAYS = 14
# Earlier posts that a size needs for a growth of its own; smaller ones take the growth of all posts.
ENOUGH_POSTS = 30
_DAY_MICROS = 86_400_000_000


def first_listings(submissions: DataFrame) -> DataFrame:
    """Per post id, ``first``: its earliest listing (fetched_at, fetch_id, hot_rank, score)."""
    return submissions.groupBy("id").agg(F.min(F.struct("fetched_at", "fetch_id", "hot_rank", "score")).alias("first"))


def first_two_scores(submissions: DataFrame) -> DataFrame:
    """Posts with two or more listings and both scores known: ``score`` and ``second``.

    The second listing is the least of those left without the first, so a post that is
    listed in very many fetches needs no sort of its own.
    """
    later = submissions.join(first_listings(submissions), "id").where(F.col("fetch_id") != F.col("first.fetch_id"))
    second = F.min(F.struct("fetched_at", "fetch_id", "hot_rank", "score"))["score"]
    pairs = later.groupBy("id").agg(F.min("first.score").alias("score"), second.alias("second"))
    return pairs.where("score is not null and second is not null")


def _size(score: Column) -> Column:
    """Power of two that a score belongs to, with its sign: at most 65 values."""
    return (F.signum(score) * F.ceil(F.log2(F.abs(score.cast("double")) + 1))).cast("int")


def _unit(score: Column) -> Column:
    return F.greatest(F.abs(score.cast("double")), F.lit(1.0))


def _median(value: Column, decimals: int, limit: float) -> Column:
    """Exact median of values rounded and kept within ``limit``, which bounds how many differ."""
    return F.percentile(F.round(F.greatest(F.least(value, F.lit(limit)), F.lit(-limit)), decimals), F.lit(0.5))


def forecast_scores(submissions: DataFrame) -> DataFrame:
    """id and forecast of every post first listed in the last ``FORECAST_DAYS`` days and the day before them.

    The model learns from rows fetched before these days alone.  A post whose first score
    is unknown gets the median second score of earlier posts; without earlier posts
    scores are taken to stay, unknown ones to be 0.
    """
    newest = submissions.agg(F.unix_micros(F.max("fetched_at"))).first()[0] or 0
    cut = F.timestamp_micros(F.lit((newest // _DAY_MICROS - FORECAST_DAYS) * _DAY_MICROS))
    score, second = F.col("score"), F.col("second").cast("double")
    growth = _median((second - score) / _unit(score), 2, 100.0)
    learned = first_two_scores(submissions.where(F.col("fetched_at") < cut)).withColumn("size", _size(score))
    # One row per size and one for all posts.
    rows = (
        learned.rollup("size")
        .agg(F.grouping("size").alias("all"), growth.alias("growth"), _median(second, 0, 10_000.0).alias("typical"), F.count(F.lit(1)).alias("posts"))
        .collect()
    )
    overall = next(((r["growth"], r["typical"]) for r in rows if r["all"] and r["posts"]), (0.0, 0.0))
    own = [(r["size"], r["growth"]) for r in rows if not r["all"] and r["posts"] >= ENOUGH_POSTS]
    sizes = F.broadcast(submissions.sparkSession.createDataFrame(own, "size int, growth double"))
    new = first_listings(submissions).where(F.col("first.fetched_at") >= cut).select("id", "first.score")
    grown = score + F.coalesce("growth", F.lit(overall[0])) * _unit(score)
    return new.withColumn("size", _size(score)).join(sizes, "size", "left").select("id", F.coalesce(grown, F.lit(overall[1])).alias("forecast"))
