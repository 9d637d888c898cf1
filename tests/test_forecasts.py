"""Score forecasts: against later scores, and what they may depend on."""

from __future__ import annotations

import datetime as dt
import math
from statistics import median

from pyspark.sql import functions as F

from feedmill import schemas
from feedmill.operators.forecasts import forecast_scores
from feedmill.plans.snapshot import Snapshot
from tests.helpers import tables


def listings(rows) -> dict[str, list]:
    """Scores of each post in order of its listings, with the time of the first."""
    found = {}
    for r in sorted(rows, key=lambda r: (r.fetched_at, r.fetch_id, r.hot_rank)):
        found.setdefault(r.id, {}).setdefault(r.fetch_id, (r.fetched_at, r.score))
    return {i: list(by_fetch.values()) for i, by_fetch in found.items()}


def test_forecasts_come_close(spark):
    s = Snapshot(spark, tables("sf0.01"))
    posts = listings(s.submissions.select("id", "fetched_at", "fetch_id", "hot_rank", "score").collect())
    last = s.submissions.agg(F.unix_micros(F.max("fetched_at"))).first()[0] // 86_400_000_000
    cut = dt.datetime.fromtimestamp((last - 14) * 86_400)
    got = {r.id: r.forecast for r in forecast_scores(s.submissions).collect()}
    assert set(got) == {i for i, found in posts.items() if found[0][0] >= cut}
    assert all(math.isfinite(f) for f in got.values())
    known = [(got[i], posts[i][0][1], posts[i][1][1]) for i in got if len(posts[i]) > 1 and None not in (posts[i][0][1], posts[i][1][1])]
    assert len(known) >= 30
    assert median(abs(f - second) for f, _, second in known) <= 0.75 * median(abs(first - second) for _, first, second in known)


def test_later_listings_and_repeats_do_not_matter(spark):
    s = Snapshot(spark, tables("odd")).submissions
    posts = listings(s.select("id", "fetched_at", "fetch_id", "hot_rank", "score").collect())
    ordered = lambda rows: sorted((r.id, r.forecast) for r in rows.collect())
    want = ordered(forecast_scores(s))
    assert want and ordered(forecast_scores(s.union(s))) == want
    first = spark.createDataFrame([(i, found[0][0]) for i, found in posts.items()], "id string, at timestamp")
    cut = s.agg((F.floor(F.unix_micros(F.max("fetched_at")) / 86_400_000_000) - 14).alias("day")).first().day * 86_400
    later = F.unix_seconds("fetched_at") >= cut
    changed = s.join(first, "id").withColumn("score", F.when(later & (F.col("fetched_at") > F.col("at")), F.lit(-5)).otherwise(F.col("score")))
    assert ordered(forecast_scores(changed.select(*s.columns))) == want


def test_few_or_no_earlier_posts(spark):
    assert forecast_scores(spark.createDataFrame([], schemas.SUBMISSION)).count() == 0
    # Made-up listings: nothing to learn from, one score unknown.
    at = dt.datetime(2025, 5, 1)
    row = lambda post, score: (post, "t", "", "u", "/p", "x", "f", score, 1, 1.0, 1, 1, at)
    got = forecast_scores(spark.createDataFrame([row("a", 7), row("b", None), row("c", 0)], schemas.SUBMISSION))
    assert {r.id: r.forecast for r in got.collect()} == {"a": 7.0, "b": 0.0, "c": 0.0}
