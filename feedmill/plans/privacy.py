"""Erase the names of authors who deleted their account, wherever the ingest keeps them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.redaction import without_author
from feedmill.operators.messages import decode_messages
from feedmill.session import bounded_broadcast, pin
from feedmill.settings import AUTHOR_PLACEHOLDER
from feedmill.sources.versions import VersionedTable

REPORTED = ["listings", "stored", "messages", "quarantined"]


def posts_without_author(submissions: DataFrame) -> DataFrame:
    """Ids of posts whose latest listing has no author: by fetch time, then fetch, then the lowest rank."""
    latest = F.max(F.struct("fetched_at", "fetch_id", -F.col("hot_rank"), F.col("author").isNull().alias("gone")))
    return submissions.groupBy("id").agg(latest["gone"].alias("_gone")).where("_gone").select("id")


def _erase(table: VersionedTable, rows: DataFrame, gone: DataFrame, column: str, erased) -> DataFrame:
    """Rewrite ``column`` of the rows that name an author of the posts in ``gone``; their number per post.

    ``rows`` are those of the table with ``_id`` and ``_author``.  ``erased`` makes the new
    value from the old one, which is NULL in rows that stay.  A table that names none
    of these authors is not written.
    """
    named = F.col("_author").isNotNull() & (F.col("_author") != AUTHOR_PLACEHOLDER)
    lost = pin(rows.where(named).join(gone, F.col("_id") == gone["id"], "left_semi").groupBy("_id").agg(F.count(F.lit(1)).alias("rows")))
    posts = lost.count()
    if posts:
        marks = bounded_broadcast(lost.select("_id", F.lit(True).alias("_lost")), posts)
        hit = F.coalesce("_lost", F.lit(False)) & named
        marked = rows.join(marks, "_id", "left").withColumn("_hit", hit)
        new = erased(F.when(F.col("_hit"), F.col(column)))
        table.replace(marked.withColumn(column, F.when(F.col("_hit"), new).otherwise(F.col(column))))
    return lost


def erase_deleted_authors(
    spark: SparkSession, listings: VersionedTable, stored: VersionedTable, messages: VersionedTable, quarantine: VersionedTable
) -> DataFrame:
    """Clean all four tables; returns each post that lost a name, with the rows changed in each table.

    Listings and messages have the columns of a landed listing and of the topic.  Which
    posts are meant is read from their latest listing, which cleaning leaves as it is:
    a run that stopped after some tables can be repeated and cleans the rest, and a
    run after a whole one changes nothing and returns no rows.

    Names are gone from the current versions.  Earlier versions and landed files still
    hold them until whoever runs the deployment drops these.
    """
    gone = pin(posts_without_author(listings.scan(spark)))
    plain = lambda rows: rows.withColumns({"_id": F.col("id"), "_author": F.col("author")})

    def decoded(rows: DataFrame) -> DataFrame:
        named = decode_messages(rows)
        return named.select(*rows.columns, F.col("id").alias("_id"), F.col("author").alias("_author"))

    def placeholder(_old: Column) -> Column:
        return F.lit(AUTHOR_PLACEHOLDER)

    changed = [
        _erase(listings, plain(listings.scan(spark)), gone, "author", lambda _old: F.lit(None).cast("string")),
        _erase(stored, plain(stored.scan(spark)), gone, "author", placeholder),
        _erase(messages, decoded(messages.scan(spark)), gone, "value", without_author),
        _erase(quarantine, decoded(quarantine.scan(spark)), gone, "value", without_author),
    ]
    rows = reduce(DataFrame.union, [lost.select("_id", "rows", F.lit(name).alias("table")) for name, lost in zip(REPORTED, changed)])
    counts = [F.coalesce(F.sum(F.when(F.col("table") == name, F.col("rows"))), F.lit(0)).alias(name) for name in REPORTED]
    return rows.groupBy(F.col("_id").alias("id")).agg(*counts)
