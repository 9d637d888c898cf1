"""Websites that posts give as their source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.operators.positions import positions_within


def cited_link(source_url: str = "source_url", url: str = "url") -> Column:
    """The source link without its ``http://`` or ``https://``, whatever their case.

    NULL when there is none, or when it only leads to the post's own page.
    """
    link = F.col(source_url)
    foreign = F.col(url).isNull() | (link != F.col(url))
    return F.when(foreign & link.rlike("^(?i:https?)://"), F.regexp_replace(link, "^(?i:https?)://", ""))


def site_of(link: Column) -> Column:
    """Host name of a link without its scheme: no user, port or punctuation behind it, in lower case."""
    host = F.regexp_extract(link, "^[^/?#]*", 0)
    host = F.regexp_replace(host, "(?s)^.*@", "")
    host = F.regexp_replace(host, r"[^\p{L}\p{Nd}]+\z", "")
    return F.lower(F.regexp_replace(host, r":\p{Nd}+\z", ""))


def source_sites(stored: DataFrame) -> DataFrame:
    """Sites by the number of stored posts that cite them, then by their upvotes; full ties share a place.

    The ranking sorts all sites across tasks and numbers them there.
    """
    site = site_of(cited_link())
    sites = (
        stored.select(site.alias("site"), "upvotes")
        .where("site <> ''")
        .groupBy("site")
        .agg(F.count(F.lit(1)).alias("posts"), F.coalesce(F.sum("upvotes"), F.lit(0)).alias("upvotes"))
    )
    order = {"_all": F.lit(0), "_posts": -F.col("posts"), "_upvotes": -F.col("upvotes")}
    numbered = positions_within(sites.withColumns(order), "_all", ["_posts", "_upvotes", "site"], "_position")
    places = numbered.groupBy("posts", "upvotes").agg((F.min("_position") + 1).alias("place"))
    return numbered.select("site", "posts", "upvotes").join(places, ["posts", "upvotes"]).select("site", "posts", "upvotes", "place")
