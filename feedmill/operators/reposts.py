"""Posts whose source link an earlier post already gave."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.operators.positions import positions_within
from feedmill.operators.sites import cited_link


def comparable_link() -> Column:
    """The cited link without scheme, fragment and trailing punctuation, its host in lower case."""
    link = F.regexp_extract(cited_link(), "^[^#]*", 0)
    link = F.regexp_replace(link, r"[^\p{L}\p{Nd}]+\z", "")
    host = F.regexp_extract(link, "^[^/?]*", 0)
    return F.concat(F.lower(host), F.substr(link, F.length(host) + 1))


def find_reposts(stored: DataFrame) -> DataFrame:
    """Every post that is not the first of its link: id, link, first_id and place (from 2).

    Posts of a link are ordered by creation time, unknown ones first, then id.  They are
    numbered by a sort across tasks, so a link that very many posts share is not one task's work.
    """
    links = stored.select("id", comparable_link().alias("link"), "created_utc").where("link <> ''")
    first = F.min(F.struct("created_utc", "id"))["id"]
    shared = links.groupBy("link").agg(first.alias("first_id"), F.count(F.lit(1)).alias("_posts")).where("_posts > 1").drop("_posts")
    numbered = positions_within(links.join(shared, "link"), "link", ["created_utc", "id"], "_position")
    return numbered.where("_position > 0").select("id", "link", "first_id", (F.col("_position") + 1).alias("place"))
