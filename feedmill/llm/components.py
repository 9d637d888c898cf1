"""Connected components of a graph given as links between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.common import saved


def components(links: DataFrame, folder: str) -> DataFrame:
    """Component of every linked node: node and root, the least node of its component.

    ``links`` has columns a and b of one orderable type.  Each round links all
    neighbours of a node to the least of them, first the greater ones, then the
    smaller ones, until every node is linked to its root alone.  Rounds are
    written to ``folder``; no node's neighbours are ever gathered in one place.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, state, turn = saved(ordered, f"{folder}/round-0"), None, 0
    while True:
        new = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b")).distinct()
        state, turn = new, turn + 1
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        greater = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = greater.groupBy("a").agg(F.min("b").alias("least"))
        smaller = greater.join(least, "a")
        now = saved(smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").union(least).distinct(), f"{folder}/round-{turn}")
