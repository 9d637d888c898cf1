"""Positions and running maxima within groups, computed without a per-group task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of
a group to one task, which fails when one group holds a large share of the
data (a hot topic partition).  Here the rows are range-sorted by (g, o)
across all tasks instead; each task then counts its rows per group, a tiny
table of (task, group) counts gives every task's starting position within
each group, and each row adds its place inside its task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmill.session import pin


def positions_within(df: DataFrame, group: str, order: list[str], name: str = "position") -> DataFrame:
    """``df`` plus ``name``: the row's 0-based position within ``group`` by ``order``.

    Ties in ``order`` are broken arbitrarily but consistently; pass a unique
    order to get a deterministic numbering.
    """
    sorted_rows = pin(df.orderBy(F.col(group), *[F.col(c) for c in order]))
    tagged = sorted_rows.withColumn("_task", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    # Rows of one group are contiguous within a task, and earlier tasks hold
    # earlier rows, so a group's rows in a task are numbered from its first _row.
    per_task = tagged.groupBy("_task", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select(
        "_task", group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    # One row per (task, group) present.  The rows are range-sorted, so each
    # task boundary adds at most one pair: at most tasks + groups rows.
    placed = tagged.join(F.broadcast(starts), ["_task", group], "inner")
    return placed.withColumn(name, F.col("_start") + F.col("_row") - F.col("_first")).drop(
        "_task", "_row", "_first", "_start"
    )


def with_max_before(df: DataFrame, group: str, order: list[str], value: str, name: str = "max_before") -> DataFrame:
    """``df`` plus ``name``: the greatest ``value`` among earlier rows of the group.

    Rows are range-sorted by (group, order) across tasks and pinned.  Each
    task takes a running maximum over its own slice of every group (a window
    over one task's slice, never a whole group); a tiny table of per-task
    maxima gives each slice the maximum carried in from earlier tasks.  NULL
    values are skipped; with no earlier non-NULL value the result is NULL.
    """
    sorted_rows = pin(df.orderBy(F.col(group), *[F.col(c) for c in order]))
    tagged = sorted_rows.withColumn("_task", F.spark_partition_id())
    inside = Window.partitionBy("_task", group).orderBy(*[F.col(c) for c in order]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = tagged.withColumn("_local", F.max(value).over(inside))
    per_task = tagged.groupBy("_task", group).agg(F.max(value).alias("_task_max"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_task.select("_task", group, F.max("_task_max").over(earlier).alias("_carried"))
    # At most tasks + groups rows, as in positions_within.
    placed = local.join(F.broadcast(carried), ["_task", group], "inner")
    return placed.withColumn(name, F.greatest(F.col("_carried"), F.col("_local"))).drop("_task", "_local", "_carried")


def with_previous(df: DataFrame, group: str, order: list[str], columns: list[str], name: str = "previous") -> DataFrame:
    """``df`` plus ``name``: a struct of ``columns`` of the row before in the group, NULL for its first row.

    Rows are range-sorted by (group, order), which must be unique, across tasks and
    pinned.  Within a task's slice of a group the row before is at hand; the first row of
    a slice takes the last row of the group's slice before it.
    """
    sorted_rows = pin(df.orderBy(F.col(group), *[F.col(c) for c in order]))
    tagged = sorted_rows.withColumn("_task", F.spark_partition_id())
    row = F.struct(*[F.col(c) for c in columns])
    local = tagged.withColumn("_local", F.lag(row).over(Window.partitionBy("_task", group).orderBy(*[F.col(c) for c in order])))
    # Only groups that go on from one task to the next have anything to carry: at most one per task border.
    ends = tagged.groupBy("_task").agg(F.min(group).alias("_least"), F.max(group).alias("_greatest"))
    edges = tagged.join(F.broadcast(ends), "_task").where((F.col(group) == F.col("_least")) | (F.col(group) == F.col("_greatest")))
    last = edges.groupBy("_task", group).agg(F.max(F.struct(*[F.col(c) for c in order], row.alias("_row")))["_row"].alias("_last"))
    carried = last.select("_task", group, F.lag("_last").over(Window.partitionBy(group).orderBy("_task")).alias("_carried"))
    placed = local.join(F.broadcast(carried.where("_carried is not null")), ["_task", group], "left")
    return placed.withColumn(name, F.coalesce("_local", "_carried")).drop("_task", "_local", "_carried")
