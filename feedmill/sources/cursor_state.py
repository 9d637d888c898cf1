"""Append-only cursor state: one row per commit of one feed, never overwritten."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import schemas
from feedmill.sources.tables import read_cursors


@dataclass(frozen=True)
class CursorState:
    """Cursor commits kept as parquet files under ``path``.

    ``landed`` names a file or folder of earlier commits, which is only read.
    """

    path: str
    landed: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Every commit so far; none when the state does not exist yet."""
        earlier = spark.createDataFrame([], schemas.CURSOR) if self.landed is None else read_cursors(spark, self.landed)
        try:
            return earlier.union(read_cursors(spark, self.path))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return earlier

    def commit(self, marks: DataFrame) -> None:
        """Append one row per (subreddit, last_processed) mark, stamped with the commit time."""
        rows = marks.select(
            F.col("subreddit").cast("string"),
            F.col("last_processed").cast("double"),
            F.current_timestamp().alias("committed_at"),
        )
        rows.write.mode("append").parquet(self.path)
