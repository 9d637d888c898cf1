"""Shared helpers of the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.session import new_run_dir

# White space that separates words: space, tab, line feed, vertical tab, form
# feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder in the shared checkpoint folder."""
    return new_run_dir(spark, label)


def saved(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, which cuts its lineage.

    A lost executor then costs a reread, not a recomputation.
    """
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for each row."""
    return F.transform(F.array(value), body)[0]


def batches_of(rows: int, table):
    """Cut an Arrow table into record batches of at most ``rows`` rows."""
    yield from table.to_batches(max_chunksize=rows)
