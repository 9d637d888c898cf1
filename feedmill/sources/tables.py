"""Readers for landed snapshots, each with its fixed schema (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill import schemas


def table_path(root: str, name: str) -> str:
    """Path of the landed table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_submissions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed feed listings, one row per listing entry, exactly as landed.

    ``fmt`` is the landed format: ``parquet`` or ``json`` (one object per line).
    """
    return spark.read.schema(schemas.SUBMISSION).format(fmt).load(path)


def read_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Ingestion settings, one row per configured feed."""
    return spark.read.schema(schemas.FEED).parquet(path)


def read_cursors(spark: SparkSession, path: str) -> DataFrame:
    """Append-only cursor state, one row per commit of a feed."""
    return spark.read.schema(schemas.CURSOR).parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A parquet target table with the ten stored columns."""
    return spark.read.schema(schemas.STORED).parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Landed topic messages, with the Kafka envelope columns."""
    return spark.read.schema(schemas.ENVELOPE).parquet(path)
