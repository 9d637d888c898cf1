"""The landed tables of one deployment, read with their fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feedmill.sources import tables


@dataclass(frozen=True)
class Snapshot:
    """Landed tables under one folder: ``<root>/<name>.parquet``.

    Each table is read once per snapshot, so every use shares one plan (and
    one size proof for the configuration tables).
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return tables.table_path(self.root, name)

    @cached_property
    def submissions(self) -> DataFrame:
        return tables.read_submissions(self.spark, self.path("submissions"))

    @cached_property
    def feeds(self) -> DataFrame:
        return tables.read_feeds(self.spark, self.path("feeds"))

    @cached_property
    def cursors(self) -> DataFrame:
        return tables.read_cursors(self.spark, self.path("cursors"))

    @cached_property
    def stored(self) -> DataFrame:
        return tables.read_stored(self.spark, self.path("stored_posts"))

    @cached_property
    def messages(self) -> DataFrame:
        return tables.read_messages(self.spark, self.path("topic_messages"))
