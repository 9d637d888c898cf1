"""Tables that can be rewritten: a new version becomes visible in one step.

A version is a folder of its own.  Its rows are written first; then one row is added
to the table's list of commits, and from that moment readers take the new version.
A rewrite that fails leaves a folder that nobody reads, and the table as it was.
Earlier versions stay on disk, for readers that still use them, until whoever runs
the deployment drops them.  One writer at a time is assumed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmill import schemas
from feedmill.sources.target import as_stored

_COMMIT = "version bigint, folder string, committed_at timestamp"


@dataclass(frozen=True)
class VersionedTable:
    """A table under ``path`` with the columns of ``schema``.

    ``landed`` names a file or folder of earlier rows.  They belong to the table until its
    first rewrite and are only ever read.
    """

    path: str
    schema: T.StructType
    landed: str | None = None

    def _current(self, spark: SparkSession) -> tuple[int, str]:
        try:
            last = spark.read.schema(_COMMIT).parquet(f"{self.path}/commits").agg(F.max(F.struct("version", "folder"))).first()[0]
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None
        return (0, "first") if last is None else (last["version"], last["folder"])

    def version(self, spark: SparkSession) -> int:
        """Number of rewrites so far."""
        return self._current(spark)[0]

    def folder(self, spark: SparkSession) -> str:
        """Folder of the current version, to which rows may be added."""
        return f"{self.path}/versions/{self._current(spark)[1]}"

    def ensure(self, spark: SparkSession) -> None:
        """Create the table, empty, unless it exists."""
        spark.createDataFrame([], self.schema).write.mode("ignore").parquet(self.folder(spark))

    def added(self, spark: SparkSession) -> DataFrame:
        """The rows under ``path``: all but the landed ones."""
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", "true")
        try:
            return reader.parquet(self.folder(spark))
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], self.schema)

    def scan(self, spark: SparkSession) -> DataFrame:
        """All rows of the current version."""
        own = self.added(spark)
        if self.landed is None or self.version(spark):
            return own
        return spark.read.schema(self.schema).parquet(self.landed).union(own)

    def append(self, rows: DataFrame) -> None:
        rows.select(*self.schema.names).write.mode("append").parquet(self.folder(rows.sparkSession))

    def replace(self, rows: DataFrame, part: str = "") -> None:
        """Make ``rows``, which may be read from the table itself, its next version.

        ``part`` is a folder within the version, for tables whose writers keep to folders of their own.
        """
        spark = rows.sparkSession
        version = self.version(spark) + 1
        folder = f"{version}-{uuid.uuid4().hex[:12]}"
        rows.select(*self.schema.names).write.parquet("/".join(filter(None, [self.path, "versions", folder, part])))
        commit = spark.range(1).select(F.lit(version).cast("bigint").alias("version"), F.lit(folder).alias("folder"), F.current_timestamp().alias("committed_at"))
        commit.write.mode("append").parquet(f"{self.path}/commits")


@dataclass(frozen=True)
class VersionedTarget(VersionedTable):
    """A target table for loads whose stored rows can also be brought up to date."""

    schema: T.StructType = field(default_factory=lambda: schemas.STORED)

    def ids(self, spark: SparkSession) -> DataFrame:
        return self.scan(spark).select("id")

    def append(self, rows: DataFrame) -> None:
        super().append(as_stored(rows))


@dataclass(frozen=True)
class Quarantine(VersionedTable):
    """Messages that loads rejected.  Every micro-batch keeps to a folder of its own in ``folder``."""

    schema: T.StructType = field(default_factory=lambda: schemas.QUARANTINED)

    def replace(self, rows: DataFrame, part: str = "load_id=replay/batch_id=0") -> None:
        super().replace(rows, part)
