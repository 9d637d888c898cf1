"""The target table that keeps each post once: parquet files or a JDBC table.

Both targets are insert-only.  ``scan`` rereads the table at every call, so
rows appended earlier in the same job are seen by the next check.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill import schemas
from feedmill.sources.tables import read_stored

STORED_COLUMNS = schemas.POST_FIELDS


def as_stored(rows: DataFrame) -> DataFrame:
    """The ten stored columns, as an insert naming only the columns it has.

    A column the rows lack is NULL, except downvotes, whose default is 0; a
    downvotes column that is present is written as given, NULLs included.
    """
    cols = []
    for f in schemas.STORED.fields:
        if f.name in rows.columns:
            value = F.col(f.name)
        elif f.name == "downvotes":
            value = F.lit(0)
        else:
            value = F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return rows.select(*cols)


@dataclass(frozen=True)
class ParquetTarget:
    """Target table kept as parquet files under ``path``.

    ``landed`` names a file or folder of rows stored earlier, which belong to
    the table but are only ever read; new rows go to ``path``.
    """

    path: str
    landed: str | None = None

    def ensure(self, spark: SparkSession) -> None:
        """Create the table, empty, with the ten columns, unless it already exists."""
        spark.createDataFrame([], schemas.STORED).write.mode("ignore").parquet(self.path)

    def scan(self, spark: SparkSession) -> DataFrame:
        own = self.added(spark)
        return own if self.landed is None else read_stored(spark, self.landed).union(own)

    def added(self, spark: SparkSession) -> DataFrame:
        """The rows under ``path``."""
        return read_stored(spark, self.path)

    def ids(self, spark: SparkSession) -> DataFrame:
        return self.scan(spark).select("id")

    def append(self, rows: DataFrame) -> None:
        as_stored(rows).write.mode("append").parquet(self.path)


# Table definitions with the target's constraints: the key is unique and not
# NULL, text is required, downvotes defaults to 0 when a writer omits it.
POSTGRES_DDL = """CREATE TABLE IF NOT EXISTS {table} (
    id TEXT PRIMARY KEY,
    text TEXT NOT NULL,
    author TEXT,
    subreddit TEXT,
    upvotes INT,
    downvotes INT DEFAULT 0,
    num_comments INT,
    created_utc TIMESTAMP,
    url TEXT,
    source_url TEXT
)"""

# Derby has no IF NOT EXISTS, cannot key a CLOB, and Spark binds NULL strings
# as CLOB; so the key is VARCHAR and other text CLOB.  Names are quoted to
# keep them lower-case.
DERBY_DDL = """CREATE TABLE {table} (
    "id" VARCHAR(2048) NOT NULL PRIMARY KEY,
    "text" CLOB NOT NULL,
    "author" CLOB,
    "subreddit" CLOB,
    "upvotes" INT,
    "downvotes" INT DEFAULT 0,
    "num_comments" INT,
    "created_utc" TIMESTAMP,
    "url" CLOB,
    "source_url" CLOB
)"""


@dataclass(frozen=True)
class JdbcTarget:
    """Target table in a relational database, over Spark's JDBC source and sink.

    ``properties`` holds the driver class and credentials.  ``ddl`` creates
    the table with its constraints.  ``predicates`` splits reads into one
    partition per WHERE clause (for example hash ranges of the key), so a
    large table's ids are read in parallel rather than over one connection;
    ``read_options`` adds other reader options.
    """

    url: str
    table: str
    properties: dict = field(default_factory=dict)
    ddl: str = POSTGRES_DDL
    read_options: dict = field(default_factory=dict)
    predicates: tuple[str, ...] = ()

    def _connect(self, spark: SparkSession):
        # Spark's own dialect opens the connection: it also finds drivers that
        # were added as packages.
        jvm = spark.sparkContext._jvm
        options = jvm.java.util.HashMap()
        for key, value in {**self._props(), "url": self.url, "dbtable": self.table}.items():
            options.put(key, value)
        settings = jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcOptionsInWrite(jvm.PythonUtils.toScalaMap(options))
        return jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).createConnectionFactory(settings).apply(-1)

    def exists(self, spark: SparkSession) -> bool:
        conn = self._connect(spark)
        try:
            # The name is looked up as the database itself reads it: in the
            # schema that the connection uses, or the one written before it.
            schema, _, name = self.table.rpartition(".")
            schema = schema or conn.getSchema()
            listed = conn.getMetaData().getTables(conn.getCatalog(), None, None, None)
            found = False
            while not found and listed.next():
                same = [x is not None and y is not None and x.strip('"').lower() == y.lower() for x, y in ((name, listed.getString("TABLE_NAME")), (schema, listed.getString("TABLE_SCHEM")))]
                found = all(same)
            listed.close()
            return found
        finally:
            conn.close()

    def ensure(self, spark: SparkSession) -> None:
        """Create the table with its constraints unless it exists; keep an existing one."""
        if self.exists(spark):
            return
        conn = self._connect(spark)
        try:
            stmt = conn.createStatement()
            stmt.executeUpdate(self.ddl.format(table=self.table))
            stmt.close()
        finally:
            conn.close()

    def _props(self, extra: dict | None = None) -> dict:
        return {**{k: str(v) for k, v in self.properties.items()}, **(extra or {})}

    def scan(self, spark: SparkSession) -> DataFrame:
        props = self._props({"preferTimestampNTZ": "true", **self.read_options})
        if self.predicates:
            df = spark.read.jdbc(self.url, self.table, predicates=list(self.predicates), properties=props)
        else:
            df = spark.read.jdbc(self.url, self.table, properties=props)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.STORED.fields])

    def ids(self, spark: SparkSession) -> DataFrame:
        return self.scan(spark).select("id")

    def append(self, rows: DataFrame) -> None:
        as_stored(rows).write.jdbc(self.url, self.table, "append", properties=self._props())
