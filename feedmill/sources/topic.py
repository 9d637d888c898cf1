"""The post topic: a Kafka topic, or a folder of files with Kafka's columns.

Both expose the same three operations, so jobs do not care which one they
get: ``read`` (batch), ``read_stream`` (from the earliest offsets) and
``publish`` (one message per record).  The file form is what runs where no
broker is reachable; it keeps each message's partition, offset and
timestamp exactly as Kafka would, because the load orders messages by them.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedmill import schemas, settings
from feedmill.functions.messages import encode_record
from feedmill.operators.positions import positions_within
from feedmill.sources.tables import read_messages

ENVELOPE_COLUMNS = [f.name for f in schemas.ENVELOPE.fields]

# How far a topic partition goes.
_HEADS = "partition int, next_offset bigint, newest bigint"


def _ends(messages: DataFrame) -> DataFrame:
    return messages.select("partition", (F.col("offset") + 1).alias("next_offset"), F.unix_micros("timestamp").alias("newest"))


def _furthest(ends: DataFrame) -> DataFrame:
    """One row per topic partition."""
    return ends.groupBy("partition").agg(F.max("next_offset").alias("next_offset"), F.max("newest").alias("newest"))


@dataclass(frozen=True)
class FileTopic:
    """A topic stored as parquet files under ``path``, with the Kafka envelope schema.

    ``partitions`` is the number of partitions new messages are spread over
    when the topic holds none yet; otherwise the existing count is kept.
    ``landed`` names a file or folder of earlier messages, which belongs to the
    topic but is only ever read; new messages go to ``path``.
    """

    path: str
    name: str = settings.TOPIC
    partitions: int = 6
    landed: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        own = self._own(spark)
        return own if self.landed is None else read_messages(spark, self.landed).select(*ENVELOPE_COLUMNS).union(own)

    def _own(self, spark: SparkSession) -> DataFrame:
        """The messages under ``path``."""
        return read_messages(spark, self.path).select(*ENVELOPE_COLUMNS)

    def ensure(self, spark: SparkSession) -> None:
        """Create the folder for new messages unless it exists."""
        none = spark.createDataFrame([], schemas.ENVELOPE)
        none.write.mode("ignore").partitionBy("partition").parquet(self.path)

    def read_stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        """The topic as an unbounded table, from the first message on.

        Each file is one unit of a micro-batch; with ``max_files_per_trigger``
        a batch takes at most that many files (see ``write``'s segment size).
        Files are taken in the order they were written.
        """
        self.ensure(spark)
        # Restored and copied files keep old times: no file is ever too old to read.
        reader = spark.readStream.schema(schemas.ENVELOPE).option("maxFileAge", "36500d")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        own = reader.parquet(self.path).select(*ENVELOPE_COLUMNS)
        if self.landed is None:
            return own
        # A stream takes a single file only when its path is a pattern.
        return reader.parquet(f"{self.landed[:-1]}[{self.landed[-1]}]").select(*ENVELOPE_COLUMNS).union(own)

    def write(self, messages: DataFrame, segment_size: int | None = None) -> None:
        """Append envelope rows, one folder per partition, in offset order.

        With ``segment_size``, each partition's messages are cut into segments
        of at most that many consecutive offsets, one file each, and segment k
        of every partition counts as written before segment k + 1.  A load taking
        one file per micro-batch then sees at most ``segment_size`` messages per
        batch and each partition's messages in offset order.
        """
        if self._recorded_heads(messages.sparkSession):
            self._record_heads(_ends(messages))
        self._write(messages, segment_size)

    def _write(self, messages: DataFrame, segment_size: int | None) -> None:
        if not segment_size:
            self._append(messages)
            return
        spark = messages.sparkSession
        self.ensure(spark)
        before = self._own(spark).inputFiles()
        in_order = messages.select(*ENVELOPE_COLUMNS).orderBy("partition", "offset")
        in_order.write.mode("append").option("maxRecordsPerFile", segment_size).partitionBy("partition").parquet(self.path)
        self._date_segments(spark, before, list(set(self._own(spark).inputFiles()) - set(before)))

    def _date_segments(self, spark: SparkSession, before: list[str], new: list[str]) -> None:
        """Give new files times in the order of their messages, after all earlier files.

        One job writes the segments side by side, but streams take files by their time.
        A file's name holds the number of its task and of the file within it, which
        are in offset order within a partition.
        """
        new = sorted(new, key=lambda name: [int(n) for n in re.search(r"/part-(\d+)-.*c(\d+)\.[^/]*$", name).groups()])
        jvm = spark.sparkContext._jvm
        paths = {name: jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name)) for name in (*before, *new)}
        store = jvm.org.apache.hadoop.fs.Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        times = {name: store.getFileStatus(path).getModificationTime() for name, path in paths.items()}
        start = max([times[name] + 1 for name in before] + [times[name] - len(new) for name in new], default=0)
        segments: Counter[str] = Counter()
        turns = []
        for name in new:
            folder = name.rpartition("/")[0]
            turns.append((segments[folder], name))
            segments[folder] += 1
        for k, (_, name) in enumerate(sorted(turns)):
            store.setTimes(paths[name], start + k, -1)

    def _append(self, messages: DataFrame) -> None:
        out = messages.select(*ENVELOPE_COLUMNS).sortWithinPartitions("partition", "offset")
        out.write.mode("append").partitionBy("partition").parquet(self.path)

    def _recorded_heads(self, spark: SparkSession) -> list[Row]:
        try:
            held = spark.read.schema(_HEADS).parquet(f"{self.path}/_heads")
        except AnalysisException as error:  # nothing was published yet
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return _furthest(held).collect()

    def _record_heads(self, ends: DataFrame) -> None:
        """Note how far each partition goes, before its messages are written.

        If that write fails, its offsets stay unused, and none is given twice.
        """
        _furthest(ends).coalesce(1).write.mode("append").parquet(f"{self.path}/_heads")

    def _heads(self, spark: SparkSession) -> tuple[DataFrame, int, int | None]:
        """Partition, next free offset and newest timestamp (micros); partition count; newest timestamp of all.

        Every publish records them, so only the first one reads the topic.  There is one
        row per topic partition, a number fixed by the topic's configuration.
        """
        rows = self._recorded_heads(spark) or _furthest(_ends(self.read(spark))).collect()
        parts = max([self.partitions] + [r["partition"] + 1 for r in rows if r["partition"] is not None])
        newest = max((r["newest"] for r in rows if r["newest"] is not None), default=None)
        return spark.createDataFrame(rows, _HEADS), parts, newest

    def publish(self, records: DataFrame, delay_ms: str | None = None, segment_size: int | None = None) -> DataFrame:
        """Publish one message per record (the ten post fields); return the new messages.

        The key is NULL and the value the record's JSON.  A message goes to
        the partition given by a hash of its id, at the next free offsets of
        that partition.  Its timestamp is the publish time, never earlier than
        1 ms after the newest existing message; ``delay_ms`` (a column of
        ``records``) adds that many milliseconds, to keep a replay in order.
        """
        spark = records.sparkSession
        self.ensure(spark)
        heads, n_parts, newest = self._heads(spark)
        base = F.current_timestamp()
        if newest is not None:
            base = F.greatest(base, F.timestamp_micros(F.lit(newest + 1000)))
        stamp = base if delay_ms is None else F.timestamp_millis(F.unix_millis(base) + F.col(delay_ms))
        msgs = records.select(
            F.lit(None).cast("binary").alias("key"),
            encode_record(*schemas.POST_FIELDS).cast("binary").alias("value"),
            F.lit(self.name).alias("topic"),
            F.pmod(F.xxhash64("id"), F.lit(n_parts)).cast("int").alias("partition"),
            stamp.alias("timestamp"),
            F.lit(0).alias("timestampType"),
            F.col("id").alias("_id"),
        )
        numbered = positions_within(msgs, "partition", ["timestamp", "_id"], name="_pos")
        # heads has one row per topic partition, a number the topic's configuration fixes.
        placed = numbered.join(F.broadcast(heads), "partition", "left")
        offset = F.coalesce(F.col("next_offset"), F.lit(0)) + F.col("_pos")
        new = placed.withColumn("offset", offset.cast("bigint")).select(*ENVELOPE_COLUMNS)
        self._record_heads(heads.union(_ends(new)))
        self._write(new, segment_size)
        # The new messages are exactly those at or after each partition's old head.
        after = self._own(spark).join(F.broadcast(heads), "partition", "left")
        return after.where(F.col("offset") >= F.coalesce(F.col("next_offset"), F.lit(0))).select(*ENVELOPE_COLUMNS)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, through Spark's Kafka connector (needs its package on the classpath)."""

    bootstrap_servers: str
    name: str = settings.TOPIC
    options: dict = field(default_factory=dict)

    def _opts(self) -> dict:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.format("kafka").options(**self._opts()).option("subscribe", self.name)
            .option("startingOffsets", "earliest").load()
        )

    def read_stream(self, spark: SparkSession, max_offsets_per_trigger: int | None = None) -> DataFrame:
        reader = (
            spark.readStream.format("kafka").options(**self._opts()).option("subscribe", self.name)
            .option("startingOffsets", "earliest")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load()

    def publish(self, records: DataFrame, delay_ms: str | None = None, segment_size: int | None = None) -> DataFrame:
        """Send one keyless JSON message per record; the broker assigns position and time."""
        values = records.select(encode_record(*schemas.POST_FIELDS).cast("binary").alias("value"))
        values.write.format("kafka").options(**self._opts()).option("topic", self.name).save()
        return values
