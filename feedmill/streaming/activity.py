"""Running counts over the topic, kept up to date as messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmill.operators.activity import hours_of_posts
from feedmill.streaming.load import decoded_stream, write_batch_slice

HOUR = ["subreddit", "hour"]


def run_posts_per_hour(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Count the posts of each feed and hour over all available messages, and stop.

    The stream's state remembers every (feed, hour, id) for good, so retried and
    republished messages add nothing and no message comes too late.  Each micro-batch
    writes the counts that it changed to ``path``; a retried one replaces its own.  With
    very many posts, keep the state on disk: set the session's
    ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
    """
    posts = hours_of_posts(decoded_stream(stream)).dropDuplicates([*HOUR, "id"])
    counts = posts.groupBy(*HOUR).agg(F.count(F.lit(1)).alias("posts"))
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch_id: write_batch_slice(changed, path, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_posts_per_hour(written: DataFrame) -> DataFrame:
    """The present counts: they only grow, so the greatest one written is the latest."""
    return written.groupBy(*HOUR).agg(F.max("posts").alias("posts"))
