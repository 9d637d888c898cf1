"""The fixed schemas of every form a post takes, each declared once."""

from pyspark.sql import types as T

# A landed listing entry: one row per position of a post in one fetch of a feed.
SUBMISSION = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("permalink", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("num_comments", T.IntegerType()),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("hot_rank", T.IntegerType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# The ten fields of a post record, in the order they are published and stored.
POST_FIELDS = [
    "id",
    "text",
    "author",
    "subreddit",
    "upvotes",
    "downvotes",
    "num_comments",
    "created_utc",
    "url",
    "source_url",
]

STRING_FIELDS = ["id", "text", "author", "subreddit", "url", "source_url"]
INT_FIELDS = ["upvotes", "downvotes", "num_comments"]

# A post record as the producer builds it: created_utc in epoch seconds.
RECORD = T.StructType(
    [
        T.StructField(
            name,
            T.IntegerType() if name in INT_FIELDS else T.DoubleType() if name == "created_utc" else T.StringType(),
        )
        for name in POST_FIELDS
    ]
)

# A post as stored in the target table: created_utc as UTC wall time.
STORED = T.StructType(
    [
        T.StructField(
            name,
            T.IntegerType()
            if name in INT_FIELDS
            else T.TimestampNTZType()
            if name == "created_utc"
            else T.StringType(),
        )
        for name in POST_FIELDS
    ]
)

# What a message value is parsed against.  created_utc is read as a number
# here; ISO text is picked up separately (see feedmill.functions.messages).
WIRE = T.StructType(
    [
        T.StructField(
            name,
            T.IntegerType() if name in INT_FIELDS else T.DoubleType() if name == "created_utc" else T.StringType(),
        )
        for name in POST_FIELDS
    ]
)

# A message on the topic, with the column names of Spark's Kafka source.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Append-only cursor state: one row per commit of one feed.
CURSOR = T.StructType(
    [
        T.StructField("subreddit", T.StringType()),
        T.StructField("last_processed", T.DoubleType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

# Ingestion settings: one row per configured feed.
FEED = T.StructType(
    [
        T.StructField("subreddit", T.StringType()),
        T.StructField("fetch_limit", T.IntegerType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

# A message that loads refuse, kept with its raw bytes and the reason.
REJECTED = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)

# The same with its time, so that a replay knows which message of a post came first.
QUARANTINED = T.StructType([*REJECTED.fields, T.StructField("timestamp", T.TimestampType())])
