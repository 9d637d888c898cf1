"""feedmill: incremental ingestion of social-feed posts on Apache Spark.

A producer run takes each enabled feed's current listing, keeps the top N
entries that are newer than the feed's saved cursor, reshapes them into
ten-field post records, publishes them to a topic as JSON messages and then
advances the cursors.  A Structured Streaming load reads the topic, decodes
and validates the messages, and inserts every post that is not yet stored
into the target table, so the table holds each post exactly once however
often a run is repeated.

Every step is a DataFrame transformation built from Spark's own operators;
input and output live at the edges (``feedmill.sources``).
"""

__version__ = "0.1.0"
