"""Read-only queries over landed tables: listings, records, messages, cursors.

Each function takes a session and the folder holding the landed tables and
returns a DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill import settings
from feedmill.functions.messages import encode_record, value_to_text
from feedmill.functions.urls import author_or_placeholder, first_url as first_url_col
from feedmill.functions.urls import post_url as post_url_col
from feedmill.functions.urls import source_url as source_url_col
from feedmill.operators import cursors as cur
from feedmill.operators import activity, forecasts, freshness, history, listings, punctuality, reposts, sites, trends
from feedmill.operators import messages as msg
from feedmill.plans.snapshot import Snapshot
from feedmill.schemas import POST_FIELDS

PLACE = ["fetch_id", "hot_rank", "id"]
ENVELOPE_KEYS = ["topic", "partition", "offset"]


# Listings -----------------------------------------------------------------


def listing_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed listing row, typed by the fixed submission schema."""
    return Snapshot(spark, tables_dir).submissions


def feed_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows of enabled, configured feeds (names match ignoring case)."""
    s = Snapshot(spark, tables_dir)
    return listings.feed_select(s.submissions, s.feeds)


def feed_top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First N entries of every fetch of every enabled feed, in listing order."""
    s = Snapshot(spark, tables_dir)
    return listings.feed_top_n(s.submissions, s.feeds).select("fetch_id", "subreddit", "hot_rank", "id")


def newer_than_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of each feed's current listing created after the feed's cursor."""
    s = Snapshot(spark, tables_dir)
    return listings.newer_than_cursor(s.submissions, s.feeds, s.cursors).select(
        "fetch_id", "hot_rank", "id", "created_utc", "cursor"
    )


def skipped_old_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed posts a run drops because they are not newer than the cursor."""
    s = Snapshot(spark, tables_dir)
    return listings.not_newer_than_cursor(s.submissions, s.feeds, s.cursors).select(
        "id", "subreddit", "fetch_id", "created_utc", "cursor"
    )


def post_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing row reshaped into the ten-field post record."""
    return listings.post_record(Snapshot(spark, tables_dir).submissions)


def first_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First web link in each listing body."""
    subs = Snapshot(spark, tables_dir).submissions
    return subs.select(*PLACE, first_url_col("selftext").alias("first_url"))


def source_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source link of each listing row: body link first, else the post's link."""
    subs = Snapshot(spark, tables_dir).submissions
    return subs.select(*PLACE, source_url_col("selftext", "url").alias("source_url"))


def author_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author as text, with the placeholder for deleted accounts."""
    subs = Snapshot(spark, tables_dir).submissions
    return subs.select(*PLACE, author_or_placeholder("author", settings.AUTHOR_PLACEHOLDER).alias("author"))


def post_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute post URL from the permalink."""
    subs = Snapshot(spark, tables_dir).submissions
    return subs.select(*PLACE, post_url_col("permalink", settings.BASE_URL).alias("url"))


def json_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post record encoded as one JSON text."""
    records = listings.post_record(Snapshot(spark, tables_dir).submissions)
    return records.select(*PLACE, encode_record(*POST_FIELDS).alias("value"))


def encode_decode_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post record encoded and decoded back; created_utc becomes UTC wall time."""
    records = listings.post_record(Snapshot(spark, tables_dir).submissions)
    encoded = records.select("fetch_id", "hot_rank", encode_record(*POST_FIELDS).alias("value_text"))
    return msg.decode_text(encoded, "value_text", keep=["fetch_id", "hot_rank"])


def backfill_publish_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a catch-up over the whole landed history publishes, fetch by fetch."""
    s = Snapshot(spark, tables_dir)
    top = listings.feed_top_n(s.submissions, s.feeds)
    return history.history_replay(top).select("fetch_id", "id", "subreddit", "created_utc", "cursor_before")


def lost_posts_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that reached a feed's top N but that the history replay never published."""
    s = Snapshot(spark, tables_dir)
    top = listings.feed_top_n(s.submissions, s.feeds)
    return history.lost_posts(top, history.history_replay(top))


# Run figures ----------------------------------------------------------------


def _records(s: Snapshot) -> DataFrame:
    return listings.run_records(s.submissions, s.feeds, s.cursors)


def cursor_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cursor of every configured feed from the append-only state."""
    s = Snapshot(spark, tables_dir)
    return cur.cursor_read(s.feeds, s.cursors)


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest created_utc among the records a run would publish, per feed."""
    return cur.high_water_mark(_records(Snapshot(spark, tables_dir)))


def batch_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of posts a run would send, per enabled feed."""
    s = Snapshot(spark, tables_dir)
    return cur.batch_count(_records(s), s.feeds)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-feed report of one producer run: listing, entries, posts, cursors."""
    s = Snapshot(spark, tables_dir)
    listing = listings.run_listing(s.submissions, s.feeds, s.cursors)
    return cur.run_summary(listing, s.feeds, s.cursors)


def new_posts_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which posts this run would add to the target table; nothing is written.

    The run's records go through the same JSON encoding and decoding as on
    the topic, lose those with NULL text, and lose those already stored.
    """
    s = Snapshot(spark, tables_dir)
    records = _records(s)
    wire = records.select(encode_record(*POST_FIELDS).alias("value_text"))
    valid = msg.decode_text(wire, "value_text", keep=[]).where(msg.is_valid())
    return msg.drop_stored(valid, s.stored).select(*POST_FIELDS)


# Messages -------------------------------------------------------------------


def value_to_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message value as UTF-8 text, invalid bytes replaced."""
    m = Snapshot(spark, tables_dir).messages
    return m.select(*ENVELOPE_KEYS, value_to_text("value").alias("value_text"))


def json_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message value parsed into the ten typed post fields."""
    decoded = msg.decode_messages(Snapshot(spark, tables_dir).messages)
    return decoded.select(*ENVELOPE_KEYS, *POST_FIELDS)


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's creation time as UTC wall time."""
    decoded = msg.decode_messages(Snapshot(spark, tables_dir).messages)
    return decoded.select(*ENVELOPE_KEYS, "created_utc")


def enforce_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages reduced to one per id: the earliest by message position."""
    decoded = msg.decode_messages(Snapshot(spark, tables_dir).messages)
    return msg.earliest_per_id(decoded).select(*POST_FIELDS)


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that break the required-field rules, with raw value and reason."""
    return msg.rejected_messages(msg.decode_messages(Snapshot(spark, tables_dir).messages))


def earliest_message_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id, the message a load keeps and the number of valid copies."""
    decoded = msg.decode_messages(Snapshot(spark, tables_dir).messages)
    chosen = msg.earliest_per_id(decoded, with_count=True, payload=[])
    return chosen.select("id", "partition", "offset", "timestamp", "valid_messages")


def repeated_post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post ids carried by more than one valid message, and their distinct versions."""
    decoded = msg.decode_messages(Snapshot(spark, tables_dir).messages)
    return msg.repeated_post_messages(decoded)


def anti_join_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages whose id is not stored yet, every copy kept."""
    s = Snapshot(spark, tables_dir)
    valid = msg.valid_messages(msg.decode_messages(s.messages))
    return valid.join(s.stored.select("id"), "id", "left_anti").select(*ENVELOPE_KEYS, "id")


def message_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of one load over the whole topic: the fate of every message."""
    s = Snapshot(spark, tables_dir)
    return msg.message_outcomes(msg.decode_messages(s.messages), s.stored)


def stored_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target table as it is before a load."""
    return Snapshot(spark, tables_dir).stored


def rejections_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine volume: rejected messages per UTC day and reason."""
    return msg.rejections_by_day(msg.decode_messages(Snapshot(spark, tables_dir).messages))


def stale_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts whose latest listing shows a different score or comment count."""
    s = Snapshot(spark, tables_dir)
    return freshness.stale_scores(s.stored, s.submissions)


def trace_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every post, whether and when it was listed, sent to the topic and stored."""
    s = Snapshot(spark, tables_dir)
    return activity.trace_posts(s.submissions, msg.decode_messages(s.messages), s.stored)


def score_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each post's score gained from one listing to the next, and how fast."""
    return activity.score_growth(Snapshot(spark, tables_dir).submissions)


def source_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Websites that stored posts give as their source, by posts and upvotes."""
    return sites.source_sites(Snapshot(spark, tables_dir).stored)


def find_reposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts whose source link an earlier stored post already gave."""
    return reposts.find_reposts(Snapshot(spark, tables_dir).stored)


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words whose share of post titles grew most from one week to the next."""
    return trends.trending_words(Snapshot(spark, tables_dir).stored)


def ingest_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between a post's creation and its first message: typical, slow and worst, per feed."""
    return punctuality.ingest_delays(msg.decode_messages(Snapshot(spark, tables_dir).messages))


def forecast_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score that each post of the last two weeks is expected to have at its second listing."""
    return forecasts.forecast_scores(Snapshot(spark, tables_dir).submissions)


def missed_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which an enabled feed's daily fetch is missing, as unbroken stretches."""
    s = Snapshot(spark, tables_dir)
    return punctuality.missed_fetches(s.submissions, s.feeds)


def cursor_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cursor commits that wrote a value below the feed's greatest earlier commit."""
    return cur.cursor_resets(Snapshot(spark, tables_dir).cursors)
