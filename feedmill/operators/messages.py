"""Load-side operators: from topic messages to the rows a load appends.

The target's rules are applied here rather than left to the database: a
message is valid when its decoded id and text are both non-NULL; among the
valid messages of an id, the earliest by (timestamp, partition, offset) is
the one kept; and an id already stored is never written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.messages import parse_value, post_fields, value_to_text
from feedmill.schemas import POST_FIELDS

POSITION = ["timestamp", "partition", "offset", "topic"]
ENVELOPE_KEYS = ["topic", "partition", "offset"]


def decode_text(df: DataFrame, text: str, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all) plus the ten post fields decoded from ``text``.

    The JSON is parsed once into a column of its own, and the fields are
    read from it in the next projection.  The column comes from ``explode`` of
    a single element: Spark pushes filters on the fields below a projection,
    where each of them would parse the text again, but not below that.
    """
    cols = df.columns if keep is None else keep
    parsed = df.select(*cols, *([] if text in cols else [text]), F.explode(F.array(parse_value(text))).alias("_parsed"))
    return parsed.select(*cols, *post_fields("_parsed", text))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Envelope columns plus ``value_text`` and the ten decoded post fields."""
    return decode_text(messages.withColumn("value_text", value_to_text("value")), "value_text")


def is_valid():
    """The target's required fields: id and text (empty text is allowed)."""
    return F.col("id").isNotNull() & F.col("text").isNotNull()


def valid_messages(decoded: DataFrame) -> DataFrame:
    return decoded.where(is_valid())


def rejected_messages(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Invalid messages with raw bytes and a reason ('no id', else 'no text'), and the columns ``keep``."""
    return decoded.where(~is_valid()).select(
        *ENVELOPE_KEYS,
        "value",
        F.when(F.col("id").isNull(), F.lit("no id")).otherwise(F.lit("no text")).alias("reason"),
        *keep,
    )


def earliest_per_id(
    decoded: DataFrame, with_count: bool = False, payload: list[str] | None = None, position: list[str] = POSITION
) -> DataFrame:
    """One row per id with a valid message: its earliest valid message's position and ``payload``.

    ``payload`` defaults to the other nine post fields; pass fewer (or none)
    when only the position is needed, so the aggregate carries less.
    ``min`` over a struct led by the message position is an ordinary
    aggregate, so Spark combines it map-side: an id carried by a huge number
    of messages costs one partial row per task, not one task holding them all.
    Invalid messages count as NULL in the aggregate instead of being filtered
    out first, so Spark has no filter to push below the decoding and parses
    each message once.  With ``with_count``, adds ``valid_messages``.
    ``position`` holds the columns that messages are ordered by.
    """
    fields = [f for f in POST_FIELDS if f != "id"] if payload is None else payload
    valid = is_valid()
    first = F.min(F.when(valid, F.struct(*[F.col(c) for c in position], *[F.col(f) for f in fields])))
    aggs = [first.alias("_m")]
    if with_count:
        aggs.append(F.count(F.when(valid, F.lit(1))).alias("valid_messages"))
    out = decoded.groupBy("id").agg(*aggs).where(F.col("_m").isNotNull())
    cols = [F.col("id")] + [F.col(f"_m.{f}").alias(f) for f in fields]
    cols += [F.col(f"_m.{c}").alias(c) for c in position]
    if with_count:
        cols.append(F.col("valid_messages"))
    return out.select(*cols)


def drop_stored(rows: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Rows whose id is not among ``stored_ids``; ids compare exactly."""
    return rows.join(stored_ids.select("id"), "id", "left_anti")


def repeated_post_messages(decoded: DataFrame) -> DataFrame:
    """Ids with two or more valid messages, with the number of distinct versions.

    Invalid messages count as NULL rather than being filtered first, so each
    message is parsed once (see ``earliest_per_id``).
    """
    version = F.when(is_valid(), F.struct(*[F.col(f) for f in POST_FIELDS]))
    return (
        decoded.groupBy("id")
        .agg(F.count(version).alias("messages"), F.count_distinct(version).alias("versions"))
        .where(F.col("messages") >= 2)
    )


def message_outcomes(decoded: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """What one load over these messages does with each of them.

    'no id' / 'no text' for invalid messages; 'stored before' for valid ones
    whose id was already stored; 'appended' for the earliest valid message of
    any other id; 'repeat' for the rest.  What becomes of an id is settled once
    per id and then joined to its messages; Spark splits an id with very many
    messages at run time.  Messages without an id are spread by their offset:
    whatever that may match, their outcome is 'no id'.
    """
    stored = stored_ids.select(F.col("id").alias("_key"), F.lit(True).alias("_stored"))
    first = F.struct(*ENVELOPE_KEYS).alias("_first")
    per_id = earliest_per_id(decoded, payload=[]).select(F.col("id").alias("_key"), first).join(stored, "_key", "left")
    spread = decoded.withColumn("_key", F.coalesce("id", F.col("offset").cast("string")))
    outcome = (
        F.when(F.col("id").isNull(), "no id")
        .when(F.col("text").isNull(), "no text")
        .when(F.col("_stored"), "stored before")
        .when(F.struct(*ENVELOPE_KEYS) == F.col("_first"), "appended")
        .otherwise("repeat")
    )
    return spread.join(per_id, "_key", "left").select(*ENVELOPE_KEYS, "id", outcome.alias("outcome"))


def rejections_by_day(decoded: DataFrame) -> DataFrame:
    """Number of rejected messages per UTC calendar day of their timestamp and reason."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    reason = F.when(F.col("id").isNull(), F.lit("no id")).otherwise(F.lit("no text"))
    return (
        decoded.where(~is_valid())
        .groupBy(day.alias("day"), reason.alias("reason"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
