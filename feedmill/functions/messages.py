"""Message columns: record to JSON, bytes to text, JSON to typed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmill.schemas import POST_FIELDS, STRING_FIELDS, WIRE

# Epoch seconds of 0001-01-01 00:00:00 and 10000-01-01 00:00:00 UTC: the
# range of a timestamp with a four-digit year.
_MIN_EPOCH_SECONDS = -62135596800
_END_EPOCH_SECONDS = 253402300800

# ISO-8601 date-time text, with an optional zone designator at the end.
_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)?$"
_HAS_ZONE = r"([Zz]|[+-]\d{2}(:?\d{2})?)$"


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc_wall_time(micros: Column) -> Column:
    """UTC wall-clock time of ``micros`` since the epoch; the session zone plays no part."""
    wall = F.timestamp_add("MICROSECOND", micros, _epoch_ntz())
    return wall


def epoch_seconds_to_utc(seconds: Column | str) -> Column:
    """UTC wall time (timestamp_ntz) of epoch seconds, to the microsecond.

    NULL when the value is NULL, not a number, or outside years 1 to 9999.
    """
    exact = _col(seconds).try_cast("decimal(18,6)")
    in_range = (exact >= F.lit(_MIN_EPOCH_SECONDS)) & (exact < F.lit(_END_EPOCH_SECONDS))
    micros = (exact * F.lit(1_000_000)).cast("bigint")
    return F.when(in_range, _utc_wall_time(micros))


def iso_text_to_utc(text: Column | str) -> Column:
    """UTC wall time of ISO-8601 date-time text; text without a zone counts as UTC.

    Other text gives NULL, and so does a result outside years 1 to 9999.
    """
    t = F.upper(_col(text))
    with_zone = _utc_wall_time(F.unix_micros(t.try_cast("timestamp")))
    without_zone = t.try_cast("timestamp_ntz")
    wall = F.when(t.rlike(_HAS_ZONE), with_zone).otherwise(without_zone)
    lowest = F.expr("TIMESTAMP_NTZ'0001-01-01 00:00:00'")
    end = F.expr("TIMESTAMP_NTZ'9999-12-31 23:59:59.999999'")
    return F.when(t.rlike(_ISO_DATETIME) & wall.between(lowest, end), wall)


def value_to_text(value: Column | str) -> Column:
    """Message bytes as UTF-8 text.

    Each maximal invalid byte sequence becomes one U+FFFD; a byte-order mark
    stays; NULL stays NULL.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def encode_record(*fields: str) -> Column:
    """JSON text of one post record, with NULL fields written as JSON null."""
    names = list(fields) or POST_FIELDS
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})


# Follows the text in the array that ``parse_value`` parses.
_END = ',{"_end_of_message":1}]'
_PARSED = T.ArrayType(T.StructType([*WIRE.fields, T.StructField("_end_of_message", T.IntegerType())]))
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# What Spark's parser gives as the text of a boolean, an object or an array.
_NOT_A_STRING = r"^(true$|false$|\{|\[)"


def parse_value(text: Column | str) -> Column:
    """The raw parse of a message's JSON text, for ``post_fields``.

    Spark's parser stops after the first JSON value and would accept whatever
    follows it.  The text is therefore parsed as the first element of an array
    whose second one marks the end: anything after the object breaks the array
    or moves the mark.
    """
    return F.from_json(F.concat(F.lit("["), _col(text), F.lit(_END)), _PARSED, _STRICT)


def _string_field(value: Column, text: Column, name: str) -> Column:
    """``value`` if the field is a JSON string or number.

    Only a value that looks like another kind has its kind looked up.  The field alone
    is read as a variant: a variant of the whole message would refuse repeated keys.
    """
    kind = F.schema_of_variant(F.from_json(text, f"`{name}` variant", _STRICT)[name])
    return F.when(~value.rlike(_NOT_A_STRING) | (kind == "STRING"), value)


def post_fields(parsed: Column | str, text: Column | str) -> list[Column]:
    """The ten typed post fields from a parsed column and the text it came from.

    Keys match exactly.  Unknown keys are ignored and missing ones give NULL.
    Text that is not one JSON object gives NULL in every field.  Strings take
    the JSON string, or the text of a JSON number; int fields take only a JSON
    integer within 32-bit range; created_utc takes a JSON number as epoch
    seconds or ISO-8601 text, as UTC wall time.  A bad field is NULL alone.

    ``parsed`` should be a column computed in an earlier projection: Spark
    then parses each message once, instead of once per extracted field.
    """
    parts, text = _col(parsed), _col(text)
    whole = (F.size(parts) == 2) & (F.get(parts, F.lit(1))["_end_of_message"] == 1)
    p = F.when(whole, F.get(parts, F.lit(0)))
    created = F.coalesce(
        epoch_seconds_to_utc(p["created_utc"]),
        F.when(p.isNotNull(), iso_text_to_utc(F.get_json_object(text, "$.created_utc"))),
    )
    typed = {name: _string_field(p[name], text, name) for name in STRING_FIELDS} | {"created_utc": created}
    return [typed.get(name, p[name]).alias(name) for name in POST_FIELDS]


def decode_value(text: Column | str) -> Column:
    """A struct of the ten typed post fields of one message's JSON text.

    Convenient for a single value; to decode a whole column use
    ``feedmill.operators.messages.decode_text``, which parses each row once.
    """
    return F.struct(*post_fields(parse_value(text), text))
