"""Wire formats of the pipeline: topic payloads, count records and SSE frames.

Everything here is a column expression, so it runs inside whole-stage code
generation on batch tables and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdpulse.functions.time import guarded_event_ms
from crowdpulse.schemas import PAYLOAD_DDL

# Variant type names (as schema_of_variant prints them) of JSON tokens whose
# text can serve as an emoji: strings and numbers.
_TEXT_TOKEN = "^(STRING|BIGINT|DECIMAL.*|DOUBLE)$"


def decode_value(value: Column) -> Column:
    """Record value bytes read as UTF-8 text; invalid bytes pass through."""
    return value.cast("string")


def parse_payload(text: Column) -> Column:
    """One lenient parse of a payload: ``struct<user_id, timestamp, emoji>``
    with the emoji as text.  See ``reaction_fields`` for the final fields."""
    # Passing the (default) parse mode explicitly keeps the fields in one
    # parse: without options the optimizer splits the struct into one
    # single-field parse per field, reading each payload three times.
    return F.from_json(text, PAYLOAD_DDL, {"mode": "PERMISSIVE"})


def reaction_fields(parsed: Column, text: Column) -> Column:
    """Final ``struct<user_id, timestamp, emoji>`` of a parsed payload.

    ``emoji`` is a string's decoded text or a number's text, and null for
    other tokens and for text that is not valid UTF-8 (the emoji of such a
    record cannot be trusted).  Only when the text could come from an object,
    array or boolean token is the token type looked up, by a second parse
    that keeps the emoji as a variant; the branch is conditional, so ordinary
    payloads never pay for it.
    """
    raw = parsed.getField("emoji")
    maybe_other = raw.startswith("{") | raw.startswith("[") | raw.isin("true", "false")
    typed = F.from_json(text, "emoji VARIANT", {"mode": "PERMISSIVE"}).getField("emoji")
    emoji = (F.when(~F.is_valid_utf8(text), F.lit(None).cast("string"))
             .when(maybe_other, F.when(F.schema_of_variant(typed).rlike(_TEXT_TOKEN),
                                       typed.cast("string")))
             .otherwise(raw))
    return F.struct(
        parsed.getField("user_id").alias("user_id"),
        parsed.getField("timestamp").alias("timestamp"),
        emoji.alias("emoji"))


def parse_reaction_json(text: Column) -> Column:
    """Lenient parse of a payload into ``struct<user_id, timestamp, emoji>``.

    The first JSON object of the text is read and later text ignored; single
    quotes and NaN are tolerated; names match exactly and a repeated name keeps
    its last value.  ``user_id`` and ``timestamp`` are null unless the token is
    an integer that fits in 64 bits; ``emoji`` follows ``reaction_fields``.
    """
    return reaction_fields(parse_payload(text), text)


def event_time_from_epoch(client_time: Column, unit: str = "ms") -> Column:
    """Event time in epoch milliseconds from the client's clock.

    ``unit`` states the client's unit explicitly (``ms`` or ``s``); it is never
    guessed.  Values outside the range of a timestamp give null.
    """
    if unit == "ms":
        return guarded_event_ms(client_time)
    if unit == "s":
        return guarded_event_ms(
            F.when(client_time.between(-(2 ** 63) // 1000, (2 ** 63 - 1) // 1000),
                   client_time * F.lit(1000)))
    raise ValueError(f"unknown time unit {unit!r}")


def encode_reaction_json(user_id: Column, timestamp: Column, emoji: Column) -> Column:
    """Compact JSON ``{"user_id":N,"timestamp":N,"emoji":"S"}``, in that order."""
    return F.to_json(F.struct(user_id.alias("user_id"), timestamp.alias("timestamp"),
                              emoji.alias("emoji")))


def encode_count_json(emoji: Column, count: Column) -> Column:
    """Count payload ``{"emoji":"S","count":N}``; a null emoji is omitted."""
    return F.to_json(F.struct(emoji.alias("emoji"), count.alias("count")))


def encode_window_count_json(window_start_ms: Column, window_end_ms: Column,
                             emoji: Column, count: Column) -> Column:
    """Count payload that keeps its window, so revisions can be told apart."""
    return F.to_json(F.struct(window_start_ms.alias("window_start_ms"),
                              window_end_ms.alias("window_end_ms"),
                              emoji.alias("emoji"), count.alias("count")))


def encode_mood_count_json(mood: Column, count: Column) -> Column:
    return F.to_json(F.struct(mood.alias("mood"), count.alias("count")))


def utf8_bytes(text: Column) -> Column:
    """UTF-8 bytes of a string (empty bytes for the empty string)."""
    return F.encode(text, "UTF-8")


def sse_frame(value: Column) -> Column:
    """A server-sent-event message: ``data: `` + value + a blank line."""
    return F.concat(F.lit("data: "), value, F.lit("\n\n"))


def count_log_line(offset: Column, key: Column, value: Column) -> Column:
    """Text line written for each consumed count record (null key as '')."""
    return F.concat(F.lit("emoji count at offset "), offset.cast("string"), F.lit(": "),
                    F.coalesce(key, F.lit("")), F.lit(" = "), value)
