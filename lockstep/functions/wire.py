"""The change-message wire format.

A change message is UTF-8 JSON with seven fields: ``user_id`` (number), ``login``,
``gravatar_id``, ``avatar_url``, ``url``, ``state`` and ``log_timestamp`` (text, UTC, six
fraction digits). Producers have been seen to JSON-encode a message twice (a JSON string holding
the object); readers undo one such layer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lockstep.contracts import CHANGE_FIELDS
from lockstep.functions.json import (
    as_long,
    as_text,
    is_object,
    object_fields,
    parse_json_text,
    unwrap_json_string,
)

MESSAGE_TEXT_FIELDS = CHANGE_FIELDS[1:]


def encode_change(log_text: Column) -> Column:
    """UTF-8 JSON bytes of a change row; null fields are written as null, not dropped.

    Expects ``user_id .. state`` columns in scope and the wire text of the log time.
    """
    body = F.struct(
        F.col("user_id"),
        *[F.col(f) for f in CHANGE_FIELDS[1:6]],
        log_text.alias("log_timestamp"),
    )
    return F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8")


def encode_key(user_id: Column) -> Column:
    """The message key: the user id as decimal UTF-8 text, so one user's changes share a
    partition and keep their order."""
    return F.encode(user_id.cast("string"), "UTF-8")


def utf8_text(value: Column) -> Column:
    """The bytes as text when they are valid UTF-8, else null (one bad value must not stop a
    job, as ``decode`` would under ANSI mode)."""
    return F.try_validate_utf8(value.cast("string"))


def message_variant(value: Column) -> Column:
    """VARIANT of a message value with one layer of JSON string encoding undone; null when the
    value is null, empty or not JSON."""
    return unwrap_json_string(parse_json_text(utf8_text(value)))


def decode_message(value: Column) -> Column:
    """Struct of the seven message fields (``log_timestamp`` as sent, text) and ``corrupt``.

    A value is unreadable when null, empty, or not a JSON object after unwrapping; its fields
    are then all null and ``corrupt`` is true.
    """
    return decode_variant(message_variant(value))


def decode_variant(v: Column) -> Column:
    """``decode_message`` for a value already parsed with ``message_variant``; pass a column
    reference so the parse is not repeated for every field."""
    readable = F.coalesce(is_object(v), F.lit(False))
    fields = object_fields(v, CHANGE_FIELDS)
    typed = [as_long(fields["user_id"]).alias("user_id")] + [
        as_text(fields[f]).alias(f) for f in MESSAGE_TEXT_FIELDS
    ]
    return F.struct(
        *[F.when(readable, c).alias(name) for c, name in zip(typed, CHANGE_FIELDS)],
        (~readable).alias("corrupt"),
    )


def unwrap_payload(value: Column) -> Column:
    """The message's JSON text with one layer of string encoding undone, escapes intact.

    When the UTF-8 text is a JSON string literal, its decoded content is returned; any other
    text, truncated JSON included, is returned unchanged. Null stays null, empty stays empty.
    """
    text = utf8_text(value)
    parsed = parse_json_text(text)
    inner = F.when(F.schema_of_variant(parsed) == "STRING", F.variant_get(parsed, "$", "string"))
    return F.coalesce(inner, text)


def strip_payload(value: Column) -> Column:
    """The legacy cleanup: delete every backslash, then one leading and one trailing quote.

    It damages escaped text on purpose (an escaped ``é`` becomes ``u00e9``); kept for readers
    that must reproduce documents written by the old consumer.
    """
    text = F.regexp_replace(utf8_text(value), r"\\", "")
    return F.regexp_replace(F.regexp_replace(text, r'^"', ""), r'"\z', "")
