"""The wire format: one UTF-8 JSON object per message, with every value encoded as a string."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    coalesce,
    concat,
    from_json,
    json_array_length,
    json_object_keys,
    lit,
    octet_length,
    replace,
    sort_array,
    substring_index,
    to_json,
    when,
)

from motorbook.functions.columns import array_literal

_CORRUPT_RECORD_COLUMN = "_damaged"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def encode_object(record: Column) -> Column:
    """Serialize a map or struct of strings to a binary JSON payload."""
    return to_json(record).cast("binary")


def wire_text(value: Column) -> Column:
    """Cast a value to its wire-format string, encoding null as an empty string."""
    return coalesce(value.cast("string"), lit(""))


def decode_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse ``keys`` into a struct of strings. The result is valid only where ``is_single_json_object`` is true."""
    return from_json(
        text,
        ", ".join(f"{key} string" for key in (*keys, _CORRUPT_RECORD_COLUMN)),
        _STRICT_JSON_OPTIONS,
    )


def is_single_json_object(text: Column, decoded: Column) -> Column:
    """Check whether the text is exactly one standard JSON object, given its ``decode_object`` result.

    ``from_json`` stops after the first value, so on its own it would accept ``{} junk``. There is no
    trailing content if the text ends at its first closing brace. The few remaining inputs are reparsed
    inside a JSON array, which must have one element, and two after another is appended.
    """
    ends_at_first_brace = octet_length(
        substring_index(text, "}", 1)
    ) + 1 == octet_length(text)
    wrapped_len, extended_len = (
        json_array_length(concat(lit("["), text, lit(end))) for end in ("]", ",0]")
    )
    no_trailing_content = ends_at_first_brace | (
        wrapped_len.eqNullSafe(1) & extended_len.eqNullSafe(2)
    )
    return (
        decoded.isNotNull()
        & decoded[_CORRUPT_RECORD_COLUMN].isNull()
        & no_trailing_content
    )


def get_extra_keys(text: Column, decoded: Column, keys: Sequence[str]) -> Column:
    """Return the object's sorted keys that are not in ``keys``, given its ``decode_object`` result.

    Every key is followed by a colon, so the text is reparsed only if it has more colons than decoded keys.
    """
    colon_count = octet_length(text) - octet_length(replace(text, lit(":")))
    known_key_count = sum(decoded[key].isNotNull().cast("int") for key in keys)
    extra_keys = sort_array(array_except(json_object_keys(text), array_literal(keys)))
    return when(colon_count > known_key_count, extra_keys).otherwise(array_literal([]))
