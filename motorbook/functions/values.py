"""Parsing rules that convert strings from branches and agents to numbers and dates.

They are stricter than a cast. Misreading an ambiguous value like ``1,200.00`` or ``05/01/2024`` could
affect a price, so anything not in the canonical format is invalid and parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    concat_ws,
    left,
    length,
    lit,
    raise_error,
    regexp_replace,
    size,
    translate,
    trim,
    when,
)

from motorbook.functions.columns import array_literal

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def parse_value(text: Column, data_type: str) -> Column:
    """Parse a string as ``data_type``, returning null if it is blank, malformed or out of range.

    Numbers and dates ignore surrounding spaces. Monetary amounts round to cents (half away from zero).
    """
    if data_type == "string":
        return empty_to_null(text)
    pattern = {
        "int": _INTEGER_PATTERN,
        "bigint": _INTEGER_PATTERN,
        "date": _DATE_PATTERN,
    }.get(data_type, _NUMBER_PATTERN)
    value = trim(text).try_cast(data_type)
    is_valid = text.rlike(pattern)
    if data_type == "double":
        is_valid &= F.abs(value) < float("inf")
    return when(is_valid, value)


def infer_narrowest_type(text: Column) -> Column:
    """Return the first of int, bigint, double, date and string that the text can be parsed as."""
    return (
        when(
            ~text.rlike(_NUMBER_PATTERN),
            when(parse_value(text, "date").isNull(), "string").otherwise("date"),
        )
        .when(text.contains("."), "double")
        .when(text.try_cast("int").isNotNull(), "int")
        .when(text.try_cast("bigint").isNotNull(), "bigint")
        .otherwise("double")
    )


def common_type(types: Column) -> Column:
    """Return the narrowest type compatible with all of ``types``, falling back to ``string``."""
    compatible = {
        "int": ["int"],
        "bigint": ["int", "bigint"],
        "double": ["int", "bigint", "double"],
        "date": ["date"],
    }
    cases = [
        when(size(array_except(types, array_literal(allowed))) == 0, name)
        for name, allowed in compatible.items()
    ]
    return coalesce(*cases, lit("string"))


def try_cast_value(text: Column, data_type: str) -> Column:
    """Cast a machine-generated string to ``data_type``, returning null on failure.

    The input may use scientific notation, or ``28.0`` for an integer whose column has missing values.
    """
    if data_type in ("int", "bigint"):
        text = when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(text)
    return text.try_cast(data_type)


def cast_value_strict(text: Column, data_type: str, label: str) -> Column:
    """Like ``try_cast_value``, but fail the job on a blank or malformed number or date."""
    value = try_cast_value(text, data_type)
    if data_type == "string":
        return value
    error_message = concat_ws("", lit(f"malformed {label}: '"), text, lit("'"))
    return coalesce(value, raise_error(error_message))


def normalise_text(text: Column) -> Column:
    """Remove all Unicode whitespace and convert ASCII letters to lowercase."""
    without_whitespace = regexp_replace(text, r"\p{IsWhite_Space}", "")
    return translate(
        without_whitespace, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
