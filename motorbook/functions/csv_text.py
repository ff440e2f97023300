"""Split CSV lines whose number of fields isn't known in advance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Matches a field and its trailing comma. Possessive quantifiers avoid a regex stack overflow on long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields. Fields may be double-quoted, with inner quotes escaped by doubling.

    A field with malformed quoting is read as is, up to the next comma.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line's last field opens with a double quote that is never closed."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
