"""Input row handling shared by the operators.

Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Other columns pass
through unchanged, unless a result column of the same name replaces them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def to_valid_text(name: str) -> Column:
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def text_join_key(name: str) -> Column:
    """Return the SHA-256 digest of a text column for use as a join key."""
    return unhex(sha2(to_valid_text(name), 256))


def get_passthrough_columns(rows: DataFrame, result_names: Iterable[str]) -> list[str]:
    """Return the names of the input columns that are not replaced by a result column."""
    reserved_names = {name.lower() for name in result_names}
    return [name for name in rows.columns if name.lower() not in reserved_names]


def pack_rows(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with the added temporary columns."""
    return rows.select(
        struct("*").alias("row"),
        *(expr.alias(name) for name, expr in temp_cols.items()),
    )


def unpack_rows(packed: DataFrame, **results: Column) -> DataFrame:
    """Unpack the ``row`` struct and append the result columns."""
    passthrough = [
        col("row")[name].alias(name)
        for name in get_passthrough_columns(packed.select("row.*"), results)
    ]
    return packed.select(
        *passthrough, *(expr.alias(name) for name, expr in results.items())
    )
