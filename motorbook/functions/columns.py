"""Column expression helpers shared by the operators and reports."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    unix_micros,
    when,
)

from motorbook.schemas import TOTAL

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def all_not_null(column_names: Iterable[str]) -> Column:
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))


def coalesce_zero(value: Column | str, data_type: str = "bigint") -> Column:
    return coalesce(value, lit(0)).cast(data_type)


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return coalesce_zero(F.sum(amount), TOTAL)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is not positive."""
    numerator = _to_column(numerator)
    denominator = _to_column(denominator)
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def array_literal(values: Iterable[object], element_type: str = "string") -> Column:
    """Build a constant array, sending the values to the JVM in a single call regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, avoiding the cast to double that ``/`` applies."""
    return call_function("div", dividend, lit(divisor))


def time_bucket(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the number of whole ``bucket_micros`` intervals between the epoch and the timestamp."""
    epoch_micros = unix_micros(timestamp)
    return integer_divide(
        epoch_micros - pmod(epoch_micros, bucket_micros), bucket_micros
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(time_bucket(timestamp, MICROS_PER_DAY).cast("int"))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that selecting it evaluates it only once per row.

    Predicate pushdown inlines a projected expression into every filter condition that references
    it, which multiplies the cost of parsing. Wrapping the expression in a generator prevents this.
    """
    return explode(array(value))
