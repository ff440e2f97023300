"""Deduplicate by key using an explicit sort order, so results don't depend on input row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    expr,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
)

from motorbook.operators.skew import build_hot_key_predicate
from motorbook.scratch import materialize


def first_row_agg(order: Sequence[str], extra_columns: Sequence[str] = ()) -> Column:
    """Aggregate a group to a struct of its first row by ``order``, ascending with nulls last."""
    sort_keys = [
        sort_key
        for name in order
        for sort_key in (isnull(name).alias(f"_no_{name}"), name)
    ]
    return F.min(struct(*sort_keys, *extra_columns))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``, ascending with nulls last."""
    return _deduplicate_by_key(rows, keys, order, "ASC")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, treating null as lower than any value."""
    return _deduplicate_by_key(rows, keys, order, "DESC")


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], direction: str
) -> DataFrame:
    """Keep the top-ranked row per key.

    Spark plans the ``row_number() = 1`` filter as a window group limit on both sides of the shuffle,
    so each task emits one row per key, however many duplicates of a hot key it reads.
    """
    partition_by = ", ".join(f"`{name}`" for name in keys)
    order_by = ", ".join(f"`{name}` {direction} NULLS LAST" for name in order)
    row_number = expr(
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    )
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def find_duplicate_rows(rows: DataFrame, key: str) -> DataFrame:
    """Return rows whose key occurs more than once. Hot keys are known duplicates, so they skip the window."""
    keyed_rows = rows.dropna(subset=key)
    is_hot = build_hot_key_predicate(keyed_rows, [key])
    non_hot_rows = keyed_rows if is_hot is None else keyed_rows.filter(~is_hot)
    with_counts = non_hot_rows.withColumn(
        "_copies", count("*").over(Window.partitionBy(key))
    )
    duplicates = with_counts.filter("_copies > 1").drop("_copies")
    return duplicates if is_hot is None else duplicates.union(keyed_rows.filter(is_hot))


def flag_duplicates(
    rows: DataFrame, key: str, order: Sequence[str], compare_columns: Sequence[str]
) -> DataFrame:
    """Add the ``is_survivor`` and ``like_survivor`` deduplication flags to every row.

    Exactly one row per key is the survivor, even among identical rows. ``like_survivor`` is true for
    rows that match it on ``compare_columns``. Hot key rows avoid a shuffle through a broadcast join
    to their few survivors; all other keys use a single window.
    """
    values = struct(*compare_columns)
    key_window = Window.partitionBy(key).orderBy(*map(asc_nulls_last, order))
    flags = {
        "is_survivor": F.row_number().over(key_window) == 1,
        "like_survivor": values == first(values).over(key_window),
    }
    is_hot = build_hot_key_predicate(rows, [key])
    if is_hot is None:
        return rows.withColumns(flags)

    hot_rows = materialize(
        rows.filter(is_hot).withColumn("_row", monotonically_increasing_id())
    )
    survivors = first_per_key(hot_rows, [key], [*order, "_row"]).select(
        col(key).alias("_key"), col("_row").alias("_survivor"), values.alias("_values")
    )
    flagged_hot_rows = hot_rows.join(
        broadcast(survivors), col(key).eqNullSafe(col("_key"))
    ).select(
        *rows.columns,
        (col("_row") == col("_survivor")).alias("is_survivor"),
        (values == col("_values")).alias("like_survivor"),
    )
    return rows.filter(~is_hot).withColumns(flags).unionByName(flagged_hot_rows)
