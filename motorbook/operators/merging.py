"""Diff and upsert new results against stored results. Both sides must have one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from motorbook.schemas import TableSchema


def flag_new_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Add ``is_absent`` to ``source``, true for keys that are not yet in ``target``."""
    target_keys = target.select(key, lit(False).alias("is_absent"))
    return source.join(target_keys, key, "left").fillna({"is_absent": True})


def diff_by_key(target: DataFrame, source: DataFrame, schema: TableSchema) -> DataFrame:
    """Compare ``target`` and ``source`` with a full outer join on the key.

    Their values are returned as the ``stored`` and ``fresh`` structs respectively. ``finding`` is
    ``missing`` (source only), ``orphaned`` (target only), ``stale`` (values differ) or ``equal``.
    """
    values = struct(*schema.value_names)
    diff_status = (
        when(isnull("stored"), "missing")
        .when(isnull("fresh"), "orphaned")
        .when(col("stored") == col("fresh"), "equal")
        .otherwise("stale")
    )
    return (
        target.select(schema.key, values.alias("stored"))
        .join(source.select(schema.key, values.alias("fresh")), schema.key, "full")
        .withColumn("finding", diff_status)
    )


def merge(target: DataFrame, source: DataFrame, schema: TableSchema) -> DataFrame:
    """Return ``target`` upserted with ``source``, adding each row's ``outcome`` and ``previous_amount``."""
    outcomes = {
        "missing": "inserted",
        "stale": "updated",
        "equal": "unchanged",
        "orphaned": "kept",
    }
    values = coalesce("fresh", "stored")
    merged = diff_by_key(target, source, schema).select(
        schema.key,
        *[values[name].alias(name) for name in schema.value_names],
        col("finding").alias("outcome"),
        col("stored")[schema.amount].alias("previous_amount"),
    )
    return merged.replace(outcomes, subset=["outcome"])
