"""Sessionize messages into bursts separated by an inactivity gap.

A session window per topic would sort an entire topic in one task. Instead, messages are pre-aggregated
into gap-sized time buckets, buckets are merged within each day, and only bursts near midnight are
merged across days. Each window partition is then bounded by time rather than by message volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, unix_micros

from motorbook.functions.columns import MICROS_PER_DAY, MICROS_PER_SECOND, time_bucket

INACTIVITY_GAP_SECONDS = 10

BURST_SCHEMA = (
    "topic string, first_sent timestamp, last_sent timestamp, "
    "messages bigint, min_offset bigint, max_offset bigint"
)


def as_bursts(messages: DataFrame) -> DataFrame:
    """Convert each message (``topic``, ``sent_at``, ``msg_offset``) to a single-message burst."""
    return messages.select(
        "topic",
        col("sent_at").alias("first_sent"),
        col("sent_at").alias("last_sent"),
        lit(1).alias("messages"),
        col("msg_offset").alias("min_offset"),
        col("msg_offset").alias("max_offset"),
    )


def merge_within_days(
    bursts: DataFrame, silence_seconds: int = INACTIVITY_GAP_SECONDS
) -> DataFrame:
    """Merge adjacent bursts within each UTC day. The result can be merged again with data that arrives later."""
    gap_micros = silence_seconds * MICROS_PER_SECOND
    day = time_bucket("first_sent", MICROS_PER_DAY)
    buckets_df = _aggregate_bursts(bursts, [day, time_bucket("first_sent", gap_micros)])
    return _merge_adjacent_bursts(buckets_df, [day], gap_micros)


def merge_across_days(
    daily_bursts: DataFrame, silence_seconds: int = INACTIVITY_GAP_SECONDS
) -> DataFrame:
    """Merge the output of ``merge_within_days`` across midnight. At most two bursts per topic and day qualify."""
    gap_micros = silence_seconds * MICROS_PER_SECOND
    start, end = (
        pmod(unix_micros(name), MICROS_PER_DAY) for name in ("first_sent", "last_sent")
    )
    near_midnight = (start <= gap_micros) | (end >= MICROS_PER_DAY - gap_micros)
    return daily_bursts.filter(~near_midnight).unionByName(
        _merge_adjacent_bursts(daily_bursts.filter(near_midnight), [], gap_micros)
    )


def _merge_adjacent_bursts(
    bursts: DataFrame, partition_cols: list[Column], gap_micros: int
) -> DataFrame:
    window = Window.partitionBy("topic", *partition_cols).orderBy("first_sent")
    previous_end = F.max("last_sent").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = bursts.withColumn(
        "starts", unix_micros("first_sent") - unix_micros(previous_end) > gap_micros
    )
    return _aggregate_bursts(
        flagged_df.withColumn("burst_no", count_if("starts").over(window)),
        [*partition_cols, col("burst_no")],
    )


def _aggregate_bursts(bursts: DataFrame, keys: list[Column]) -> DataFrame:
    key_cols = {f"_key{i}": key for i, key in enumerate(keys)}
    aggregated_df = (
        bursts.withColumns(key_cols)
        .groupBy("topic", *key_cols)
        .agg(
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
            F.sum("messages").alias("messages"),
            F.min("min_offset").alias("min_offset"),
            F.max("max_offset").alias("max_offset"),
        )
    )
    return aggregated_df.drop(*key_cols)
