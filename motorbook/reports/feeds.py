"""Completeness, lateness and data drift reports for topics and uploads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    grouping,
    isnull,
    lit,
    log,
    trunc,
    unix_micros,
    when,
)

from motorbook.functions.columns import MICROS_PER_SECOND, money_sum, integer_divide
from motorbook.operators.merging import diff_by_key
from motorbook.operators.ordered import with_window_measures, running_max
from motorbook.operators.quarantine import QUARANTINE_REASONS, classify_rows
from motorbook.operators.uploads import DELIVERY_ORDER
from motorbook.schemas import CLAIM, TableSchema
from motorbook.scratch import materialize

# Inclusive upper bound of each lateness band, in seconds.
LATENESS_BANDS = {
    "none": 0,
    "minute": 60,
    "hour": 3_600,
    "day": 86_400,
    "week": 604_800,
}

DRIFT_FACTORS = (
    "age",
    "region_code",
    "policy_sales_channel",
    "previously_insured",
    "vehicle_age",
    "vehicle_damage",
    "premium_status",
    "risk_level",
)


def reconcile_claims(file_claims: DataFrame, topic_claims: DataFrame) -> DataFrame:
    """Summarize clean claims per branch and month by whether they match, differ or appear in only one source."""
    finding_labels = {
        "orphaned": "files_only",
        "missing": "topic_only",
        "stale": "different",
    }
    claim = coalesce("stored", "fresh")
    return (
        diff_by_key(file_claims, topic_claims, CLAIM)
        .groupBy(
            claim["branch"].alias("branch"),
            trunc(claim["claim_date"], "month").alias("claim_month"),
            "finding",
        )
        .agg(
            count("*").alias("claims"),
            money_sum("stored.claim_amount").alias("file_amount"),
            money_sum("fresh.claim_amount").alias("topic_amount"),
        )
        .replace(finding_labels, subset=["finding"])
    )


def compute_lateness(messages: DataFrame) -> DataFrame:
    """Count messages per ``topic`` and lateness band, measured against the maximum event time seen so far."""
    event_times = with_window_measures(
        messages.select("topic", "msg_offset", unix_micros("sent_at").alias("sent")),
        ["topic"],
        ["msg_offset"],
        newest=running_max("sent"),
    )
    lateness_us = F.col("newest") - F.col("sent")
    band_exprs = [
        when(lateness_us <= seconds * MICROS_PER_SECOND, band)
        for band, seconds in LATENESS_BANDS.items()
    ]
    return event_times.groupBy(
        "topic", coalesce(*band_exprs, lit("more")).alias("band")
    ).agg(
        count("*").alias("messages"),
        integer_divide(F.max(lateness_us), 1000).alias("max_lateness_ms"),
    )


def compute_upload_yield(typed_df: DataFrame, feed: TableSchema) -> DataFrame:
    """Count each uploaded file's kept rows and its quarantined rows by reason.

    Deduplication keeps the first delivery of each key, so a re-sent file shows as all ``duplicate``.
    """
    return (
        classify_rows(materialize(typed_df), feed, DELIVERY_ORDER)
        .groupBy(lit(feed.name).alias("feed"), "file_name")
        .agg(
            count("*").alias("records"),
            count_if(isnull("reason")).alias("kept"),
            *[
                count_if(F.col("reason") == reason).alias(reason)
                for reason in QUARANTINE_REASONS
            ],
        )
    )


def compute_population_stability(
    baseline_df: DataFrame,
    incoming_df: DataFrame,
    factors: Sequence[str] = DRIFT_FACTORS,
) -> DataFrame:
    """Compute the population stability index (PSI) per factor for incoming policies against the baseline portfolio.

    A PSI above about 0.25 indicates enough drift to review the feed or the tariff. Counts on both
    sides are smoothed by adding 0.5 per level, so a new level doesn't make the index infinite.
    """
    level_counts = (
        baseline_df.select(*factors, lit(True).alias("in_book"))
        .union(incoming_df.select(*factors, lit(False)))
        .groupingSets([[name] for name in factors], *factors)
        .agg(
            coalesce(*[when(grouping(name) == 0, name) for name in factors]).alias(
                "factor"
            ),
            (count_if("in_book") + 0.5).alias("before"),
            (count_if(~F.col("in_book")) + 0.5).alias("after"),
        )
    )
    expected, actual = F.col("before"), F.col("after")
    actual_term, expected_term = (
        F.sum(col * log(actual / expected)) / F.sum(col) for col in (actual, expected)
    )
    return level_counts.groupBy("factor").agg(
        count("*").alias("levels"),
        count_if(expected < 1).alias("new_levels"),
        F.round(actual_term - expected_term, 6).alias("stability_index"),
    )
