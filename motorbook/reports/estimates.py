"""Sketch-based approximations with known error bounds, for queries where exact results need a large shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    grouping,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    year,
)

from motorbook.operators.bloom import probe_bloom_filter
from motorbook.schemas import PRICE
from motorbook.sources.store import Table

CLAIMANT_SKETCHES = Table(
    "claimant_sketches", "branch string, claim_year int, claims bigint, sketch binary"
)

PERCENTILES = (25, 50, 75, 90, 99)


def build_claimant_sketches(valid_df: DataFrame) -> DataFrame:
    """Return the claim count and a theta sketch of customer IDs per branch and year.

    A sketch keeps the 16,384 lowest hashes (128 KB). It is exact up to that cardinality and within
    about 0.8% beyond it. Unlike HyperLogLog, its estimate doesn't depend on row order.
    """
    return valid_df.groupBy("branch", year("claim_date").alias("claim_year")).agg(
        count("*").alias("claims"), theta_sketch_agg("customer_id", 14).alias("sketch")
    )


def estimate_claimants(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per branch and year, per branch, per year and overall."""
    return sketches.cube("branch", "claim_year").agg(
        F.sum("claims").alias("claims"),
        theta_sketch_estimate(theta_union_agg("sketch", 14)).alias("customers"),
    )


def estimate_premium_quantiles(
    priced_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate final premium percentiles per region and overall, with a rank error of at most 0.1%."""
    cents = (col("final_premium") * 100).cast("bigint")
    rollup_df = priced_df.rollup("region_code").agg(
        when(grouping("region_code") == 1, "all").otherwise("region").alias("scope"),
        count("*").alias("policies"),
        percentile_approx(cents, [pct / 100 for pct in percentiles], 1000).alias(
            "cents"
        ),
    )
    quantile_cols = explode(map_from_arrays(lit(list(percentiles)), "cents")).alias(
        "pct", "cents"
    )
    premium = (col("cents").cast("decimal(16,0)") / 100).cast(PRICE).alias("premium")
    exploded_df = rollup_df.select("scope", "region_code", "policies", quantile_cols)
    return exploded_df.select("scope", "region_code", "pct", "policies", premium)


def screen_customers(claims: DataFrame, bloom_filter_path: str) -> DataFrame:
    """Count raw claims per customer and flag possible matches in a stored Bloom filter of policy IDs."""
    customers = (
        claims.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(count("*").alias("claim_rows"))
    )
    return probe_bloom_filter(
        customers, "customer_id", bloom_filter_path, "maybe_known"
    )
