"""Approximate queries based on sketches. Results are estimates with error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorbook.operators.bloom import write_bloom_filter
from motorbook.operators.policies import with_premium
from motorbook.queries.cleaning import claims_known_customers, policy_clean
from motorbook.queries.rehearsal import JobSandbox
from motorbook.reports import estimates
from motorbook.schemas import CLAIM
from motorbook.streaming.monitoring import find_heavy_hitters


def approx_claimants(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct claimants per branch and year, with totals, from stored sketches."""
    store = JobSandbox(spark, folder).store()
    with store.change() as transaction:
        sketches_df = estimates.build_claimant_sketches(
            claims_known_customers(spark, folder)
        )
        transaction.replace(estimates.CLAIMANT_SKETCHES, sketches_df)
    return estimates.estimate_claimants(store.read(estimates.CLAIMANT_SKETCHES))


def approx_premium_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate final premium quantiles per region and overall."""
    return estimates.estimate_premium_quantiles(
        with_premium(policy_clean(spark, folder))
    )


def approx_heavy_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: customers who account for at least 0.5% of messages on the claims topic."""
    sandbox = JobSandbox(spark, folder)
    return find_heavy_hitters(sandbox.topic(CLAIM), sandbox.store())


def approx_known_customer_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Check the claims' customer ids against a stored Bloom filter of policy ids."""
    sandbox = JobSandbox(spark, folder)
    bloom_filter_path = sandbox.location("known_customers")
    write_bloom_filter(sandbox.policies(), "id", bloom_filter_path)
    return estimates.screen_customers(sandbox.claims(), bloom_filter_path)
