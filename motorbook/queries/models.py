"""Queries that train models on the warehouse data and score the full portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorbook.models import anomalies, calibration, predictive
from motorbook.models.segments import SegmentationModel, fit_segments
from motorbook.operators.policies import with_rating
from motorbook.queries.cleaning import (
    claims_clean,
    claims_known_customers,
    policy_clean,
)
from motorbook.queries.rating import premium_output
from motorbook.queries.rehearsal import JobSandbox
from motorbook.schemas import PREMIUM
from motorbook.scratch import materialize
from motorbook.sources.warehouse import Warehouse


def response_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the response model and predict the offer acceptance probability for each clean policy."""
    model_path = JobSandbox(spark, folder).location("model.json")
    result = predictive.train_response(policy_clean(spark, folder), model_path)
    return result.scored.select("id", "held_out", "probability")


def claim_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the propensity model and predict the claim probability for each clean policy."""
    model_path = JobSandbox(spark, folder).location("model.json")
    result = predictive.train_propensity(
        policy_clean(spark, folder), claims_clean(spark, folder), model_path
    )
    return result.scored.select("id", "claimed", "held_out", "probability")


def claim_severity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the severity model and predict each claim's typical amount, for use as an initial reserve."""
    sandbox = JobSandbox(spark, folder)
    result = predictive.train_severity(
        policy_clean(spark, folder),
        claims_clean(spark, folder),
        sandbox.location("model.json"),
        probe=sandbox.claims(),
    )
    return result.scored.select(
        "claim_id", "claim_amount", "held_out", "predicted_amount"
    )


def policy_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster clean policies by age, risk score and premium, then assign segments using the saved centroids."""
    rated_df = with_rating(policy_clean(spark, folder))
    rated_df = materialize(rated_df.select("id", "age", "risk_score", "final_premium"))
    model_path = JobSandbox(spark, folder).location("segments.json")
    fit_segments(rated_df).save(spark, model_path)
    return (
        SegmentationModel.load(spark, model_path)
        .assign(rated_df)
        .select("id", "segment")
    )


def claim_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank valid claims by anomaly score for fraud review."""
    return anomalies.rank_anomalies(claims_known_customers(spark, folder))


def balanced_surcharges(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate the four surcharge factors so that expected losses match actual losses."""
    return calibration.balance_surcharges(
        policy_clean(spark, folder), claims_clean(spark, folder)
    ).terms


def renewal_rate_capping(spark: SparkSession, folder: str) -> DataFrame:
    """Compute renewal premiums with increases capped at 25% and a uniform uplift that keeps revenue unchanged."""
    return calibration.cap_renewals(
        premium_output(spark, folder), Warehouse(spark, folder).served(PREMIUM)
    )
