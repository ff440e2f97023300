"""Premium and risk scoring queries, covering final outputs and intermediate steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from motorbook.functions.rating import STANDARD_TARIFF
from motorbook.operators.policies import (
    compute_premiums,
    compute_risk_scores,
    compute_rule_breakdown,
)
from motorbook.queries import rules_sql as sql
from motorbook.queries.cleaning import policy_clean
from motorbook.sources.warehouse import Warehouse


def premium_output(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each clean policy's base premium, final premium and status directly from the policy table."""
    return compute_premiums(policy_clean(spark, folder))


PREMIUM_OUTPUT_SQL = sql.PREMIUMS


def risk_output(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each clean policy's risk score and level directly from the policy table."""
    return compute_risk_scores(policy_clean(spark, folder))


RISK_OUTPUT_SQL = sql.RISK_SCORES


def policy_rule_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rules each clean policy matches and their contribution to its premium and risk score."""
    return compute_rule_breakdown(policy_clean(spark, folder))


POLICY_RULE_BREAKDOWN_SQL = f"""
    SELECT id, senior, old_vehicle, damaged, uninsured, high_premium, adjustment,
        round(annual_premium * adjustment, 2)::DECIMAL(14,2) AS surcharge_amount, risk_score
    FROM ({sql.RATED_POLICIES})"""


def rule_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the rules each raw policy row matches. A null input makes its rule false."""
    flags = [
        condition.alias(rule) for rule, condition in STANDARD_TARIFF.rules().items()
    ]
    return Warehouse(spark, folder).policies().select("id", *flags)


RULE_FLAGS_SQL = f"""
    SELECT id, senior IS TRUE AS senior, old_vehicle IS TRUE AS old_vehicle, damaged IS TRUE AS damaged,
        uninsured IS TRUE AS uninsured, high_premium IS TRUE AS high_premium
    FROM ({sql.rating_sql("FROM policies")})"""


def premium_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clean policy's premium before surcharges."""
    return premium_output(spark, folder).select("id", "base_premium")


PREMIUM_BASE_SQL = f"SELECT id, base_premium FROM ({sql.RATED_POLICIES})"


def premium_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clean policy's total surcharge as a fraction of its base premium."""
    return policy_rule_breakdown(spark, folder).select("id", "adjustment")


PREMIUM_ADJUSTMENT_SQL = f"SELECT id, adjustment FROM ({sql.RATED_POLICIES})"


def premium_final(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clean policy's premium after surcharges."""
    return premium_output(spark, folder).select("id", "final_premium")


PREMIUM_FINAL_SQL = f"SELECT id, final_premium FROM ({sql.RATED_POLICIES})"


def money_round(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clean policy's final premium before and after rounding to cents."""
    exact_premium = (col("annual_premium") * (STANDARD_TARIFF.adjustment() + 1)).cast(
        "decimal(16,4)"
    )
    return policy_clean(spark, folder).select(
        "id",
        exact_premium.alias("exact_premium"),
        STANDARD_TARIFF.final_premium().alias("final_premium"),
    )


MONEY_ROUND_SQL = f"""
    SELECT id, (annual_premium * (1.00 + adjustment))::DECIMAL(16,4) AS exact_premium, final_premium
    FROM ({sql.RATED_POLICIES})"""


def premium_status(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each clean policy's final premium as High or Normal."""
    return premium_output(spark, folder).select("id", "premium_status")


PREMIUM_STATUS_SQL = f"SELECT id, premium_status FROM ({sql.RATED_POLICIES})"


def risk_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clean policy's risk score, from 0 to 100."""
    return risk_output(spark, folder).select("id", "risk_score")


RISK_SCORE_SQL = f"SELECT id, risk_score FROM ({sql.RATED_POLICIES})"


def risk_level(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each clean policy's risk as Low, Medium or High."""
    return risk_output(spark, folder).select("id", "risk_level")


RISK_LEVEL_SQL = f"SELECT id, risk_level FROM ({sql.RATED_POLICIES})"
