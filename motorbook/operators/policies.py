"""Cleaning, pricing and scoring policies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from motorbook.errors import require_columns
from motorbook.functions.rating import STANDARD_TARIFF, Tariff
from motorbook.operators.conform import drop_incomplete
from motorbook.operators.survivors import first_per_key
from motorbook.schemas import POLICY, PREMIUM, PRICE, RISK


def deduplicate_policies(
    policies: DataFrame, order: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first row per id by ``order``, which defaults to the non-key policy columns."""
    if order is None:
        order = [name for name in POLICY.value_names if name in policies.columns]
    return first_per_key(policies, [POLICY.key], order)


def clean_policies(
    policies: DataFrame, order: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate policies by id, then drop incomplete rows.

    An id whose surviving row is incomplete is dropped even if one of its duplicates is complete,
    since there is no evidence that the duplicate is the correct record.
    """
    require_columns(policies, POLICY.required_names)
    return drop_incomplete(deduplicate_policies(policies, order), POLICY)


def with_premium(policies: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Add ``base_premium``, ``final_premium`` and the ``premium_status`` of the rounded price."""
    priced = policies.withColumns(
        {"base_premium": col("annual_premium"), "final_premium": tariff.final_premium()}
    )
    return priced.withColumn(
        "premium_status", tariff.premium_status(col("final_premium"))
    )


def with_risk(policies: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Add ``risk_score`` and ``risk_level``."""
    scored = policies.withColumn("risk_score", tariff.risk_score())
    return scored.withColumn("risk_level", tariff.risk_level(col("risk_score")))


def with_rating(policies: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Add both the premium and the risk columns."""
    return with_risk(with_premium(policies, tariff), tariff)


def compute_premiums(
    policies: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute the premium table from cleaned policies."""
    return with_premium(policies, tariff).select(*PREMIUM.names)


def compute_risk_scores(
    policies: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute the risk table from cleaned policies."""
    return with_risk(policies, tariff).select(*RISK.names)


def compute_rule_breakdown(
    policies: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return the rules each cleaned policy matches and their effect on its premium and risk score."""
    return policies.select(
        "id",
        *[condition.alias(rule) for rule, condition in tariff.rules().items()],
        tariff.adjustment().alias("adjustment"),
        (tariff.final_premium() - col("annual_premium"))
        .cast(PRICE)
        .alias("surcharge_amount"),
        tariff.risk_score().alias("risk_score"),
    )
