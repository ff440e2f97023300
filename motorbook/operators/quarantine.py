"""Assign a quarantine reason to each row that cleaning drops, so every input row is accounted for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from motorbook.errors import require_columns
from motorbook.functions.columns import all_not_null
from motorbook.operators.claims import CLAIM_ORDER, get_known_customers
from motorbook.operators.skew import salted_join
from motorbook.operators.survivors import flag_duplicates
from motorbook.schemas import CLAIM, POLICY, TableSchema

QUARANTINE_REASONS = ("missing_id", "incomplete", "duplicate", "conflict")


def classify_rows(
    df: DataFrame, schema: TableSchema, order: Sequence[str]
) -> DataFrame:
    """Add a ``reason`` from ``QUARANTINE_REASONS``, null for complete rows that survive deduplication."""
    has_key = col(schema.key).isNotNull()
    reason = (
        when(
            col("is_survivor"), when(~all_not_null(schema.required_names), "incomplete")
        )
        .when(col("like_survivor"), "duplicate")
        .otherwise("conflict")
    )
    flagged = flag_duplicates(df.filter(has_key), schema.key, order, schema.value_names)
    null_key_rows = df.filter(~has_key).withColumn("reason", lit("missing_id"))
    return flagged.select(*df.columns, reason.alias("reason")).unionByName(
        null_key_rows
    )


def classify_policies(policies: DataFrame) -> DataFrame:
    """Add a quarantine ``reason`` to each policy row, null for clean policies.

    The reasons are ``missing_id``, ``incomplete`` (the surviving row lacks a required value),
    ``duplicate`` (matches the surviving row) and ``conflict`` (differs from it).
    """
    return classify_rows(
        require_columns(policies, POLICY.names), POLICY, POLICY.value_names
    )


def classify_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Add a quarantine ``reason`` to each claim row, null for valid claims.

    Uses the same reasons as policies, plus ``unknown_customer`` for an otherwise valid claim with
    no matching customer.
    """
    classified = classify_rows(require_columns(claims, CLAIM.names), CLAIM, CLAIM_ORDER)
    known_customers = get_known_customers(policies).withColumn("is_known", lit(True))
    joined = salted_join(
        classified, known_customers, ["customer_id"], "left", probe=claims
    )
    reason = coalesce("reason", when(isnull("is_known"), "unknown_customer"))
    return joined.select(*claims.columns, reason.alias("reason"))
