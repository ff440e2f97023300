"""Clean claims, validate their customer ids and aggregate them by customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from motorbook.errors import require_columns
from motorbook.functions.columns import money_sum, coalesce_zero
from motorbook.operators.conform import drop_incomplete
from motorbook.operators.skew import PIECE, salted_join
from motorbook.operators.survivors import first_per_key
from motorbook.schemas import BRANCHES, CLAIM, CLAIM_TOTAL, TOTAL

# Deduplication order: keep the record from the first source and break ties on the remaining columns.
CLAIM_ORDER = (
    "source_rank",
    "claim_date",
    "claim_amount",
    "customer_id",
    "claim_status",
    "branch",
)


def with_source_rank(claims: DataFrame) -> DataFrame:
    """Derive ``source_rank`` from the ``branch`` column for claims that weren't read from a branch file."""
    ranks = [
        when(col("branch") == branch, rank) for rank, branch in enumerate(BRANCHES)
    ]
    return claims.withColumn("source_rank", coalesce(*ranks, lit(len(BRANCHES))))


def deduplicate_claims(
    claims: DataFrame, order: Sequence[str] = CLAIM_ORDER
) -> DataFrame:
    """Keep one row per claim id across all sources."""
    return first_per_key(claims, [CLAIM.key], order)


def clean_claims(claims: DataFrame, order: Sequence[str] = CLAIM_ORDER) -> DataFrame:
    """Deduplicate by claim id and drop incomplete rows. As with policies, deduplication runs before validation."""
    require_columns(claims, dict.fromkeys([*CLAIM.required_names, *order]))
    return drop_incomplete(deduplicate_claims(claims, order), CLAIM)


def get_known_customers(policies: DataFrame) -> DataFrame:
    """Return the distinct policy ids as ``customer_id``, including those of incomplete policies."""
    ids = require_columns(policies, ["id"]).select(col("id").alias("customer_id"))
    return ids.filter(col("customer_id").isNotNull()).distinct()


def filter_known_customer_claims(
    claims: DataFrame,
    policies: DataFrame,
    probe: DataFrame | None = None,
    keep_pieces: bool = False,
) -> DataFrame:
    """Keep claims whose customer has a policy row. See ``salted_join`` for ``probe`` and ``keep_pieces``."""
    matched_df = salted_join(
        claims,
        get_known_customers(policies),
        ["customer_id"],
        "left_semi",
        probe,
        keep_pieces,
    )
    return (
        matched_df.select(*claims.columns, PIECE)
        if PIECE in matched_df.columns
        else matched_df.select(*claims.columns)
    )


def valid_claims(
    claims: DataFrame, policies: DataFrame, keep_pieces: bool = False
) -> DataFrame:
    """Return the cleaned claims of known customers, given raw claims and policies.

    ``keep_pieces`` is for reports with downstream per-customer processing; see ``salted_join``.
    """
    cleaned_claims = clean_claims(claims).select(*CLAIM.names)
    return filter_known_customer_claims(
        cleaned_claims, policies, probe=claims, keep_pieces=keep_pieces
    )


def aggregate_claims_by_customer(cleaned_claims: DataFrame) -> DataFrame:
    """Compute each customer's claim count, total amount and first and last claim dates, regardless of status."""
    return cleaned_claims.groupBy("customer_id").agg(
        count("*").alias("claims"),
        money_sum("claim_amount").alias("total_claim_amount"),
        F.min("claim_date").alias("first_date"),
        F.max("claim_date").alias("last_date"),
    )


def summarise_claimants(cleaned_claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the output of ``aggregate_claims_by_customer`` with an ``is_known`` flag.

    Aggregating first leaves one row per customer, so a fleet account can't skew the join.
    """
    known_customers = get_known_customers(policies).withColumn("is_known", lit(True))
    return (
        aggregate_claims_by_customer(cleaned_claims)
        .join(known_customers, "customer_id", "left")
        .fillna({"is_known": False})
    )


def filter_known_customers(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Filter per-customer aggregates to known customers.

    A semi join would be equivalent, but Spark pushes those below the aggregate, which would shuffle
    all of a fleet account's claims to one task.
    """
    return customers.join(get_known_customers(policies), "customer_id")


def claim_totals(cleaned_claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the total claim amount for each known customer."""
    return filter_known_customers(
        aggregate_claims_by_customer(cleaned_claims), policies
    ).select(*CLAIM_TOTAL.names)


def with_claims_experience(policies: DataFrame, cleaned_claims: DataFrame) -> DataFrame:
    """Add ``claims``, ``total_claim_amount`` and ``last_claim_date`` to policies that are unique by id.

    Claims are aggregated first, so the join is one-to-one regardless of account size.
    """
    experience_df = aggregate_claims_by_customer(cleaned_claims).withColumnRenamed(
        "customer_id", "id"
    )
    return policies.join(experience_df, "id", "left").select(
        *policies.columns,
        coalesce_zero("claims").alias("claims"),
        coalesce_zero("total_claim_amount", TOTAL).alias("total_claim_amount"),
        col("last_date").alias("last_claim_date"),
    )
