"""Policy and claim cleaning queries, both end to end and per step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorbook.errors import require_columns
from motorbook.operators.claims import (
    claim_totals,
    clean_claims,
    deduplicate_claims,
    get_known_customers,
    valid_claims,
)
from motorbook.operators.conform import drop_incomplete
from motorbook.operators.policies import clean_policies, deduplicate_policies
from motorbook.plans.quarantine import quarantine_claims, quarantine_policies
from motorbook.queries import rules_sql as sql
from motorbook.queries.rehearsal import JobSandbox
from motorbook.reports import quality
from motorbook.schemas import CLAIM, POLICY
from motorbook.sources.warehouse import Warehouse


def policy_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return one complete row per policy id, the shared input for pricing, scoring and analysis."""
    return clean_policies(Warehouse(spark, folder).policies())


POLICY_CLEAN_SQL = sql.CLEAN_POLICIES


def claims_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return one complete row per claim across all branch files."""
    return clean_claims(Warehouse(spark, folder).claims())


CLAIMS_CLEAN_SQL = sql.CLEAN_CLAIMS


def claims_known_customers(
    spark: SparkSession, folder: str, keep_pieces: bool = False
) -> DataFrame:
    """Return valid claims: clean claims whose customer appears in the policy file."""
    warehouse = Warehouse(spark, folder)
    return valid_claims(warehouse.claims(), warehouse.policies(), keep_pieces)


CLAIMS_KNOWN_CUSTOMERS_SQL = sql.VALID_CLAIMS


def claims_total(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total claim amount per known customer directly from the warehouse tables."""
    warehouse = Warehouse(spark, folder)
    return claim_totals(clean_claims(warehouse.claims()), warehouse.policies())


CLAIMS_TOTAL_SQL = sql.CLAIM_TOTALS


def policy_require_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw policies after validating that all required columns are present."""
    return require_columns(
        Warehouse(spark, folder).as_stored("policies"), POLICY.required_names
    )


POLICY_REQUIRE_COLUMNS_SQL = "SELECT * FROM policies"


def claims_require_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw claims after validating that all six claim columns are present."""
    return require_columns(
        Warehouse(spark, folder).as_stored("branch_claims"), CLAIM.required_names
    )


CLAIMS_REQUIRE_COLUMNS_SQL = "SELECT * FROM branch_claims"


def policy_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate policies by id, without filtering out incomplete rows."""
    return deduplicate_policies(Warehouse(spark, folder).policies())


POLICY_DEDUP_SQL = sql.first("FROM policies", "id", sql.POLICY_VALUES)


def claims_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate claims by claim id, without filtering out incomplete rows."""
    return deduplicate_claims(Warehouse(spark, folder).claims())


CLAIMS_DEDUP_SQL = sql.first("FROM branch_claims", "claim_id", sql.CLAIM_DEDUP_ORDER)


def policy_drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Drop raw policy rows missing a required value, without deduplicating."""
    return drop_incomplete(Warehouse(spark, folder).policies(), POLICY)


POLICY_DROP_INCOMPLETE_SQL = f"SELECT * FROM policies WHERE {sql.COMPLETE_POLICY}"


def claims_drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Drop raw claim rows missing any of the six values, without deduplicating."""
    return drop_incomplete(Warehouse(spark, folder).claims(), CLAIM)


CLAIMS_DROP_INCOMPLETE_SQL = f"SELECT * FROM branch_claims WHERE {sql.COMPLETE_CLAIM}"


def policy_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the known customers: the distinct ids in the raw policies."""
    return get_known_customers(Warehouse(spark, folder).policies())


POLICY_DISTINCT_IDS_SQL = (
    "SELECT DISTINCT id AS customer_id FROM policies WHERE id IS NOT NULL"
)


def policy_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count after each policy cleaning stage."""
    return quality.policy_funnel(Warehouse(spark, folder).policies())


POLICY_COUNTS_SQL = f"""
    SELECT 'policies_raw' AS stage, count(*) AS row_count FROM policies
    UNION ALL SELECT 'policies_deduplicated', count(*) FROM (SELECT DISTINCT id FROM policies)
    UNION ALL SELECT 'policies_clean', count(*) FROM ({sql.CLEAN_POLICIES})"""


def claims_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count after each stage of the claims job."""
    warehouse = Warehouse(spark, folder)
    return quality.claims_funnel(warehouse.claims(), warehouse.policies())


CLAIMS_FUNNEL_SQL = f"""
    SELECT 'claims_raw' AS stage, count(*) AS row_count FROM branch_claims
    UNION ALL SELECT 'claims_deduplicated', count(*) FROM (SELECT DISTINCT claim_id FROM branch_claims)
    UNION ALL SELECT 'claims_clean', count(*) FROM ({sql.CLEAN_CLAIMS})
    UNION ALL SELECT 'claims_valid', count(*) FROM ({sql.VALID_CLAIMS})
    UNION ALL SELECT 'customers_with_claims', count(*) FROM ({sql.CLAIM_TOTALS})"""


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count after each stage of the policy and claims jobs."""
    return policy_counts(spark, folder).union(claims_funnel(spark, folder))


CLEANING_FUNNEL_SQL = f"{POLICY_COUNTS_SQL} UNION ALL {CLAIMS_FUNNEL_SQL}"


def policy_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarantined policy rows with their rejection reasons, as stored alongside the clean rows."""
    sandbox = JobSandbox(spark, folder)
    return quarantine_policies(
        sandbox.policies(), sandbox.location("sorted")
    ).quarantined


POLICY_QUARANTINE_SQL = f"""
    SELECT *, CASE
        WHEN id IS NULL THEN 'missing_id'
        WHEN row_number() OVER copies = 1 THEN CASE WHEN NOT {sql.COMPLETE_POLICY} THEN 'incomplete' END
        WHEN rank() OVER copies = 1 THEN 'duplicate'
        ELSE 'conflict' END AS reason
    FROM policies WINDOW copies AS (PARTITION BY id ORDER BY {sql.POLICY_VALUES})
    QUALIFY reason IS NOT NULL"""


def claims_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarantined claim rows with their rejection reasons, as stored alongside the valid claims."""
    sandbox = JobSandbox(spark, folder)
    return quarantine_claims(
        sandbox.claims(), sandbox.policies(), sandbox.location("sorted")
    ).quarantined


CLAIMS_QUARANTINE_SQL = f"""
    SELECT *, CASE
        WHEN claim_id IS NULL THEN 'missing_id'
        WHEN row_number() OVER copies = 1 THEN CASE
            WHEN NOT {sql.COMPLETE_CLAIM} THEN 'incomplete'
            WHEN customer_id NOT IN (SELECT id FROM policies WHERE id IS NOT NULL) THEN 'unknown_customer' END
        WHEN row({sql.CLAIM_COLUMNS}) IS NOT DISTINCT FROM first(row({sql.CLAIM_COLUMNS})) OVER copies
            THEN 'duplicate'
        ELSE 'conflict' END AS reason
    FROM branch_claims WINDOW copies AS (PARTITION BY claim_id ORDER BY {sql.CLAIM_DEDUP_ORDER})
    QUALIFY reason IS NOT NULL"""
