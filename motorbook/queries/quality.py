"""Queries for data quality issues in the raw tables and their financial impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorbook.queries import rules_sql as sql
from motorbook.queries.cleaning import claims_clean, policy_clean
from motorbook.reports import quality
from motorbook.schemas import POLICY, PREMIUM
from motorbook.sources.warehouse import Warehouse


def policy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return policies with conflicting duplicates and the range of premiums and risk scores across them."""
    return quality.policy_conflicts(Warehouse(spark, folder).policies())


_DIFFERING = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in POLICY.value_names
)
POLICY_CONFLICTS_SQL = f"""
    SELECT id, count(*) AS copies, count(DISTINCT row({sql.POLICY_VALUES})) AS variants,
        [name FOR name IN [{_DIFFERING}] IF name IS NOT NULL] AS differing_columns,
        min(final_premium) FILTER (complete) AS min_final_premium,
        max(final_premium) FILTER (complete) AS max_final_premium,
        min(risk_score) FILTER (complete) AS min_risk_score, max(risk_score) FILTER (complete) AS max_risk_score,
        bool_or(complete) AND id NOT IN (SELECT id FROM ({sql.CLEAN_POLICIES})) AS lost
    FROM ({sql.rating_sql(f"SELECT *, {sql.COMPLETE_POLICY} AS complete FROM policies")})
    WHERE id IS NOT NULL GROUP BY id HAVING variants > 1"""


def claim_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return claims filed by multiple branches or with conflicting duplicates, and the amounts affected."""
    return quality.claim_conflicts(Warehouse(spark, folder).claims())


CLAIM_CONFLICTS_SQL = f"""
    SELECT claim_id, count(*) AS copies, count(DISTINCT row({sql.CLAIM_COLUMNS})) AS variants,
        list_sort(list(DISTINCT source_rank)) AS source_ranks,
        min(claim_amount) AS min_amount, max(claim_amount) AS max_amount, kept_amount,
        bool_or({sql.COMPLETE_CLAIM}) AND kept_amount IS NULL AS lost
    FROM branch_claims
    LEFT JOIN (SELECT claim_id, claim_amount AS kept_amount FROM ({sql.CLEAN_CLAIMS})) USING (claim_id)
    WHERE claim_id IS NOT NULL GROUP BY claim_id, kept_amount HAVING variants > 1 OR len(source_ranks) > 1"""


def unpriced_claimants(spark: SparkSession, folder: str) -> DataFrame:
    """Return claimants who have no premium because their policy is missing or incomplete."""
    warehouse = Warehouse(spark, folder)
    return quality.unpriced_claimants(
        claims_clean(spark, folder), warehouse.policies(), warehouse.served(PREMIUM)
    )


UNPRICED_CLAIMANTS_SQL = f"""
    SELECT customer_id,
        CASE WHEN customer_id IN (SELECT id FROM policies) THEN 'incomplete_policy' ELSE 'no_policy' END AS reason,
        count(*) AS claims, {sql.total("claim_amount")} AS claim_total,
        min(claim_date) AS first_date, max(claim_date) AS last_date,
        customer_id IN (SELECT id FROM served_premium) AS once_priced
    FROM ({sql.CLEAN_CLAIMS}) WHERE customer_id NOT IN (SELECT id FROM ({sql.CLEAN_POLICIES}))
    GROUP BY customer_id"""


def policy_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw policy column: null count, distinct count and min/max values."""
    return quality.profile_columns(Warehouse(spark, folder).policies())


def _profile_sql(name: str, data_type: str) -> str:
    numeric_expr, text_expr = (
        ("NULL", name) if data_type == "string" else (name, "NULL")
    )
    return f"""
        SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
            count(DISTINCT {name}) AS distinct_count,
            (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM policies GROUP BY {name})) AS top_count,
            min(nullif({numeric_expr}::DOUBLE, 'NaN')) AS min_value, max(nullif({numeric_expr}::DOUBLE, 'NaN')) AS max_value,
            max(length({text_expr}::VARCHAR))::INT AS max_length
        FROM policies"""


POLICY_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(field.name, field.type) for field in POLICY.fields
)


def near_miss_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return policies that miss a surcharge only because of case or whitespace, with corrected premiums."""
    return quality.find_near_misses(policy_clean(spark, folder))


_SPACE = r"[\t-\r\x{85}\pZ]"
_MISSED = f"""
    SELECT *,
        vehicle_age <> '> 2 Years' AND regexp_full_match(
            regexp_replace(vehicle_age, '{_SPACE}', '', 'g'), '>2[Yy][Ee][Aa][Rr][Ss]') AS vehicle_age_missed,
        vehicle_damage <> 'Yes' AND regexp_full_match(
            regexp_replace(vehicle_damage, '{_SPACE}', '', 'g'), '[Yy][Ee][Ss]') AS damage_missed
    FROM ({sql.CLEAN_POLICIES}) WHERE vehicle_age_missed OR damage_missed"""
_AS_MEANT = """
    SELECT * REPLACE (if(vehicle_age_missed, '> 2 Years', vehicle_age) AS vehicle_age,
                      if(damage_missed, 'Yes', vehicle_damage) AS vehicle_damage)
    FROM missed"""
NEAR_MISS_RULES_SQL = f"""
    WITH missed AS ({_MISSED})
    SELECT id, written.vehicle_age_missed, written.damage_missed, written.final_premium,
        meant.final_premium AS corrected_premium, written.risk_level, meant.risk_level AS corrected_level
    FROM ({sql.rating_sql("FROM missed")}) AS written JOIN ({sql.rating_sql(_AS_MEANT)}) AS meant USING (id)"""
