"""Portfolio queries comparing premiums and risk scores with claims experience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorbook.operators.policies import with_rating
from motorbook.queries import rules_sql as sql
from motorbook.queries.cleaning import claims_clean, policy_clean
from motorbook.queries.rating import risk_output
from motorbook.reports import portfolio
from motorbook.schemas import RISK
from motorbook.sources.warehouse import Warehouse

_EXPERIENCE = f"""
    SELECT customer_id AS id, count(*) AS claim_count, sum(claim_amount) AS amount, max(claim_date) AS last_claim_date
    FROM ({sql.VALID_CLAIMS}) GROUP BY customer_id"""
_BOOK = f"({sql.RATED_POLICIES}) LEFT JOIN ({_EXPERIENCE}) USING (id)"


def customer_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return premium, risk and claim metrics for each customer."""
    return portfolio.customer_overview(
        Warehouse(spark, folder).policies(), claims_clean(spark, folder)
    )


CUSTOMER_OVERVIEW_SQL = f"""
    SELECT id, final_premium, premium_status, risk_score, risk_level, coalesce(claim_count, 0) AS claims,
        coalesce(amount, 0)::DECIMAL(22,2) AS total_claim_amount, last_claim_date,
        {sql.ratio_sql("total_claim_amount", "final_premium")} AS loss_ratio
    FROM ({sql.RATED_POLICIES}) FULL JOIN ({_EXPERIENCE}) USING (id)"""


def loss_ratio_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate premiums, claims and loss ratio by region, sales channel and risk level, with all subtotals."""
    return portfolio.loss_ratio_cube(
        with_rating(policy_clean(spark, folder)), claims_clean(spark, folder)
    )


LOSS_RATIO_CUBE_SQL = f"""
    SELECT grouping(region_code, policy_sales_channel, risk_level)::INT AS rolled_up,
        region_code, policy_sales_channel, risk_level, count(*) AS policies,
        count(*) FILTER (premium_status = 'High') AS high_policies, coalesce(sum(claim_count), 0)::BIGINT AS claims,
        {sql.total("final_premium")} AS premium_total, {sql.total("amount")} AS claim_total,
        {sql.ratio_sql("claim_total", "premium_total")} AS loss_ratio
    FROM {_BOOK} GROUP BY CUBE (region_code, policy_sales_channel, risk_level) HAVING count(*) > 0"""


def tariff_what_if(spark: SparkSession, folder: str) -> DataFrame:
    """Reprice the portfolio with each surcharge removed in turn and with alternative age thresholds."""
    return portfolio.compare_tariff_scenarios(policy_clean(spark, folder))


_SCENARIO_SURCHARGES = {
    "current": "adjustment",
    "no_age": "adjustment - if(senior, 0.15, 0)",
    "no_vehicle_age": "adjustment - if(old_vehicle, 0.10, 0)",
    "no_damage": "adjustment - if(damaged, 0.08, 0)",
    "no_uninsured": "adjustment - if(uninsured, 0.05, 0)",
    "age_55": "adjustment + if(age BETWEEN 56 AND 60, 0.15, 0)",
    "age_65": "adjustment - if(age BETWEEN 61 AND 65, 0.15, 0)",
}
TARIFF_WHAT_IF_SQL = f"WITH book AS ({sql.RATED_POLICIES}) " + " UNION ALL ".join(
    f"""SELECT '{scenario}' AS scenario, {sql.total("price")} AS premium_total,
            {sql.total("price - final_premium")} AS change_total, count(*) FILTER (price > 60000) AS high_policies,
            count(*) FILTER (price > final_premium) AS policies_up,
            count(*) FILTER (price < final_premium) AS policies_down,
            count(*) FILTER ((price > 60000) <> (final_premium > 60000)) AS status_changes
        FROM (SELECT *, round(annual_premium::DECIMAL(22,2) * (1 + {surcharges}), 2) AS price FROM book)"""
    for scenario, surcharges in _SCENARIO_SURCHARGES.items()
)


def risk_score_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cumulative gains table showing how well the risk score ranks claims experience."""
    return portfolio.risk_score_gains(
        risk_output(spark, folder), claims_clean(spark, folder)
    )


RISK_SCORE_GAINS_SQL = f"""
    SELECT *, claims / policies AS claim_frequency,
        sum(policies) OVER (ORDER BY risk_score DESC) / sum(policies) OVER () AS policy_share,
        sum(claimants) OVER (ORDER BY risk_score DESC) / nullif(sum(claimants) OVER (), 0) AS claimant_share
    FROM (SELECT risk_score, count(*) AS policies, count(claim_count) AS claimants,
              coalesce(sum(claim_count), 0)::BIGINT AS claims, {sql.total("amount")} AS claim_total
          FROM {_BOOK} GROUP BY risk_score)"""


def risk_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize risk level transitions between the stored and recomputed scores."""
    return portfolio.risk_migration(
        Warehouse(spark, folder).served(RISK), risk_output(spark, folder)
    )


RISK_MIGRATION_SQL = f"""
    SELECT old_level, new_level, count(*) AS policies,
        count(*) / sum(count(*)) OVER (PARTITION BY old_level) AS share_of_old, avg(change) AS mean_score_change
    FROM (SELECT if(stored.id IS NULL, 'absent', coalesce(stored.risk_level, 'unknown')) AS old_level,
              coalesce(fresh.risk_level, 'absent') AS new_level, fresh.risk_score::BIGINT - stored.risk_score AS change
          FROM served_risk AS stored FULL JOIN ({sql.RISK_SCORES}) AS fresh ON stored.id = fresh.id)
    GROUP BY old_level, new_level"""


def top_claimants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten customers with the highest claim totals in each region."""
    return portfolio.top_claimants(
        with_rating(policy_clean(spark, folder)), claims_clean(spark, folder)
    )


TOP_CLAIMANTS_SQL = f"""
    SELECT customer_id, region_code,
        (row_number() OVER (PARTITION BY region_code ORDER BY total_claim_amount DESC, customer_id))::INT AS place,
        total_claim_amount, risk_level,
        {sql.ratio_sql("total_claim_amount", "sum(total_claim_amount) OVER (PARTITION BY region_code)")} AS region_share
    FROM ({sql.CLAIM_TOTALS}) JOIN ({sql.RATED_POLICIES}) ON id = customer_id QUALIFY place <= 10"""
