"""Queries for the three core CSV-to-CSV jobs and their readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorbook.operators.claims import clean_claims
from motorbook.operators.policies import (
    clean_policies,
    compute_premiums,
    compute_risk_scores,
)
from motorbook.plans.jobs import (
    PREVIEW_ROWS,
    run_claims_job,
    run_premium_job,
    run_risk_job,
    write_premiums,
)
from motorbook.plans.renewal import BonusScale, write_renewals
from motorbook.queries import rules_sql as sql
from motorbook.queries.rehearsal import JobSandbox
from motorbook.schemas import CLAIM, CLAIM_TOTAL, POLICY, PREMIUM, RISK
from motorbook.session import run_concurrently
from motorbook.sources import csv_files
from motorbook.sources.csv_files import read_written_result
from motorbook.sources.warehouse import Warehouse


def premium_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the premium job on the policy file and read back each policy's final premium and status."""
    sandbox = JobSandbox(spark, folder)
    report = run_premium_job(spark, sandbox.policy_file(), sandbox.location("premium"))
    return read_written_result(spark, report.output, PREMIUM)


PREMIUM_JOB_SQL = sql.PREMIUMS


def claims_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the claims job on the branch and policy files and read back each known customer's total."""
    sandbox = JobSandbox(spark, folder)
    branch_paths, policy_path = run_concurrently(
        spark, sandbox.branch_files, sandbox.policy_file
    )
    report = run_claims_job(
        spark, branch_paths, policy_path, sandbox.location("claims")
    )
    return read_written_result(spark, report.output, CLAIM_TOTAL)


CLAIMS_JOB_SQL = sql.CLAIM_TOTALS


def risk_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the risk job on the policy file and read back each policy's risk score and level."""
    sandbox = JobSandbox(spark, folder)
    report = run_risk_job(spark, sandbox.policy_file(), sandbox.location("risk"))
    return read_written_result(spark, report.output, RISK)


RISK_JOB_SQL = sql.RISK_SCORES


def renewal_no_claim_bonus(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each policy's no-claim bonus level after 2020-2024 and its discounted premium."""
    sandbox = JobSandbox(spark, folder)
    premiums_df = compute_premiums(clean_policies(sandbox.policies()))
    scale = BonusScale(2020, 2024)
    return write_renewals(
        premiums_df, clean_claims(sandbox.claims()), scale, sandbox.location("renewal")
    )


RENEWAL_NO_CLAIM_BONUS_SQL = f"""
    WITH RECURSIVE priced AS ({sql.PREMIUMS}),
        counting AS (
            SELECT customer_id AS id, year(claim_date) AS year, count(*) AS claims FROM ({sql.CLEAN_CLAIMS})
            WHERE claim_amount > 0 AND claim_status <> 'Rejected' GROUP BY ALL),
        levels AS (
            SELECT id, 2020 AS year, 0 AS level FROM priced
            UNION ALL
            SELECT id, year + 1, if(claims IS NULL, least(level + 1, 5), greatest(level - 2 * claims, 0))::INT
            FROM levels LEFT JOIN counting USING (id, year) WHERE year <= 2024)
    SELECT id, final_premium, coalesce(sum(claims) FILTER (year BETWEEN 2020 AND 2024), 0)::BIGINT AS claims,
        coalesce(sum(claims) FILTER (year NOT BETWEEN 2020 AND 2024), 0)::BIGINT AS other_claims, bonus_level,
        round(final_premium * (1.0 - 0.1 * bonus_level), 2)::DECIMAL(14,2) AS renewal_premium
    FROM priced JOIN (SELECT id, level AS bonus_level FROM levels WHERE year = 2025) USING (id)
    LEFT JOIN counting USING (id) GROUP BY id, final_premium, bonus_level"""


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the policy file with schema inference."""
    return csv_files.read_inferred(spark, JobSandbox(spark, folder).policy_file()).toDF(
        *POLICY.names
    )


CSV_SCAN_SQL = (
    "SELECT * REPLACE (annual_premium::DOUBLE AS annual_premium) FROM policies"
)


def csv_scan_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read the branch files with all columns as strings."""
    return csv_files.read_text(spark, JobSandbox(spark, folder).branch_files())


CSV_SCAN_TEXT_SQL = f"SELECT {', '.join(f'{name}::VARCHAR AS {name}' for name in CLAIM.names)} FROM branch_claims"


def claims_union(spark: SparkSession, folder: str) -> DataFrame:
    """Union the branch files by column name into one typed DataFrame, keeping duplicates."""
    return csv_files.read_branches(
        spark, JobSandbox(spark, folder).branch_files()
    ).drop("source_rank")


CLAIMS_UNION_SQL = f"SELECT {sql.CLAIM_COLUMNS} FROM branch_claims"


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored risk scores, overwrite them with recomputed scores and read back the output."""
    sandbox = JobSandbox(spark, folder)
    output_path = sandbox.location("risk")
    for scores_df in (
        sandbox.served(RISK),
        compute_risk_scores(clean_policies(sandbox.policies())),
    ):
        csv_files.overwrite_result(scores_df, output_path, RISK)
    return read_written_result(spark, output_path, RISK)


CSV_SINK_SQL = sql.RISK_SCORES


def result_parts_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the risk output as the loader does, parsing each part file using its own header."""
    sandbox = JobSandbox(spark, folder)
    output_path = sandbox.location("risk")
    csv_files.overwrite_result(
        compute_risk_scores(clean_policies(sandbox.policies())), output_path, RISK
    )
    return csv_files.read_result(spark, output_path, RISK)


RESULT_PARTS_SCAN_SQL = sql.RISK_SCORES


def serving_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the premium CSV output to the serving schema, failing on malformed numbers."""
    sandbox = JobSandbox(spark, folder)
    report = write_premiums(
        clean_policies(sandbox.policies()), sandbox.location("premium")
    )
    return csv_files.read_result(spark, report.output, PREMIUM)


SERVING_CAST_SQL = sql.PREMIUMS


def result_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the premiums for the ten lowest policy ids."""
    return (
        compute_premiums(clean_policies(Warehouse(spark, folder).policies()))
        .orderBy("id")
        .limit(PREVIEW_ROWS)
    )


RESULT_PREVIEW_SQL = f"{sql.PREMIUMS} ORDER BY id LIMIT 10"
