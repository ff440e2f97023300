"""The three core CSV-to-CSV jobs: premiums, claim totals and risk scores.

Each job makes a single pass over its input. Row counts are collected with an ``Observation`` during
the write, and the preview is read back from the output files.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from motorbook.errors import require_columns, require_locations, require_settings
from motorbook.files import Files
from motorbook.functions.columns import coalesce_zero
from motorbook.functions.rating import STANDARD_TARIFF, Tariff
from motorbook.functions.values import try_cast_value
from motorbook.operators.claims import summarise_claimants, clean_claims
from motorbook.operators.policies import (
    clean_policies,
    compute_premiums,
    compute_risk_scores,
)
from motorbook.schemas import CLAIM_TOTAL, POLICY, PREMIUM, RISK, TableSchema
from motorbook.sources.csv_files import (
    DEFAULT_DIALECT,
    Dialect,
    read_branches,
    read_table,
    read_text,
    overwrite_result,
    read_written_result,
)

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10


@dataclass(frozen=True)
class JobReport:
    """A job's output path, row counts per stage, and a preview of the output rows."""

    output: str
    counts: dict[str, int]
    preview: list[dict[str, object]]


def run_premium_job(
    spark: SparkSession,
    policies: str,
    output: str,
    tariff: Tariff = STANDARD_TARIFF,
    dialect: Dialect = DEFAULT_DIALECT,
) -> JobReport:
    """Read, validate and clean the policy file, and write each policy's final premium and status."""
    _check_locations(spark, output, policies)
    return write_premiums(
        clean_policies(read_table(spark, policies, POLICY, dialect)), output, tariff
    )


def run_risk_job(
    spark: SparkSession,
    policies: str,
    output: str,
    tariff: Tariff = STANDARD_TARIFF,
    dialect: Dialect = DEFAULT_DIALECT,
) -> JobReport:
    """Read, validate and clean the policy file, and write each policy's risk score and level."""
    _check_locations(spark, output, policies)
    return write_risk_scores(
        clean_policies(read_table(spark, policies, POLICY, dialect)), output, tariff
    )


def run_claims_job(
    spark: SparkSession,
    branch_paths: Sequence[str],
    policies: str,
    output: str,
    dialect: Dialect = DEFAULT_DIALECT,
) -> JobReport:
    """Union and clean the branch claim files, and write each known customer's total.

    Duplicate claims across branches are resolved in favor of the branch listed first in
    ``branch_paths``. The policy file only needs an ``id`` column.
    """
    require_locations("branch", branch_paths)
    _check_locations(spark, output, policies, *branch_paths)
    raw_policies = require_columns(read_text(spark, policies, dialect), ["id"])
    policy_ids = raw_policies.select(try_cast_value(col("id"), "bigint").alias("id"))
    return write_claim_totals(
        clean_claims(read_branches(spark, branch_paths, dialect)), policy_ids, output
    )


def write_premiums(
    clean_df: DataFrame, output: str, tariff: Tariff = STANDARD_TARIFF
) -> JobReport:
    """Compute and write premiums for cleaned policies from any source."""
    return _write_rating(compute_premiums(clean_df, tariff), output, PREMIUM)


def write_risk_scores(
    clean_df: DataFrame, output: str, tariff: Tariff = STANDARD_TARIFF
) -> JobReport:
    """Compute and write risk scores for cleaned policies from any source."""
    return _write_rating(compute_risk_scores(clean_df, tariff), output, RISK)


def write_claim_totals(
    clean_df: DataFrame, policies: DataFrame, output: str
) -> JobReport:
    """Compute and write per-customer totals for cleaned claims and raw policies from any source."""
    observation = Observation()
    is_known = col("is_known")
    customers = summarise_claimants(clean_df, policies).observe(
        observation,
        coalesce_zero(F.sum("claims")).alias("clean_claims"),
        coalesce_zero(F.sum(when(is_known, col("claims")))).alias("valid_claims"),
        count_if(is_known).alias("customers"),
    )
    return _write(customers.filter(is_known), output, CLAIM_TOTAL, observation)


def _check_locations(
    spark: SparkSession, output: str, policies: str, *other_inputs: str
) -> None:
    require_settings(policies=policies, output=output)
    files = Files(spark)
    output_prefix = f"{files.qualified(output)}/"
    if any(
        f"{files.qualified(path)}/".startswith(output_prefix)
        for path in (policies, *other_inputs)
    ):
        raise FileExistsError(
            f"writing to {output} would replace one of the job's inputs"
        )


def _write_rating(rated_df: DataFrame, output: str, schema: TableSchema) -> JobReport:
    """Write rated policies. Rating drops no rows, so one observation counts both clean policies and output rows."""
    observation = Observation()
    count_exprs = [count("*").alias(name) for name in ("clean_policies", "output_rows")]
    return _write(
        rated_df.observe(observation, *count_exprs), output, schema, observation
    )


def _write(
    df: DataFrame, output: str, schema: TableSchema, observation: Observation
) -> JobReport:
    overwrite_result(df, output, schema)
    preview = [
        row.asDict()
        for row in read_written_result(df.sparkSession, output, schema).take(
            PREVIEW_ROWS
        )
    ]
    report = JobReport(output, dict(observation.get), preview)
    log.info(
        "wrote %s to %s: %s; first rows: %s",
        schema.name,
        output,
        report.counts,
        preview,
    )
    return report
