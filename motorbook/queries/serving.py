"""Serving table loads, upserts and drift checks, and the end-to-end runs that populate the tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from motorbook.files import Files
from motorbook.operators.claims import clean_claims
from motorbook.operators.merging import flag_new_keys
from motorbook.operators.messages import rate_messages
from motorbook.operators.uploads import Uploads
from motorbook.plans.erasure import (
    ErasureTarget,
    LandedClaimsTarget,
    StoredTableTarget,
    find_orphaned_customers,
    erase_customers,
)
from motorbook.plans.full_runs import UPLOAD_RUNS, run_from_topics, run_from_uploads
from motorbook.plans.jobs import (
    JobReport,
    write_claim_totals,
    write_premiums,
    write_risk_scores,
)
from motorbook.plans.loading import load_result
from motorbook.plans.run_log import RunLog
from motorbook.queries import rules_sql as sql
from motorbook.queries.cleaning import claims_total, policy_clean
from motorbook.queries.rating import premium_output, risk_output
from motorbook.queries.rehearsal import JobSandbox
from motorbook.reports import quality
from motorbook.schemas import (
    CLAIM,
    CLAIM_TOTAL,
    POLICY,
    PREMIUM,
    RESULTS,
    RISK,
    TOTAL,
    TableSchema,
)
from motorbook.scratch import create_literal_df
from motorbook.session import map_concurrently, run_concurrently
from motorbook.sources.serving import ServingStore, serving_table
from motorbook.sources.store import Table
from motorbook.sources.warehouse import Warehouse
from motorbook.sources.zones import Zones, rows_table
from motorbook.streaming.landing import land

RESULT_SQL = {
    PREMIUM: sql.PREMIUMS,
    CLAIM_TOTAL: sql.CLAIM_TOTALS,
    RISK: sql.RISK_SCORES,
}


def _load_serving_table(
    sandbox: JobSandbox, schema: TableSchema, write: Callable[[str], JobReport]
) -> DataFrame:
    serving, report = run_concurrently(
        sandbox.spark,
        lambda: sandbox.serving(schema),
        lambda: write(sandbox.location(schema.name)),
    )
    existing_df = serving.read(schema)
    load_result(serving, schema, report.output)
    return flag_new_keys(
        serving.read(schema), existing_df, schema.key
    ).withColumnRenamed("is_absent", "inserted")


def _load_serving_table_sql(schema: TableSchema) -> str:
    return f"""
        SELECT *, false AS inserted FROM served_{schema.name}
        UNION ALL SELECT *, true FROM ({RESULT_SQL[schema]}) ANTI JOIN served_{schema.name} USING ({schema.key})"""


def premium_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write and load premiums, inserting only new ids, and return the premium table."""
    policies_df = policy_clean(spark, folder)
    return _load_serving_table(
        JobSandbox(spark, folder),
        PREMIUM,
        lambda output: write_premiums(policies_df, output),
    )


PREMIUM_LOAD_SQL = _load_serving_table_sql(PREMIUM)


def claims_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write and load claim totals, inserting only new customers, and return the claims table."""
    sandbox = JobSandbox(spark, folder)
    claims_df = clean_claims(sandbox.claims())
    return _load_serving_table(
        sandbox,
        CLAIM_TOTAL,
        lambda output: write_claim_totals(claims_df, sandbox.policies(), output),
    )


CLAIMS_LOAD_SQL = _load_serving_table_sql(CLAIM_TOTAL)


def risk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write and load risk scores, inserting only new ids, and return the risk table."""
    policies_df = policy_clean(spark, folder)
    return _load_serving_table(
        JobSandbox(spark, folder),
        RISK,
        lambda output: write_risk_scores(policies_df, output),
    )


RISK_LOAD_SQL = _load_serving_table_sql(RISK)


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the risk rows a load would insert because their id is not in the serving table."""
    flagged_df = flag_new_keys(
        risk_output(spark, folder), Warehouse(spark, folder).served(RISK), "id"
    )
    return flagged_df.filter("is_absent").drop("is_absent")


INSERT_IF_ABSENT_SQL = (
    f"SELECT * FROM ({sql.RISK_SCORES}) ANTI JOIN served_risk USING (id)"
)


def premium_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert recomputed premiums and return the premium table with the outcome for each id."""
    serving = JobSandbox(spark, folder).serving(PREMIUM)
    report = serving.upsert(PREMIUM, premium_output(spark, folder))
    outcomes_df = report.rows.select(
        "id", "outcome", col("previous_amount").alias("previous_final_premium")
    )
    return serving.read(PREMIUM).join(outcomes_df, "id")


PREMIUM_UPSERT_SQL = f"""
    WITH fresh AS ({sql.PREMIUMS})
    SELECT fresh.*,
        CASE WHEN stored.id IS NULL THEN 'inserted' WHEN stored IS DISTINCT FROM fresh THEN 'updated'
             ELSE 'unchanged' END AS outcome,
        stored.final_premium AS previous_final_premium
    FROM fresh LEFT JOIN served_premium AS stored ON stored.id = fresh.id
    UNION ALL SELECT *, 'kept', final_premium FROM served_premium ANTI JOIN fresh USING (id)"""


def serving_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stale, missing and orphaned rows across all three serving tables."""
    warehouse = Warehouse(spark, folder)
    queries = {PREMIUM: premium_output, CLAIM_TOTAL: claims_total, RISK: risk_output}
    drift_dfs = [
        quality.serving_drift(warehouse.served(schema), query(spark, folder), schema)
        for schema, query in queries.items()
    ]
    return reduce(DataFrame.union, drift_dfs)


SERVING_DRIFT_SQL = " UNION ALL ".join(
    f"""SELECT '{schema.name}' AS table_name, coalesce(stored.{schema.key}, fresh.{schema.key}) AS id,
            CASE WHEN stored.{schema.key} IS NULL THEN 'missing' WHEN fresh.{schema.key} IS NULL THEN 'orphaned'
                 ELSE 'stale' END AS finding,
            stored.{schema.amount}::{TOTAL} AS stored_value, fresh.{schema.amount}::{TOTAL} AS fresh_value
        FROM served_{schema.name} AS stored FULL JOIN ({source_sql}) AS fresh ON stored.{schema.key} = fresh.{schema.key}
        WHERE stored IS DISTINCT FROM fresh"""
    for schema, source_sql in RESULT_SQL.items()
)


def _prepare_upload_run(spark: SparkSession, folder: str) -> tuple[Zones, ServingStore]:
    sandbox = JobSandbox(spark, folder)
    zones, serving = run_concurrently(
        spark, sandbox.zones_with_uploads, lambda: sandbox.serving(*RESULTS)
    )
    return zones, serving


def full_run_from_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from the uploaded files and return load metrics for each serving table."""
    zones, serving = _prepare_upload_run(spark, folder)
    load_reports = run_from_uploads(zones, serving)
    row_counts = map_concurrently(
        spark, RESULTS, lambda schema: serving.read(schema).count()
    )
    rows = [
        (
            name,
            report.rows_offered,
            report.rows_inserted,
            row_count,
            report.offered_total,
            report.inserted_total,
        )
        for (name, report), row_count in zip(load_reports.items(), row_counts)
    ]
    counts_ddl = "rows_offered bigint, rows_inserted bigint, rows_after bigint"
    return create_literal_df(
        spark,
        rows,
        f"table_name string, {counts_ddl}, offered_total {TOTAL}, inserted_total {TOTAL}",
    )


_UPLOADED_CLAIMS = sql.clean_claims(
    sql.accepted_uploads_sql(CLAIM), "file_name, line_no"
)
FULL_RUN_FROM_UPLOADS_SQL = f"""
    WITH uploaded_policies AS ({sql.accepted_uploads_sql(POLICY)}),
        premium AS ({sql.rating_sql(sql.clean_policies("FROM uploaded_policies", "file_name, line_no"))}),
        risk AS (FROM premium),
        claims AS ({sql.claim_totals_sql(_UPLOADED_CLAIMS, "FROM uploaded_policies")})
    """ + " UNION ALL ".join(
    f"""SELECT '{schema.name}' AS table_name, count(*) AS rows_offered, count(*) FILTER (is_new) AS rows_inserted,
            rows_inserted + (SELECT count(*) FROM served_{schema.name}) AS rows_after,
            {sql.total("amount")} AS offered_total, {sql.total("amount * is_new::INT")} AS inserted_total
        FROM (SELECT {schema.amount} AS amount,
                  {schema.key} NOT IN (SELECT {schema.key} FROM served_{schema.name}) AS is_new
              FROM {schema.name})"""
    for schema in RESULTS
)


def full_run_from_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from both topics and return the three serving tables joined on id."""
    sandbox = JobSandbox(spark, folder)
    serving = sandbox.serving()
    run_from_topics(
        sandbox.topic(POLICY),
        sandbox.topic(CLAIM),
        Zones(sandbox.location("zones")),
        serving,
    )
    table_dfs = [
        serving.read(schema).withColumnRenamed(schema.key, "id") for schema in RESULTS
    ]
    return reduce(lambda left, right: left.join(right, "id", "full"), table_dfs)


_RANKED_MESSAGES = f"""
    SELECT *, coalesce(list_position(['Chennai', 'Bangalore', 'Hyderabad', 'Mumbai'], branch), 5) AS source_rank
    FROM ({sql.CLAIM_MESSAGES})"""
FULL_RUN_FROM_TOPICS_SQL = f"""
    WITH landed_policies AS ({sql.POLICY_MESSAGES})
    SELECT coalesce(id, customer_id) AS id, base_premium, final_premium, premium_status, total_claim_amount,
        risk_score, risk_level
    FROM ({sql.rating_sql(sql.clean_policies("FROM landed_policies"))})
    FULL JOIN ({sql.claim_totals_sql(sql.clean_claims(_RANKED_MESSAGES), "FROM landed_policies")}) ON id = customer_id"""


def run_status_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from the uploaded files and return each stage's attempts, counts and errors.

    The run-level row contains the completion notification.
    """
    zones, serving = _prepare_upload_run(spark, folder)
    run_from_uploads(zones, serving)
    attempts_df = RunLog(spark, zones.status(UPLOAD_RUNS)).attempts()
    return attempts_df.withColumn("counts", to_json("counts")).drop(
        "started_at", "ended_at"
    )


def _copy_erasure_targets(sandbox: JobSandbox) -> dict[str, ErasureTarget]:
    """Create erasure targets from scratch copies of the serving tables and the branch, uploaded and landed claims."""

    def create_target(table: Table, claims_df: DataFrame) -> ErasureTarget:
        store = sandbox.store()
        with store.change() as transaction:
            transaction.replace(table, claims_df)
        return StoredTableTarget(store, table, "customer_id", CLAIM.amount)

    landing_path = sandbox.location("landing")
    serving, branch_target, upload_target, _ = run_concurrently(
        sandbox.spark,
        lambda: sandbox.serving(*RESULTS),
        lambda: create_target(
            Table("branch_claims", f"{CLAIM.schema}, source_rank int"), sandbox.claims()
        ),
        lambda: create_target(
            rows_table(CLAIM), Uploads(sandbox.upload_lines(CLAIM), CLAIM).rows()
        ),
        lambda: land(sandbox.topic(CLAIM), CLAIM, landing_path),
    )
    serving_targets = {
        schema.name: StoredTableTarget(
            serving.store, serving_table(schema), schema.key, schema.amount
        )
        for schema in RESULTS
    }
    return serving_targets | {
        "branches": branch_target,
        "uploads": upload_target,
        "landed": LandedClaimsTarget(sandbox.spark, landing_path),
    }


def customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erase orphaned customers from a scratch copy of each store and return per-store erasure metrics.

    A customer is orphaned if they appear in a serving table but have no policy in any source.
    """
    sandbox = JobSandbox(spark, folder)
    targets, uploads = run_concurrently(
        spark,
        lambda: _copy_erasure_targets(sandbox),
        lambda: Uploads(sandbox.upload_lines(POLICY), POLICY),
    )
    policy_dfs = [
        sandbox.policies(),
        uploads.rows(),
        rate_messages(sandbox.messages(POLICY)),
    ]
    erasure = erase_customers(
        sandbox.store(),
        find_orphaned_customers(map(sandbox.served, RESULTS), policy_dfs),
        targets,
    )
    # These stores are the scratch copies created above, so their superseded versions are safe to delete.
    for superseded_path in erasure.to_expire:
        Files(spark).remove_temporary(superseded_path)
    return erasure.accounts


_HELD_ROWS = {
    **{
        schema.name: f"SELECT {schema.key}, {schema.amount} FROM served_{schema.name}"
        for schema in RESULTS
    },
    "branches": "SELECT customer_id, claim_amount FROM branch_claims",
    "uploads": f"SELECT customer_id, claim_amount FROM ({sql.accepted_uploads_sql(CLAIM)})",
    "landed": f"SELECT customer_id, claim_amount FROM ({sql.CLAIM_MESSAGES})",
}
CUSTOMER_ERASURE_SQL = f"""
    WITH departed AS (
        (SELECT id FROM served_premium UNION SELECT customer_id FROM served_claims UNION SELECT id FROM served_risk)
        EXCEPT SELECT id FROM policies EXCEPT SELECT id FROM ({sql.accepted_uploads_sql(POLICY)})
        EXCEPT SELECT id FROM ({sql.RATED_MESSAGES}))
    """ + " UNION ALL ".join(
    f"""SELECT '{store_name}' AS store, count(*) AS rows_before, count(*) - count(id) AS rows_after,
            count(DISTINCT id) AS customers_erased,
            TRY_CAST(coalesce(sum(amount) FILTER (id IS NULL), 0) AS {TOTAL}) AS total_after
        FROM ({source_sql}) AS held(customer, amount) LEFT JOIN departed ON id = customer"""
    for store_name, source_sql in _HELD_ROWS.items()
)
