"""Reporting, review and incremental update queries for branch claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from motorbook.operators.ordered import GlobalRanking
from motorbook.operators.uploads import Uploads
from motorbook.plans.incremental import IncrementalTotals
from motorbook.plans.ledger import (
    ClaimLedger,
    get_latest_corrections,
    summarize_monthly_changes,
)
from motorbook.plans.recall import DELIVERED, RecallableTotals, build_restatement
from motorbook.queries import rules_sql as sql
from motorbook.queries.cleaning import claims_known_customers, claims_total
from motorbook.queries.rehearsal import JobSandbox
from motorbook.reports import claims, review
from motorbook.schemas import CLAIM
from motorbook.session import run_concurrently
from motorbook.sources.warehouse import Warehouse

_LOSSES = f"({sql.VALID_CLAIMS} AND claim_amount > 0)"


def branch_monthly_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate valid claims by branch and month, with amounts per status and a year-to-date total."""
    return claims.summarize_branch_months(
        claims_known_customers(spark, folder, keep_pieces=True)
    )


BRANCH_MONTHLY_CLAIMS_SQL = f"""
    SELECT *, (sum(total_amount) OVER (PARTITION BY branch, year(claim_month) ORDER BY claim_month))::DECIMAL(22,2)
        AS year_to_date
    FROM (SELECT branch, date_trunc('month', claim_date)::DATE AS claim_month, count(*) AS claims,
              count(DISTINCT customer_id) AS customers,
              {sql.total("if(claim_status = 'Approved', claim_amount, 0)")} AS approved_amount,
              {sql.total("if(claim_status = 'Rejected', claim_amount, 0)")} AS rejected_amount,
              {sql.total("if(claim_status = 'Pending', claim_amount, 0)")} AS pending_amount,
              {sql.total("if(claim_status IN ('Approved', 'Rejected', 'Pending'), 0, claim_amount)")} AS other_amount,
              {sql.total("claim_amount")} AS total_amount
          FROM ({sql.VALID_CLAIMS}) GROUP BY ALL)"""


def claims_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative share of the total claim amount by claimant percentile, largest first."""
    return claims.compute_concentration(claims_total(spark, folder))


CLAIMS_CONCENTRATION_SQL = f"""
    SELECT *, {sql.ratio_sql("sum(band_total) OVER (ORDER BY band)", "sum(band_total) OVER ()")} AS cumulative_share
    FROM (SELECT ((100 * place + n - 1) // n)::INT AS band, count(*) AS customers,
              {sql.total("total_claim_amount")} AS band_total, min(total_claim_amount) AS lowest_total
          FROM (SELECT *, row_number() OVER (ORDER BY total_claim_amount DESC, customer_id) AS place,
                    count(*) OVER () AS n
                FROM ({sql.CLAIM_TOTALS}))
          GROUP BY band)"""


def claims_trailing_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid claim with the customer's claim statistics for the trailing year."""
    valid_df = claims_known_customers(spark, folder).drop("claim_status", "branch")
    return claims.with_trailing_stats(valid_df).drop("claim_amount")


CLAIMS_TRAILING_YEAR_SQL = f"""
    SELECT claim_id, customer_id, claim_date, count(*) OVER year_before AS prior_claims,
        coalesce(sum(claim_amount) OVER year_before, 0)::DECIMAL(22,2) AS prior_amount,
        (day_no - max(day_no) OVER ever_before)::INT AS days_since_previous
    FROM (SELECT *, claim_date - DATE '1970-01-01' AS day_no FROM ({sql.VALID_CLAIMS}))
    WINDOW year_before AS (PARTITION BY customer_id ORDER BY day_no RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING),
        ever_before AS (PARTITION BY customer_id ORDER BY day_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def double_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Find suspected duplicate claims filed under different claim ids."""
    valid_df = claims_known_customers(spark, folder, keep_pieces=True)
    return review.find_suspected_duplicates(
        valid_df, probe=Warehouse(spark, folder).claims()
    )


DOUBLE_CLAIMS_SQL = f"""
    SELECT claim_id, customer_id, claim_amount, lag(claim_id) OVER alike AS previous_claim_id,
        (claim_date - lag(claim_date) OVER alike)::INT AS days_apart, branch <> lag(branch) OVER alike AS other_branch
    FROM {_LOSSES} WINDOW alike AS (PARTITION BY customer_id, claim_amount ORDER BY claim_date, claim_id)
    QUALIFY days_apart <= 7"""


def claim_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find claims whose amounts are high outliers for their branch and year."""
    return review.find_outliers(claims_known_customers(spark, folder))


CLAIM_OUTLIERS_SQL = f"""
    WITH losses AS (SELECT *, year(claim_date)::INT AS claim_year FROM {_LOSSES})
    SELECT claim_id, customer_id, branch, claim_year, claim_amount, (q3 + 3 * (q3 - q1))::DECIMAL(14,2) AS fence
    FROM losses JOIN (
        SELECT branch, claim_year, list_sort(list(claim_amount))[(count(*) + 3) // 4] AS q1,
            list_sort(list(claim_amount))[(3 * count(*) + 3) // 4] AS q3
        FROM losses GROUP BY ALL) USING (branch, claim_year)
    WHERE claim_amount > fence"""


def claims_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a deterministic audit sample per branch, weighted by claim amount (monetary unit sampling)."""
    return review.draw_audit_sample(claims_known_customers(spark, folder))


CLAIMS_AUDIT_SAMPLE_SQL = f"""
    SELECT *, (((running_amount + 250000) * 100)::HUGEINT // 50000000
        - ((running_amount - claim_amount + 250000) * 100)::HUGEINT // 50000000)::INT AS hits
    FROM (SELECT claim_id, branch, claim_amount,
              (sum(claim_amount) OVER (PARTITION BY branch ORDER BY claim_date, claim_id))::DECIMAL(22,2)
                  AS running_amount
          FROM {_LOSSES})
    WHERE hits > 0"""


def linked_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of customers linked by shared claim ids."""
    warehouse = Warehouse(spark, folder)
    return review.linked_customers(warehouse.claims(), warehouse.policies())


LINKED_CUSTOMERS_SQL = """
    WITH RECURSIVE bookings AS (
            SELECT DISTINCT claim_id, customer_id FROM branch_claims WHERE customer_id IN (SELECT id FROM policies)),
        links AS (
            SELECT claim_id, one.customer_id, other.customer_id AS partner
            FROM bookings AS one JOIN bookings AS other USING (claim_id) WHERE one.customer_id <> other.customer_id),
        reached AS (
            SELECT customer_id, customer_id AS origin FROM links GROUP BY customer_id HAVING customer_id < min(partner)
            UNION SELECT partner, origin FROM reached JOIN links USING (customer_id) WHERE origin < partner)
    SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, shared_claims
    FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id)
    JOIN (SELECT customer_id, count(DISTINCT claim_id) AS shared_claims FROM links GROUP BY customer_id)
        USING (customer_id)"""


def _split_claim_uploads(warehouse: Warehouse) -> list[DataFrame]:
    """Split the uploaded claim files in half by file name order and return each half's typed rows."""
    uploads = Uploads(warehouse.upload_lines(CLAIM), CLAIM)
    ranked_files = GlobalRanking(uploads.verdicts().select("file_name"), ["file_name"])
    cutoff_file = (
        ranked_files.between(1, ranked_files.size // 2)
        .agg(F.max("file_name"))
        .first()[0]
    )
    claims_df = uploads.rows()
    in_first_batch = col("file_name") <= (cutoff_file or "")
    return [claims_df.filter(in_first_batch), claims_df.filter(~in_first_batch)]


def claims_incremental_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer totals after applying the uploaded claim files in two incremental batches."""
    sandbox = JobSandbox(spark, folder)
    totals = IncrementalTotals(spark, sandbox.location("totals"))
    _, batches = run_concurrently(
        spark,
        lambda: totals.open(sandbox.claims(), sandbox.policies()),
        lambda: _split_claim_uploads(sandbox),
    )
    for batch_df in batches:
        totals.apply(batch_df, sandbox.policies())
    return totals.read()


CLAIMS_INCREMENTAL_TOTALS_SQL = f"""
    SELECT customer_id, coalesce(opening.total_claim_amount, 0)::DECIMAL(22,2) AS opening_total,
        coalesce(added, 0) AS added_claims, (opening_total + coalesce(amount, 0))::DECIMAL(22,2) AS total_claim_amount
    FROM ({sql.CLAIM_TOTALS}) AS opening FULL JOIN (
        SELECT customer_id, count(*) AS added, sum(claim_amount) AS amount
        FROM ({sql.clean_claims(sql.accepted_uploads_sql(CLAIM), "file_name, line_no")}) ANTI JOIN branch_claims USING (claim_id)
        WHERE customer_id IN (SELECT id FROM policies) GROUP BY customer_id) USING (customer_id)"""


def claims_ledger_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the claim ledger's monthly totals before and after upserting corrections from the topic."""
    sandbox = JobSandbox(spark, folder)
    ledger = ClaimLedger(spark, sandbox.location("ledger"))
    _, corrections_df = run_concurrently(
        spark,
        lambda: ledger.open(claims_known_customers(spark, folder)),
        lambda: get_latest_corrections(sandbox.messages(CLAIM), sandbox.policies()),
    )
    before_df = ledger.read()
    changed_months = ledger.merge(corrections_df)
    return summarize_monthly_changes(before_df, ledger.read(), changed_months)


_CORRECTIONS = sql.first(
    f"FROM ({sql.CLAIM_MESSAGES}) WHERE {sql.COMPLETE_CLAIM} AND customer_id IN (SELECT id FROM policies)",
    "claim_id",
    "sent_at DESC, msg_offset DESC",
)
CLAIMS_LEDGER_BACKFILL_SQL = f"""
    WITH opening AS ({sql.VALID_CLAIMS}), corrections AS (SELECT {sql.CLAIM_COLUMNS} FROM ({_CORRECTIONS})),
        closing AS (FROM opening ANTI JOIN corrections USING (claim_id) UNION ALL FROM corrections),
        versions AS (
            SELECT {sql.CLAIM_COLUMNS}, max(was) AS was_in, max(stays) AS is_in
            FROM (SELECT *, 1 AS was, 0 AS stays FROM opening UNION ALL SELECT *, 0, 1 FROM closing) GROUP BY ALL)
    SELECT date_trunc('month', claim_date)::DATE AS claim_month,
        sum(was_in)::BIGINT AS claims_before, sum(is_in)::BIGINT AS claims_after,
        {sql.total("claim_amount * was_in")} AS amount_before, {sql.total("claim_amount * is_in")} AS amount_after,
        bool_or(was_in <> is_in) AS changed
    FROM versions GROUP BY claim_month"""


def claims_delivery_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compare customer totals from the claim uploads before and after recalling the first file."""
    sandbox = JobSandbox(spark, folder)
    totals = RecallableTotals(spark, sandbox.location("totals"))
    totals.open(Uploads(sandbox.upload_lines(CLAIM), CLAIM).rows(), sandbox.policies())
    (first_file,), before_df = (
        totals.store.read(DELIVERED).agg(F.min("file_name")).first(),
        totals.read(),
    )
    adjustments_df = totals.recall([] if first_file is None else [first_file])
    return build_restatement(before_df, totals.read(), adjustments_df)


_REMAINING = "FROM delivered WHERE file_name > (SELECT min(file_name) FROM delivered)"
CLAIMS_DELIVERY_RECALL_SQL = f"""
    WITH delivered AS ({sql.accepted_uploads_sql(CLAIM)}),
        counting AS (
            SELECT file_name, line_no, customer_id, claim_amount, max(was) AS was_in, max(stays) AS is_in
            FROM (SELECT *, 1 AS was, 0 AS stays FROM ({sql.clean_claims("FROM delivered", "file_name, line_no")})
                  UNION ALL SELECT *, 0, 1 FROM ({sql.clean_claims(_REMAINING, "file_name, line_no")}))
            WHERE customer_id IN (SELECT id FROM policies) GROUP BY ALL)
    SELECT customer_id, {sql.total("claim_amount * was_in")} AS total_before,
        {sql.total("claim_amount * is_in")} AS total_after,
        count(*) FILTER (was_in > is_in) AS withdrawn_claims, count(*) FILTER (is_in > was_in) AS promoted_claims
    FROM counting GROUP BY customer_id"""
