"""Queries for message serialization and batch analysis of the full topic history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from motorbook.operators.conform import drop_incomplete
from motorbook.operators.history import join_ratings_as_of
from motorbook.operators.messages import (
    ENVELOPE_COLUMNS,
    EVENT_TIME_ORDER,
    encode_rows,
    deduplicate_claim_messages,
    validate_messages,
    select_accepted_messages,
    rate_messages,
    parse_messages,
)
from motorbook.operators.policies import with_rating
from motorbook.operators.survivors import latest_per_key
from motorbook.plans.history import rebuild_policy_history
from motorbook.queries import rules_sql as sql
from motorbook.queries.cleaning import claims_clean, policy_clean
from motorbook.queries.rehearsal import JobSandbox
from motorbook.reports import development, feeds
from motorbook.schemas import CLAIM, FEEDS, POLICY, TableSchema
from motorbook.sources.warehouse import Warehouse


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each raw claim row to a JSON message payload."""
    payloads_df = encode_rows(Warehouse(spark, folder).claims(), CLAIM)
    return payloads_df.select(col("payload").cast("string").alias("payload"))


_WIRE_FIELDS = ", ".join(
    f"'{name}', coalesce({name}::VARCHAR, '')" for name in CLAIM.names
)
JSON_ENCODE_SQL = (
    f"SELECT json_object({_WIRE_FIELDS})::VARCHAR AS payload FROM branch_claims"
)


def json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Parse policy messages into typed rows, skipping any that can't be decoded."""
    return parse_messages(Warehouse(spark, folder).messages(POLICY), POLICY)


JSON_DECODE_SQL = sql.POLICY_MESSAGES


def _conform_messages(spark: SparkSession, folder: str, feed: TableSchema) -> DataFrame:
    return select_accepted_messages(
        validate_messages(Warehouse(spark, folder).messages(feed), feed), feed
    ).toDF(*ENVELOPE_COLUMNS, *feed.names)


def conform_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Conform policy messages to the schema, leaving missing fields blank and ignoring unknown fields."""
    return _conform_messages(spark, folder, POLICY)


CONFORM_LENIENT_SQL = sql.landed(POLICY)


def conform_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Conform claim messages to the schema, leaving missing fields blank and rejecting messages with unknown fields."""
    return _conform_messages(spark, folder, CLAIM)


CONFORM_STRICT_SQL = sql.landed(CLAIM)


def claims_feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the topic with the branch files, summarizing matching, mismatched and missing claims."""
    topic_claims_df = deduplicate_claim_messages(
        Warehouse(spark, folder).messages(CLAIM)
    )
    return feeds.reconcile_claims(claims_clean(spark, folder), topic_claims_df)


CLAIMS_FEED_RECONCILIATION_SQL = f"""
    SELECT coalesce(filed.branch, sent.branch) AS branch,
        date_trunc('month', coalesce(filed.claim_date, sent.claim_date))::DATE AS claim_month,
        CASE WHEN sent.claim_id IS NULL THEN 'files_only' WHEN filed.claim_id IS NULL THEN 'topic_only'
             WHEN filed = sent THEN 'equal' ELSE 'different' END AS finding,
        count(*) AS claims, {sql.total("filed.claim_amount")} AS file_amount,
        {sql.total("sent.claim_amount")} AS topic_amount
    FROM (SELECT {sql.CLAIM_COLUMNS} FROM ({sql.CLEAN_CLAIMS})) AS filed
    FULL JOIN (SELECT {sql.CLAIM_COLUMNS} FROM ({sql.TOPIC_CLAIMS})) AS sent ON filed.claim_id = sent.claim_id
    GROUP BY 1, 2, 3"""


def policy_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the stored history of each policy's premiums and risk scores, with validity periods (SCD Type 2)."""
    sandbox = JobSandbox(spark, folder)
    return rebuild_policy_history(sandbox.messages(POLICY), sandbox.store())


POLICY_HISTORY_SQL = f"""
    WITH marked AS (
            SELECT *, [base_premium, final_premium, risk_score] IS DISTINCT FROM
                lag([base_premium, final_premium, risk_score]) OVER (PARTITION BY id ORDER BY sent_at, msg_offset)
                AS starts
            FROM ({sql.RATED_MESSAGES})),
        numbered AS (
            SELECT *, (sum(starts::INT) OVER (PARTITION BY id ORDER BY sent_at, msg_offset))::INT AS version_no
            FROM marked)
    SELECT id, version_no, min(sent_at) AS valid_from,
        lead(min(sent_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
        base_premium, final_premium, risk_score, count(*) AS messages
    FROM numbered GROUP BY id, version_no, base_premium, final_premium, risk_score"""


def claims_risk_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each topic claim to the premium and risk level in effect as of the loss date."""
    warehouse = Warehouse(spark, folder)
    return join_ratings_as_of(
        deduplicate_claim_messages(warehouse.messages(CLAIM)),
        rate_messages(warehouse.messages(POLICY)),
        with_rating(policy_clean(spark, folder)),
    )


_LAST_OF_DAY = sql.first(
    f"SELECT *, {sql.utc_date_sql('sent_at')} AS sent_day FROM ({sql.RATED_MESSAGES})",
    "id, sent_day",
    "sent_at DESC, msg_offset DESC",
)
CLAIMS_RISK_AS_OF_SQL = f"""
    SELECT claim_id, customer_id, claim_date,
        CASE WHEN sent.id IS NOT NULL THEN 'topic' WHEN filed.id IS NOT NULL THEN 'file' ELSE 'none' END AS rated_from,
        sent.msg_offset AS policy_offset, coalesce(sent.final_premium, filed.final_premium) AS final_premium,
        coalesce(sent.risk_level, filed.risk_level) AS risk_level
    FROM ({sql.TOPIC_CLAIMS})
    ASOF LEFT JOIN ({_LAST_OF_DAY}) AS sent ON sent.id = customer_id AND sent.sent_day <= claim_date
    LEFT JOIN ({sql.RATED_POLICIES}) AS filed ON filed.id = customer_id"""


def topic_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the lateness of out-of-order messages, to help choose a watermark delay."""
    warehouse = Warehouse(spark, folder)
    policies_df, claims_df = (
        warehouse.messages(feed).withColumn("topic", lit(feed.name)) for feed in FEEDS
    )
    return feeds.compute_lateness(policies_df.union(claims_df))


TOPIC_LATENESS_SQL = f"""
    SELECT topic,
        CASE WHEN late = 0 THEN 'none' WHEN late <= 60e6 THEN 'minute' WHEN late <= 3600e6 THEN 'hour'
             WHEN late <= 24 * 3600e6 THEN 'day' WHEN late <= 168 * 3600e6 THEN 'week' ELSE 'more' END AS band,
        count(*) AS messages, max(late) // 1000 AS max_lateness_ms
    FROM (SELECT topic, epoch_us(max(sent_at) OVER (PARTITION BY topic ORDER BY msg_offset)) - epoch_us(sent_at) AS late
          FROM ({sql.ALL_MESSAGES}))
    GROUP BY ALL"""


def claims_delay_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate topic claims by loss month and reporting delay in months."""
    return development.build_delay_triangle(
        deduplicate_claim_messages(Warehouse(spark, folder).messages(CLAIM))
    )


CLAIMS_DELAY_TRIANGLE_SQL = f"""
    SELECT *, (sum(claims) OVER so_far)::BIGINT AS cumulative_claims,
        (sum(amount) OVER so_far)::DECIMAL(22,2) AS cumulative_amount
    FROM (SELECT date_trunc('month', claim_date)::DATE AS loss_month,
              date_diff('month', claim_date, {sql.utc_date_sql("sent_at")})::INT AS delay_months,
              count(*) AS claims, {sql.total("claim_amount")} AS amount
          FROM ({sql.TOPIC_CLAIMS}) GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY loss_month ORDER BY delay_months)"""


def claims_unreported_reserve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the incurred but not reported (IBNR) reserve per loss month using the chain-ladder method."""
    return development.chain_ladder(claims_delay_triangle(spark, folder))


CLAIMS_UNREPORTED_RESERVE_SQL = f"""
    WITH dated AS (
            SELECT *, loss_month + to_months(delay_months) AS reported FROM ({CLAIMS_DELAY_TRIANGLE_SQL})),
        cells AS (
            SELECT *, date_diff('month', loss_month, max(reported) OVER ())::INT AS age,
                loss_month BETWEEN min(reported) OVER () AND max(reported) OVER () AS in_factors
            FROM dated),
        steps AS (
            SELECT step, sum(amount) FILTER (delay_months <= step) AS reached,
                sum(amount) FILTER (delay_months < step) AS started
            FROM (SELECT *, unnest(range(1, age + 1)) AS step FROM cells WHERE in_factors)
            GROUP BY step HAVING started > 0)
    SELECT *, (reported_amount::DOUBLE * (development_factor - 1))::DECIMAL(22,2) AS unreported_amount
    FROM (SELECT loss_month, age AS months_developed, in_factors, {sql.total("amount")} AS reported_amount,
              (SELECT coalesce(product(reached::DOUBLE / started::DOUBLE), 1)
               FROM steps WHERE in_factors AND step > age) AS development_factor
          FROM cells GROUP BY loss_month, age, in_factors)"""


def policy_feed_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift between the policy file and the policy topic using the population stability index."""
    latest_df = latest_per_key(
        drop_incomplete(json_decode(spark, folder), POLICY), ["id"], EVENT_TIME_ORDER
    )
    return feeds.compute_population_stability(
        with_rating(policy_clean(spark, folder)), with_rating(latest_df)
    )


_LEVEL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{factor}' AS factor, count(*) FILTER (in_book) + 0.5 AS filed,
            count(*) FILTER (NOT in_book) + 0.5 AS sent
        FROM sides GROUP BY {factor}""" for factor in feeds.DRIFT_FACTORS
)
POLICY_FEED_DRIFT_SQL = f"""
    WITH sides AS (
        SELECT *, true AS in_book FROM ({sql.RATED_POLICIES}) UNION ALL BY NAME
        SELECT *, false AS in_book FROM ({sql.first(sql.RATED_MESSAGES, "id", "sent_at DESC, msg_offset DESC")}))
    SELECT factor, count(*) AS levels, count(*) FILTER (filed < 1) AS new_levels,
        round(sum((new_share - old_share) * ln(new_share / old_share)), 6) AS stability_index
    FROM (SELECT *, filed / sum(filed) OVER (PARTITION BY factor) AS old_share,
              sent / sum(sent) OVER (PARTITION BY factor) AS new_share
          FROM ({_LEVEL_COUNTS}))
    GROUP BY factor"""
