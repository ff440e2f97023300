"""Streaming jobs, each run until it has consumed all available messages from the warehouse's topics."""

from __future__ import annotations

import math
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from motorbook.operators.conform import parse_fields
from motorbook.operators.messages import parse_messages
from motorbook.operators.pacing import Pace
from motorbook.operators.policies import clean_policies
from motorbook.operators.uploads import Uploads
from motorbook.plans.jobs import write_premiums
from motorbook.plans.live_transfer import transfer_live
from motorbook.plans.loading import load_result
from motorbook.plans.publishing import publish_lines
from motorbook.queries import rules_sql as sql
from motorbook.queries.rating import premium_output
from motorbook.queries.rehearsal import JobSandbox
from motorbook.schemas import (
    CLAIM,
    FEEDS,
    MESSAGE_SCHEMA,
    POLICY,
    PREMIUM,
    RISK,
    TableSchema,
)
from motorbook.scratch import create_literal_df
from motorbook.session import map_concurrently
from motorbook.streaming import monitoring
from motorbook.streaming.claims import (
    BranchWindows,
    ClaimView,
    CustomerTotals,
    PremiumAlerts,
    consume_claims,
)
from motorbook.streaming.landing import (
    write_dead_letters,
    land,
    read_dead_letters,
    read_landing_table,
)
from motorbook.streaming.matching import match_claims
from motorbook.streaming.policies import upsert_current_risk, rate_policies
from motorbook.streaming.replay import redrive, replay
from motorbook.streaming.runner import build_file_sink_writer, run_available_now


def topic_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return every message that a new subscriber to the policy topic receives."""
    sandbox = JobSandbox(spark, folder)
    output_path = sandbox.location("received")
    run_available_now(
        spark, build_file_sink_writer(sandbox.topic(POLICY).stream(), output_path)
    )
    return spark.read.schema(MESSAGE_SCHEMA).parquet(output_path)


TOPIC_SCAN_SQL = "SELECT * FROM policy_messages"


def _land_feed(spark: SparkSession, folder: str, feed: TableSchema) -> DataFrame:
    sandbox = JobSandbox(spark, folder)
    landing_path = sandbox.location("landing")
    land(sandbox.topic(feed), feed, landing_path)
    return read_landing_table(spark, landing_path, feed).toDF(*feed.names)


def policy_land(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the policy topic into the landing zone and return the raw CSV rows."""
    return _land_feed(spark, folder, POLICY)


POLICY_LAND_SQL = f"SELECT * EXCLUDE (msg_offset, sent_at) FROM ({sql.landed(POLICY)})"


def claims_land(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the claims topic into the landing zone and return the raw CSV rows."""
    return _land_feed(spark, folder, CLAIM)


CLAIMS_LAND_SQL = f"SELECT * EXCLUDE (msg_offset, sent_at) FROM ({sql.landed(CLAIM)})"


def stream_drain(spark: SparkSession, folder: str) -> DataFrame:
    """Drain each topic's backlog and return its consumed, landed and quarantined message counts."""
    sandbox = JobSandbox(spark, folder)
    reports = map_concurrently(
        spark,
        FEEDS,
        lambda feed: land(sandbox.topic(feed), feed, sandbox.location("landing")),
    )
    rows = [(feed.name, *astuple(report)) for feed, report in zip(FEEDS, reports)]
    return create_literal_df(
        spark, rows, "topic string, consumed bigint, landed bigint, quarantined bigint"
    )


STREAM_DRAIN_SQL = " UNION ALL ".join(
    f"""SELECT '{feed.name}' AS topic, count(*) AS consumed, count(*) - count(reason) AS landed,
            count(reason) AS quarantined
        FROM ({sql.inspect_messages_sql(feed)})"""
    for feed in FEEDS
)


def transfer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count uploaded policy records at each pipeline stage: sent, consumed and submitted to the serving load."""
    sandbox = JobSandbox(spark, folder)
    topic = sandbox.empty_topic()
    landing_path = sandbox.location("landing")
    sent_count = publish_lines(sandbox.upload_lines(POLICY), POLICY, topic)
    consumed_count = land(topic, POLICY, landing_path).consumed
    clean_df = clean_policies(
        parse_fields(read_landing_table(spark, landing_path, POLICY), POLICY)
    )
    load_report = load_result(
        sandbox.serving(),
        PREMIUM,
        write_premiums(clean_df, sandbox.location("premium")).output,
    )
    counts = {
        "sent": sent_count,
        "consumed": consumed_count,
        "offered": load_report.rows_offered,
    }
    return create_literal_df(spark, counts.items(), "hop string, records bigint")


TRANSFER_COUNTS_SQL = f"""
    WITH records AS ({sql.cast_columns_sql(sql.records(POLICY), POLICY, "file_name")})
    SELECT 'sent' AS hop, count(*) AS records FROM records
    UNION ALL SELECT 'consumed', count(*) FROM records
    UNION ALL SELECT 'offered', count(*) FROM ({sql.clean_policies("FROM records")})"""


def policy_live_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Time each 1,000 uploaded policy records from a rate-limited producer to a consumer that stops when idle."""
    sandbox = JobSandbox(spark, folder)
    landing_path = sandbox.location("landing")
    report = transfer_live(
        Uploads(sandbox.upload_lines(POLICY), POLICY),
        sandbox.empty_topic(),
        landing_path,
    )
    return report.groups.select(
        "group_no",
        "consumed",
        col("control_total").alias("premium_total"),
        lit(read_landing_table(spark, landing_path, POLICY).count())
        .cast("bigint")
        .alias("landed_total"),
        "sent_ms",
        "taken_ms",
        lit(report.stopped_ms).cast("bigint").alias("stopped_ms"),
    )


def stream_paced_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the policy topic to a second topic with a rate limit and return each message's offset, size and batch.

    The batch size is 10,000 messages or a tenth of the backlog, whichever is larger.
    """
    sandbox = JobSandbox(spark, folder)
    target_topic = sandbox.empty_topic()
    batch_size = max(10_000, math.ceil(sandbox.messages(POLICY).count() / 10))
    replay(
        sandbox.topic(POLICY),
        target_topic,
        sandbox.location("progress"),
        Pace(batch_size),
    )
    return target_topic.sent().select(
        "msg_offset", length("payload").alias("payload_bytes"), "batch_no"
    )


STREAM_PACED_REPLAY_SQL = """
    SELECT msg_offset, octet_length(payload)::INT AS payload_bytes,
        (row_number() OVER (ORDER BY msg_offset) - 1) // greatest(10000, (count(*) OVER () + 9) // 10) AS batch_no
    FROM policy_messages"""


def stream_transfer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count consumed, landed and rejected messages per topic and day."""
    sandbox = JobSandbox(spark, folder)
    return monitoring.count_transfers(sandbox.topics(), sandbox.store())


STREAM_TRANSFER_COUNTS_SQL = f"""
    SELECT topic, {sql.utc_date_sql("sent_at")} AS sent_day, count(*) AS consumed, count(*) - count(reason) AS landed,
        count(*) FILTER (reason <> 'unknown_key') AS malformed, count(*) FILTER (reason = 'unknown_key') AS unknown_key,
        coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
    FROM ({sql.ALL_MESSAGES}) GROUP BY ALL"""


def stream_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dead-letter messages from both topics, with the failure reason and original payload."""
    sandbox = JobSandbox(spark, folder)
    dead_letter_path = sandbox.location("dead_letters")
    write_dead_letters(sandbox.topics(), dead_letter_path)
    return read_dead_letters(spark, dead_letter_path)


STREAM_DEAD_LETTERS_SQL = f"""
    SELECT topic, msg_offset, sent_at, payload, reason, unknown_keys
    FROM ({sql.ALL_MESSAGES}) WHERE reason IS NOT NULL"""


def dead_letter_redrive(spark: SparkSession, folder: str) -> DataFrame:
    """Return the claims recovered from dead-letter messages by repairing their encoding and keys."""
    sandbox = JobSandbox(spark, folder)
    dead_letter_path = sandbox.location("dead_letters")
    retry_topic = sandbox.empty_topic()
    write_dead_letters({CLAIM: sandbox.topic(CLAIM)}, dead_letter_path)
    redrive(dead_letter_path, CLAIM, retry_topic)
    return parse_messages(retry_topic.sent(), CLAIM)


def stream_feed_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each topic's messages into bursts, using a ten-second inactivity gap."""
    sandbox = JobSandbox(spark, folder)
    return monitoring.find_bursts(sandbox.topics(), sandbox.store())


STREAM_FEED_BURSTS_SQL = f"""
    WITH gaps AS (
            SELECT *, epoch_us(sent_at) - epoch_us(lag(sent_at) OVER (PARTITION BY topic ORDER BY sent_at)) AS gap
            FROM ({sql.ALL_MESSAGES})),
        numbered AS (
            SELECT *, count(*) FILTER (gap > 10e6) OVER (PARTITION BY topic ORDER BY sent_at) AS burst FROM gaps)
    SELECT topic, min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(*) AS messages,
        min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
    FROM numbered GROUP BY topic, burst"""


def stream_policy_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the premium and risk score for each complete policy message as it arrives."""
    sandbox = JobSandbox(spark, folder)
    return rate_policies(sandbox.topic(POLICY), sandbox.location("rated"))


STREAM_POLICY_RATING_SQL = f"""
    SELECT msg_offset, sent_at, id, base_premium, final_premium, premium_status, risk_score, risk_level
    FROM ({sql.RATED_MESSAGES})"""


def stream_risk_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the serving risk table after upserting all policy amendments, keeping the latest by send time."""
    sandbox = JobSandbox(spark, folder)
    return upsert_current_risk(
        sandbox.topic(POLICY), sandbox.store(), opening=sandbox.served(RISK)
    )


STREAM_RISK_UPSERT_SQL = f"""
    WITH latest AS ({sql.first(sql.RATED_MESSAGES, "id", "sent_at DESC, msg_offset DESC")})
    SELECT id, risk_score, risk_level, sent_at AS updated_at, msg_offset FROM latest
    UNION ALL SELECT *, NULL, NULL FROM served_risk ANTI JOIN latest USING (id)"""


def _build_claim_view(sandbox: JobSandbox, view: ClaimView) -> DataFrame:
    store = sandbox.store()
    consume_claims(sandbox.topic(CLAIM), store, [view])
    return store.read(view.table)


def stream_claims_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and deduplicate claims as they arrive on the claims topic."""
    sandbox = JobSandbox(spark, folder)
    return consume_claims(sandbox.topic(CLAIM), sandbox.store())


STREAM_CLAIMS_CLEAN_SQL = (
    f"SELECT {sql.CLAIM_COLUMNS}, msg_offset, sent_at FROM ({sql.TOPIC_CLAIMS})"
)


def stream_claim_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each known customer's claim total, updated incrementally from the claims topic."""
    sandbox = JobSandbox(spark, folder)
    return _build_claim_view(sandbox, CustomerTotals(sandbox.policies()))


STREAM_CLAIM_TOTALS_SQL = f"""
    SELECT customer_id, count(*) AS claims, {sql.total("claim_amount")} AS total_claim_amount,
        max(msg_offset) AS last_offset
    FROM ({sql.TOPIC_CLAIMS}) WHERE customer_id IN (SELECT id FROM policies) GROUP BY customer_id"""


def stream_branch_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each branch's incoming claims over sliding seven-day windows."""
    return _build_claim_view(JobSandbox(spark, folder), BranchWindows())


STREAM_BRANCH_WINDOWS_SQL = f"""
    SELECT to_timestamp(epoch(sent_day) - 86400 * days_back) AS window_start, branch, count(*) AS claims,
        {sql.total("claim_amount")} AS total_amount, max(claim_amount) AS max_amount
    FROM (SELECT *, {sql.utc_date_sql("sent_at")} AS sent_day, unnest(range(7)) AS days_back FROM ({sql.TOPIC_CLAIMS}))
    GROUP BY ALL"""


def stream_premium_exceeded(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert per customer whose running total of streamed claims exceeds their final premium."""
    return _build_claim_view(
        JobSandbox(spark, folder), PremiumAlerts(premium_output(spark, folder))
    )


STREAM_PREMIUM_EXCEEDED_SQL = sql.first(
    f"""SELECT customer_id, claim_id, msg_offset, (sum(claim_amount) OVER so_far)::DECIMAL(22,2) AS running_total,
            count(*) OVER so_far AS claims_so_far, final_premium
        FROM ({sql.TOPIC_CLAIMS}) JOIN ({sql.PREMIUMS}) ON id = customer_id
        WINDOW so_far AS (PARTITION BY customer_id ORDER BY msg_offset) QUALIFY running_total > final_premium""",
    "customer_id",
    "msg_offset",
)


def stream_claims_await_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Classify streamed claims by whether their policy was already known, arrived within 30 days, or was not found."""
    sandbox = JobSandbox(spark, folder)
    return match_claims(sandbox.topic(POLICY), sandbox.topic(CLAIM), sandbox.store())


STREAM_CLAIMS_AWAIT_POLICY_SQL = f"""
    SELECT claim_id, customer_id,
        CASE WHEN policy_sent_at <= sent_at THEN 'known' WHEN policy_sent_at > sent_at THEN 'awaited'
             ELSE 'unmatched' END AS outcome,
        policy_sent_at
    FROM ({sql.TOPIC_CLAIMS})
    LEFT JOIN (SELECT id, min(sent_at) AS policy_sent_at FROM ({sql.POLICY_MESSAGES}) GROUP BY id)
        ON id = customer_id AND epoch_us(policy_sent_at) <= epoch_us(sent_at) + 720 * 3600000000"""
