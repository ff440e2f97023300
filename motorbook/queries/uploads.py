"""Reading, validating, publishing and promoting the uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, from_json, size

from motorbook.operators.pacing import FEED_RATE_LIMIT
from motorbook.operators.uploads import Uploads
from motorbook.plans.intake import read_uploads, validate_uploads
from motorbook.plans.publishing import publish_lines
from motorbook.queries import rules_sql as sql
from motorbook.queries.rehearsal import JobSandbox
from motorbook.reports.feeds import compute_upload_yield
from motorbook.schemas import CLAIM, FEEDS, POLICY, TableSchema
from motorbook.session import map_concurrently
from motorbook.sources.warehouse import Warehouse
from motorbook.streaming.promotion import promote, build_promotion_report

_HEADERS = f"{sql.headers(POLICY)} UNION ALL {sql.headers(CLAIM)}"
_RECORDS = " UNION ALL ".join(
    f"SELECT feed, file_name, line_no, names, fields FROM ({sql.records(feed)})"
    for feed in FEEDS
)


def _read_feed_uploads(spark: SparkSession, folder: str) -> list[Uploads]:
    return map_concurrently(
        spark,
        FEEDS,
        lambda feed: Uploads(Warehouse(spark, folder).upload_lines(feed), feed),
    )


def policy_csv_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted policy uploads into one typed DataFrame, regardless of each file's column layout."""
    sandbox = JobSandbox(spark, folder)
    return read_uploads(sandbox.upload_lines(POLICY), POLICY, sandbox.store())


POLICY_CSV_READ_SQL = sql.accepted_uploads_sql(POLICY)


def claims_csv_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Union the accepted claim uploads from all branches by column name into one typed DataFrame."""
    sandbox = JobSandbox(spark, folder)
    return read_uploads(sandbox.upload_lines(CLAIM), CLAIM, sandbox.store())


CLAIMS_CSV_MERGE_SQL = sql.accepted_uploads_sql(CLAIM)


def file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each upload using only its header."""
    policy_uploads, claim_uploads = _read_feed_uploads(spark, folder)
    return policy_uploads.verdicts().union(claim_uploads.verdicts())


FILE_VALIDATION_SQL = f"SELECT feed, file_name, accepted, missing_columns, unknown_columns FROM ({_HEADERS})"


def upload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each upload's stored validation result, with counts of ragged and incomplete records."""
    return validate_uploads(
        _read_feed_uploads(spark, folder), JobSandbox(spark, folder).store()
    )


_CHECKED_RECORDS = " UNION ALL ".join(
    f"SELECT feed, file_name, ragged, {is_complete} AS complete FROM "
    f"({sql.cast_columns_sql(sql.records(feed), feed, 'feed, file_name, len(fields) <> len(names) AS ragged')})"
    for feed, is_complete in zip(FEEDS, (sql.COMPLETE_POLICY, sql.COMPLETE_CLAIM))
)
UPLOAD_VALIDATION_SQL = f"""
    SELECT feed, file_name, accepted, missing_columns, unknown_columns, count(complete) AS records,
        count(*) FILTER (ragged) AS ragged_records, count(*) FILTER (NOT complete) AS incomplete_records
    FROM ({_HEADERS}) LEFT JOIN ({_CHECKED_RECORDS}) USING (feed, file_name) GROUP BY ALL"""


def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each upload's column types from all of their values to reveal schema drift."""
    policy_uploads, claim_uploads = _read_feed_uploads(spark, folder)
    return policy_uploads.inferred_types().union(claim_uploads.inferred_types())


CSV_TYPE_INFERENCE_SQL = rf"""
    SELECT feed, file_name, column_no::INT AS column_no, column_name,
        CASE WHEN count(text) = 0 THEN 'string'
             WHEN count(text) = count({sql.value("text", "int")}) THEN 'int'
             WHEN count(text) = count({sql.value("text", "bigint")}) THEN 'bigint'
             WHEN bool_and(regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)? *')) THEN 'double'
             WHEN count(text) = count({sql.value("text", "date")}) THEN 'date'
             ELSE 'string' END AS inferred_type,
        count(text) AS filled_values
    FROM (
        SELECT *, nullif(fields[column_no], '') AS text
        FROM (SELECT feed, file_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
              FROM ({_HEADERS}))
        LEFT JOIN ({_RECORDS}) USING (feed, file_name))
    GROUP BY feed, file_name, column_no, column_name"""


def csv_unreadable_values(spark: SparkSession, folder: str) -> DataFrame:
    """List every uploaded number or date that fails to parse, with its file and line, to report to the sender."""
    policy_uploads, claim_uploads = _read_feed_uploads(spark, folder)
    return policy_uploads.unreadable_values().union(claim_uploads.unreadable_values())


CSV_UNREADABLE_VALUES_SQL = f"WITH policy AS ({sql.records(POLICY)}), claims AS ({sql.records(CLAIM)}) " + (
    " UNION ALL ".join(
        f"""SELECT feed, file_name, line_no, '{field.header}' AS column_name, {field.name} AS raw_value,
                {field.required} AS is_required
            FROM {feed.name} WHERE accepted AND {field.name} <> '' AND {sql.value(field.name, field.type)} IS NULL"""
        for feed in FEEDS
        for field in feed.fields
        if field.type != "string"
    )
)


def upload_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Count the kept, invalid, duplicate and conflicting records in each accepted upload."""
    uploads = _read_feed_uploads(spark, folder)
    policy_yield, claim_yield = map_concurrently(
        spark, uploads, lambda u: compute_upload_yield(u.rows(), u.layout)
    )
    return policy_yield.union(claim_yield)


UPLOAD_YIELD_SQL = " UNION ALL ".join(
    f"""SELECT '{feed.name}' AS feed, file_name, count(*) AS records,
            count(*) FILTER (place = 1 AND {is_complete}) AS kept,
            count(*) - count(place) AS missing_id, count(*) FILTER (place = 1 AND NOT {is_complete}) AS incomplete,
            count(*) FILTER (place > 1 AND alike) AS duplicate, count(*) FILTER (place > 1 AND NOT alike) AS conflict
        FROM (SELECT *, CASE WHEN {feed.key} IS NOT NULL THEN row_number() OVER copies END AS place,
                  content IS NOT DISTINCT FROM first(content) OVER copies AS alike
              FROM (SELECT *, row({", ".join(feed.names)}) AS content FROM ({sql.accepted_uploads_sql(feed)}))
              WINDOW copies AS (PARTITION BY {feed.key} ORDER BY file_name, line_no))
        GROUP BY file_name"""
    for feed, is_complete in zip(FEEDS, (sql.COMPLETE_POLICY, sql.COMPLETE_CLAIM))
)


def _publish_feed(spark: SparkSession, folder: str, feed: TableSchema) -> DataFrame:
    sandbox = JobSandbox(spark, folder)
    topic = sandbox.empty_topic()
    publish_lines(sandbox.upload_lines(feed), feed, topic)
    payloads = topic.sent().select(col("payload").cast("string").alias("payload"))
    return payloads.withColumn(
        "record", from_json("payload", "map<string,string>")
    ).select(
        "payload",
        size("record").alias("key_count"),
        *[col(f"record.{field.header}").alias(field.name) for field in feed.fields],
    )


def _publish_feed_sql(feed: TableSchema) -> str:
    select_list = ", ".join(
        f"record['{field.header}'] AS {field.name}" for field in feed.fields
    )
    return f"""
        SELECT to_json(record)::VARCHAR AS payload, cardinality(record)::INT AS key_count, {select_list}
        FROM (SELECT map(names, [coalesce(fields[place], '') FOR place IN range(1, len(names) + 1)]) AS record
              FROM ({sql.records(feed)}))"""


def policy_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every uploaded policy record and return the messages on the policy topic."""
    return _publish_feed(spark, folder, POLICY)


POLICY_PUBLISH_SQL = _publish_feed_sql(POLICY)


def claims_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the claim uploads from all branches and return the messages on the claims topic."""
    return _publish_feed(spark, folder, CLAIM)


CLAIMS_PUBLISH_SQL = _publish_feed_sql(CLAIM)


def stream_rate_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the policy uploads in batches of 1,000 records, 0.1 seconds apart, and return each batch's size."""
    sandbox = JobSandbox(spark, folder)
    topic = sandbox.empty_topic()
    publish_lines(sandbox.upload_lines(POLICY), POLICY, topic, FEED_RATE_LIMIT)
    return topic.sent().groupBy("batch_no").agg(count("*").alias("messages"))


STREAM_RATE_LIMIT_SQL = f"""
    SELECT place // 1000 AS batch_no, count(*) AS messages
    FROM (SELECT row_number() OVER () - 1 AS place FROM ({sql.records(POLICY)})) GROUP BY 1"""


def zone_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """Promote the uploads from the raw zone and report each file's outcome and stored row count."""
    zones = JobSandbox(spark, folder).zones_with_uploads()
    map_concurrently(spark, FEEDS, lambda feed: promote(spark, zones, feed))
    return build_promotion_report(spark, zones, POLICY).union(
        build_promotion_report(spark, zones, CLAIM)
    )


_PROMOTED_ROWS = " UNION ALL ".join(
    f"SELECT '{feed.name}' AS feed, file_name, line_no, {feed.amount} AS amount FROM ({sql.accepted_uploads_sql(feed)})"
    for feed in FEEDS
)
ZONE_PROMOTION_SQL = f"""
    SELECT feed, file_name, CASE WHEN accepted THEN 'processed' ELSE 'rejected' END AS outcome,
        count(line_no) AS processed_rows, {sql.total("amount")} AS control_total
    FROM ({_HEADERS}) LEFT JOIN ({_PROMOTED_ROWS}) USING (feed, file_name) GROUP BY ALL"""
