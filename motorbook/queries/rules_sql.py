"""Shared SQL fragments for business rules and value parsing."""

from __future__ import annotations

from motorbook.schemas import CLAIM, POLICY, TableSchema

COMPLETE_POLICY = (
    "(id IS NOT NULL AND age IS NOT NULL AND previously_insured IS NOT NULL AND vehicle_age IS NOT NULL"
    " AND vehicle_damage IS NOT NULL AND annual_premium IS NOT NULL)"
)
COMPLETE_CLAIM = (
    "(claim_id IS NOT NULL AND customer_id IS NOT NULL AND claim_amount IS NOT NULL"
    " AND claim_date IS NOT NULL AND claim_status IS NOT NULL AND branch IS NOT NULL)"
)
POLICY_VALUES = (
    "gender, age, driving_license, region_code, previously_insured, vehicle_age, vehicle_damage,"
    " annual_premium, policy_sales_channel, vintage, response"
)
CLAIM_COLUMNS = "claim_id, customer_id, claim_amount, claim_date, claim_status, branch"
CLAIM_DEDUP_ORDER = (
    "source_rank, claim_date, claim_amount, customer_id, claim_status, branch"
)

_PREFIX = {POLICY: "policy", CLAIM: "claim"}


def total(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(22,2)"


def ratio_sql(numerator: str, denominator: str) -> str:
    return f"CASE WHEN {denominator} > 0 THEN ({numerator})::DOUBLE / ({denominator})::DOUBLE END"


def first(source_sql: str, key: str, order: str) -> str:
    return f"SELECT * FROM ({source_sql}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"


def clean_policies(source_sql: str, order: str = POLICY_VALUES) -> str:
    return f"SELECT * FROM ({first(source_sql, 'id', order)}) WHERE {COMPLETE_POLICY}"


def clean_claims(source_sql: str, order: str = CLAIM_DEDUP_ORDER) -> str:
    return (
        f"SELECT * FROM ({first(source_sql, 'claim_id', order)}) WHERE {COMPLETE_CLAIM}"
    )


def claim_totals_sql(claims_sql: str, policies_sql: str) -> str:
    return f"""
        SELECT customer_id, {total("claim_amount")} AS total_claim_amount
        FROM ({claims_sql}) WHERE customer_id IN (SELECT id FROM ({policies_sql})) GROUP BY customer_id"""


def rating_sql(source_sql: str) -> str:
    return f"""
        SELECT *,
            age > 60 AS senior, vehicle_age = '> 2 Years' AS old_vehicle, vehicle_damage = 'Yes' AS damaged,
            previously_insured = 0 AS uninsured, annual_premium > 50000 AS high_premium,
            (0.15 * senior::INT + 0.10 * old_vehicle::INT + 0.08 * damaged::INT
                + 0.05 * uninsured::INT)::DECIMAL(3,2) AS adjustment,
            annual_premium AS base_premium,
            round(annual_premium * (1.00 + adjustment), 2)::DECIMAL(14,2) AS final_premium,
            CASE WHEN final_premium > 60000 THEN 'High' ELSE 'Normal' END AS premium_status,
            30 * senior::INT + 20 * old_vehicle::INT + 25 * damaged::INT + 15 * uninsured::INT
                + 10 * high_premium::INT AS risk_score,
            CASE WHEN risk_score <= 30 THEN 'Low' WHEN risk_score <= 60 THEN 'Medium' ELSE 'High' END
                AS risk_level
        FROM ({source_sql})"""


def value(text_expr: str, data_type: str) -> str:
    if data_type == "string":
        return f"nullif({text_expr}, '')"
    patterns = {
        "int": "[+-]?[0-9]+",
        "bigint": "[+-]?[0-9]+",
        "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    }
    pattern = patterns.get(data_type, r"[+-]?[0-9]+(\.[0-9]+)?")
    cast_expr = f"TRY_CAST(trim({text_expr}, ' ') AS {data_type})"
    in_range = {
        "double": f"isfinite({cast_expr})",
        "date": f"year({cast_expr}) > 0",
    }.get(data_type, "true")
    return f"CASE WHEN regexp_full_match({text_expr}, ' *{pattern} *') AND {in_range} THEN {cast_expr} END"


def cast_columns_sql(
    source_sql: str, feed: TableSchema, passthrough_columns: str
) -> str:
    typed_columns = ", ".join(
        f"{value(field.name, field.type)} AS {field.name}" for field in feed.fields
    )
    return f"SELECT {passthrough_columns}, {typed_columns} FROM ({source_sql})"


def _split_lines_sql(feed: TableSchema) -> str:
    return f"""
        SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
            [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
             FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
        FROM {_PREFIX[feed]}_csv_lines"""


def headers(feed: TableSchema) -> str:
    return f"""
        SELECT '{feed.name}' AS feed, file_name, fields AS names,
            list_sort([name FOR name IN {feed.required_headers} IF name NOT IN fields]) AS missing_columns,
            list_sort(list_distinct([name FOR name IN fields IF name NOT IN {feed.headers}])) AS unknown_columns,
            len(missing_columns) = 0 AND (len(unknown_columns) = 0 OR NOT {feed.closed}) AS accepted
        FROM ({_split_lines_sql(feed)}) WHERE is_header"""


def records(feed: TableSchema) -> str:
    text_columns = ", ".join(
        f"fields[list_position(names, '{field.header}')] AS {field.name}"
        for field in feed.fields
    )
    return f"""
        SELECT *, {text_columns} FROM ({_split_lines_sql(feed)}) JOIN ({headers(feed)}) USING (file_name)
        WHERE NOT is_header AND trim(line_text, ' ') <> ''"""


def accepted_uploads_sql(feed: TableSchema) -> str:
    return cast_columns_sql(
        f"FROM ({records(feed)}) WHERE accepted", feed, "file_name, line_no"
    )


def inspect_messages_sql(feed: TableSchema) -> str:
    """Build SQL that validates a feed's JSON messages and adds a rejection reason.

    DuckDB's parser accepts NaN, Infinity and trailing commas, so a separate check rejects them.
    """
    return rf"""
        SELECT *, '{feed.name}' AS topic,
            coalesce(list_sort(list_distinct(
                [name FOR name IN json_keys(object) IF {feed.closed} AND name NOT IN {feed.headers}])), [])
                AS unknown_keys,
            CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty' WHEN text IS NULL THEN 'not_utf8'
                 WHEN object IS NULL THEN 'not_object' WHEN len(unknown_keys) > 0 THEN 'unknown_key' END AS reason
        FROM (
            SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{{') AND NOT regexp_matches(
                regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}}]') THEN text END AS object
            FROM (SELECT *, try(decode(payload)) AS text FROM {_PREFIX[feed]}_messages))"""


def landed(feed: TableSchema) -> str:
    text_columns = ", ".join(
        f"nullif(object ->> '{field.header}', '') AS {field.name}"
        for field in feed.fields
    )
    return f"SELECT msg_offset, sent_at, {text_columns} FROM ({inspect_messages_sql(feed)}) WHERE reason IS NULL"


def utc_date_sql(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


CLEAN_POLICIES = clean_policies("FROM policies")
RATED_POLICIES = rating_sql(CLEAN_POLICIES)
CLEAN_CLAIMS = clean_claims("FROM branch_claims")
VALID_CLAIMS = f"SELECT {CLAIM_COLUMNS} FROM ({CLEAN_CLAIMS}) WHERE customer_id IN (SELECT id FROM policies)"

PREMIUMS = (
    f"SELECT id, base_premium, final_premium, premium_status FROM ({RATED_POLICIES})"
)
CLAIM_TOTALS = claim_totals_sql(CLEAN_CLAIMS, "FROM policies")
RISK_SCORES = f"SELECT id, risk_score, risk_level FROM ({RATED_POLICIES})"

POLICY_MESSAGES = cast_columns_sql(landed(POLICY), POLICY, "msg_offset, sent_at")
CLAIM_MESSAGES = cast_columns_sql(landed(CLAIM), CLAIM, "msg_offset, sent_at")
ALL_MESSAGES = f"{inspect_messages_sql(POLICY)} UNION ALL {inspect_messages_sql(CLAIM)}"
RATED_MESSAGES = rating_sql(f"FROM ({POLICY_MESSAGES}) WHERE {COMPLETE_POLICY}")
TOPIC_CLAIMS = clean_claims(CLAIM_MESSAGES, "msg_offset")
