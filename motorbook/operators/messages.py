"""Serialize, validate and parse messages in batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    decode,
    format_string,
    from_json,
    get,
    is_valid_utf8,
    isnull,
    lit,
    map_entries,
    raise_error,
    size,
    struct,
    when,
)

from motorbook.functions.columns import array_literal, evaluate_once
from motorbook.functions.json_text import (
    decode_object,
    encode_object,
    is_single_json_object,
    get_extra_keys,
    wire_text,
)
from motorbook.functions.rating import STANDARD_TARIFF, Tariff
from motorbook.functions.values import empty_to_null, normalise_text
from motorbook.operators.conform import drop_incomplete, parse_fields
from motorbook.operators.policies import with_rating
from motorbook.operators.survivors import first_per_key
from motorbook.schemas import CLAIM, POLICY, PREMIUM, RISK, TableSchema

ENVELOPE_COLUMNS = ("msg_offset", "sent_at")

# Order messages by event time (the sender's clock), breaking ties by offset.
EVENT_TIME_ORDER = ("sent_at", "msg_offset")


def encode_rows(
    df: DataFrame, schema: TableSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """Serialize each typed row to a JSON ``payload``."""
    record = struct(
        *[wire_text(col(field.name)).alias(field.header) for field in schema.fields]
    )
    return df.select(*keep, encode_object(record).alias("payload"))


def validate_messages(
    messages: DataFrame, schema: TableSchema, strict: bool = False
) -> DataFrame:
    """Add the decoded ``record`` and a rejection ``reason`` to each message.

    The reason is ``empty``, ``not_utf8``, ``not_object``, ``unknown_key`` (closed schemas only), or
    null for a valid message. With ``strict``, an invalid message fails the job.
    """
    text = col("payload").cast("string")
    record = col("record")
    reason = (
        when(text.isNull() | (text == ""), "empty")
        .when(~is_valid_utf8(text), "not_utf8")
        .when(~is_single_json_object(text, record), "not_object")
    )
    if schema.closed:
        reason = reason.when(
            size(get_extra_keys(text, record, schema.headers)) > 0, "unknown_key"
        )
    if strict:
        error_message = format_string("message %d can't land: %s", "msg_offset", reason)
        reason = when(reason.isNotNull(), raise_error(error_message).cast("string"))
    return messages.withColumn(
        "record", evaluate_once(decode_object(text, schema.headers))
    ).withColumn("reason", evaluate_once(reason))


def select_accepted_messages(validated: DataFrame, schema: TableSchema) -> DataFrame:
    """Return valid messages with their fields as strings. Missing and blank fields are null."""
    fields = [
        empty_to_null(col(f"record.{header}")).alias(header)
        for header in schema.headers
    ]
    return validated.filter(isnull("reason")).select(*ENVELOPE_COLUMNS, *fields)


def select_rejected_messages(validated: DataFrame, schema: TableSchema) -> DataFrame:
    """Return invalid messages with their rejection reason and raw payload."""
    extra_keys = get_extra_keys(
        col("payload").cast("string"), col("record"), schema.headers
    )
    unknown_keys = when(col("reason") == "unknown_key", extra_keys).otherwise(
        array_literal([])
    )
    return validated.filter(col("reason").isNotNull()).select(
        lit(schema.name).alias("topic"),
        *ENVELOPE_COLUMNS,
        "payload",
        "reason",
        unknown_keys.alias("unknown_keys"),
    )


def repair_dead_letters(
    dead_letters: DataFrame, schema: TableSchema, fallback_charset: str = "ISO-8859-1"
) -> DataFrame:
    """Return valid messages for the dead letters that can be repaired without imputing values.

    Non-UTF-8 payloads are decoded with ``fallback_charset``. Each column takes the first non-empty
    value whose key matches its name, ignoring case and spacing; other keys are dropped. Payloads
    that still aren't a single JSON object are excluded.
    """
    text = col("payload").cast("string")
    transcoded = when(is_valid_utf8(text), text).otherwise(
        decode("payload", fallback_charset)
    )
    validated = validate_messages(
        dead_letters.withColumn("payload", transcoded.cast("binary")),
        replace(schema, closed=False),
    )
    entries = map_entries(from_json(text, "map<string,string>"))

    def extract_field(name: str) -> Column:
        matches = F.filter(
            "entries",
            lambda entry: (normalise_text(entry["key"]) == name)
            & (entry["value"] != ""),
        )
        return get(matches, 0)["value"].alias(name)

    repairable = validated.filter(isnull("reason")).withColumn(
        "entries", evaluate_once(entries)
    )
    return encode_rows(
        repairable.select(*ENVELOPE_COLUMNS, *map(extract_field, schema.names)),
        schema,
        keep=ENVELOPE_COLUMNS,
    )


def parse_messages(messages: DataFrame, schema: TableSchema) -> DataFrame:
    """Return valid messages with their fields parsed to the schema's types."""
    accepted = (
        validate_messages(messages, schema)
        .filter(isnull("reason"))
        .select(*ENVELOPE_COLUMNS, "record.*")
    )
    return parse_fields(accepted, schema, keep=ENVELOPE_COLUMNS)


def rate_messages(messages: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Compute the premium and risk score for each complete policy message independently."""
    complete = drop_incomplete(parse_messages(messages, POLICY), POLICY)
    return with_rating(complete, tariff).select(
        *ENVELOPE_COLUMNS, *PREMIUM.names, *RISK.value_names
    )


def deduplicate_claim_messages(messages: DataFrame) -> DataFrame:
    """Keep the lowest-offset message per claim id, then drop incomplete claims. Batch only.

    ``streaming.claims`` produces the same rows incrementally.
    """
    deduplicated = first_per_key(
        parse_messages(messages, CLAIM), [CLAIM.key], ["msg_offset"]
    )
    return drop_incomplete(deduplicated, CLAIM).select(*CLAIM.names, *ENVELOPE_COLUMNS)
