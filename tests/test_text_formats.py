"""Test value, CSV and JSON parsing against the Python standard library. All corrupt inputs are synthetic."""

import csv
import io
import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, now

from motorbook.functions.csv_text import split_fields
from motorbook.functions.values import parse_value
from motorbook.operators.messages import (
    encode_rows,
    validate_messages,
    select_accepted_messages,
    parse_messages,
)
from motorbook.schemas import CLAIM, POLICY
from tests.builders import (
    claim,
    claims,
    messages,
    encode_payload,
    policy,
    collect_sorted_rows,
    table,
)


def evaluate_expression(spark, expression_fn, texts):
    df = table(spark, enumerate(texts), "place int, text string").withColumn(
        "value", expression_fn(col("text"))
    )
    return [value for _, value in collect_sorted_rows(df, "place", "value")]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "int",
            {" +007 ": 7, "-2147483648": -(2**31)},
            ["28.0", "2147483648", "\t7", "7\n", "٣", "1e3", "- 1"],
        ),
        (
            "bigint",
            {"2147483648": 2**31, "0" * 40 + "1": 1},
            ["9223372036854775808", "0x10", "1L"],
        ),
        (
            "double",
            {"28": 28.0, "-0.5 ": -0.5},
            ["NaN", "Infinity", ".5", "5.", "1d", "9" * 400],
        ),
        (
            "decimal(12,2)",
            {"0.005": Decimal("0.01"), "-1.005": Decimal("-1.01")},
            ["1,200.00", "9999999999.995"],
        ),
        (
            "date",
            {" 2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-3", "05/01/2024", "2024-01-01 10:00"],
        ),
    ],
)
def test_parse_value_accepts_only_standard_formats(
    spark, data_type, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, "", " ", None])
    assert evaluate_expression(
        spark, lambda text: parse_value(text, data_type), expected
    ) == list(expected.values())


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('a,"\\ é', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    records.append(['a long, "quoted" note ' * 5000, ""])
    buffer = io.StringIO()
    for record in records:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(record)
    assert (
        evaluate_expression(spark, split_fields, buffer.getvalue().splitlines())
        == records
    )


def get_expected_reject_reason(payload, layout):
    def reject_constant(constant):
        raise json.JSONDecodeError("not standard", constant, 0)

    try:
        record = json.loads(payload.decode(), parse_constant=reject_constant)
    except UnicodeDecodeError:
        return "not_utf8"
    except json.JSONDecodeError:
        return "not_object" if payload else "empty"
    if not isinstance(record, dict):
        return "not_object"
    return (
        "unknown_key" if layout.closed and record.keys() - set(layout.headers) else None
    )


@pytest.mark.parametrize("layout", [POLICY, CLAIM], ids=lambda layout: layout.name)
def test_validation_matches_strict_json_parser_on_fuzzed_payloads(spark, layout):
    rng = random.Random(3)
    seed_payloads = [
        encode_payload(policy(1)),
        encode_payload(claim("a}:b")),
        b"{}",
        b'{"id": {"a": [1, {}]}, "branch": [null, -1.5e3]}',
    ]
    fuzz_tokens = [
        b"",
        b"NaN",
        b"{}",
        b",0]",
        b"//",
        *(bytes([code]) for code in b"{}[],:\"'\\0 \n\x00\xff"),
    ]
    payloads = [*seed_payloads, b'{"_damaged": "x"}']
    for _ in range(4000):
        payload = rng.choice(seed_payloads)
        for _ in range(rng.randrange(1, 3)):
            position = rng.choice([0, len(payload), rng.randrange(len(payload) + 1)])
            payload = (
                payload[:position]
                + rng.choice(fuzz_tokens)
                + payload[position + rng.randrange(2) :]
            )
        payloads.append(payload)
    messages_df = messages(
        spark, *[(offset, 0, payload) for offset, payload in enumerate(payloads)]
    )
    reasons = {
        bytes(payload): reason
        for payload, reason in collect_sorted_rows(
            validate_messages(messages_df, layout), "payload", "reason"
        )
    }
    assert reasons == {
        payload: get_expected_reject_reason(payload, layout) for payload in payloads
    }


def test_accepts_messages_with_missing_blank_and_unquoted_values(spark):
    messages_df = messages(
        spark,
        (
            1,
            0,
            b'{"branch": " ", "customer_id": 7, "claim_id": "", "claim_date": null}',
        ),
    )
    assert collect_sorted_rows(
        select_accepted_messages(validate_messages(messages_df, CLAIM), CLAIM),
        *CLAIM.names
    ) == [(None, "7", None, None, None, " ")]


def test_rows_round_trip_through_message_serialization(spark):
    claims_df = claims(
        spark,
        claim("a", None, "-0.01"),
        claim('b"\\\n🚗', 2**63 - 1, None, claim_date=None),
    )
    messages_df = encode_rows(claims_df, CLAIM).withColumns(
        {"msg_offset": lit(0), "sent_at": now()}
    )
    assert collect_sorted_rows(
        parse_messages(messages_df, CLAIM), *CLAIM.names
    ) == collect_sorted_rows(claims_df, *CLAIM.names)
