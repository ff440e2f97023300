"""Builders for the empty and edge-case test warehouses.

All data is synthetic, including the deliberately corrupted lines and payloads.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from motorbook.schemas import (
    BRANCHES,
    CLAIM,
    CLAIM_TOTAL,
    POLICY,
    PREMIUM,
    RISK,
    TableSchema,
)

_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (12, 14, 22)
    },
}
_LINES = [
    ("file_name", pa.string()),
    ("line_no", pa.int64()),
    ("line_text", pa.string()),
]
_MESSAGES = [
    ("msg_offset", pa.int64()),
    ("sent_at", pa.timestamp("us", "UTC")),
    ("payload", pa.binary()),
]


def _columns(schema: TableSchema) -> list[tuple[str, pa.DataType]]:
    return [(field.name, _TYPES[field.type]) for field in schema.fields]


SCHEMAS = {
    "policies": _columns(POLICY),
    "branch_claims": [*_columns(CLAIM), ("source_rank", pa.int32())],
    "policy_csv_lines": _LINES,
    "claim_csv_lines": _LINES,
    "policy_messages": _MESSAGES,
    "claim_messages": _MESSAGES,
    "served_premium": _columns(PREMIUM),
    "served_claims": _columns(CLAIM_TOTAL),
    "served_risk": _columns(RISK),
}


def write_warehouse(
    warehouse_dir: Path, files_per_table: int = 1, **tables: list[tuple]
) -> str:
    """Write all nine tables as Parquet, leaving unspecified tables empty."""
    for name, columns in SCHEMAS.items():
        schema, path = pa.schema(columns), warehouse_dir / f"{name}.parquet"
        path.mkdir(parents=True)
        for part in range(files_per_table):
            rows = [
                dict(zip(schema.names, row))
                for row in tables.get(name, [])[part::files_per_table]
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), path / f"part-{part}.parquet"
            )
    return str(warehouse_dir)


HOT_CUSTOMER_ID = 7
_EDGE_CASE_IDS = [None, 0, -1, -5, 2**31, 2**53 + 1, 2**53 + 2, 2**63 - 1, -(2**63)]
_EDGE_CASE_TEXT = [
    None,
    "",
    " ",
    '"',
    '""',
    'a,"b"',
    "back\\",
    '\\"',
    "#x",
    "null",
    "\t",
    "\0",
    "a\0b",
    "Ｙ",
    "\U0001f697",
]
_LINE_BREAKS = ["a\nb", "a\r\nb", "\r", "end\n"]
_EDGE_CASE_AMOUNTS = [
    None,
    *map(
        Decimal,
        ["0", "-0.01", "-20660.50", "20660.50", "9999999999.99", "-9999999999.99"],
    ),
]
_EDGE_CASE_CODES = [None, float("nan"), float("inf"), -float("inf"), 1e21, 1e-7]
_EDGE_CASE_DATES = [
    None,
    date(1, 1, 1),
    date(1582, 10, 10),
    date(1969, 12, 31),
    date(2099, 12, 31),
    date(9999, 12, 31),
]
_DIRTY_VALUES = [
    *[
        "",
        " ",
        "N/A",
        "NaN",
        "Infinity",
        "28.0",
        "1,200.00",
        "1e3",
        ".5",
        "5.",
        "+7",
        " 007 ",
        "\t7",
        "٣",
        "--1",
    ],
    *[
        "2147483648",
        "9223372036854775808",
        "9" * 400,
        "0.005",
        "-0.005",
        "9999999999.995",
        "0." + "4" * 50,
    ],
    *[
        "05/01/2024",
        "2024-02-30",
        "2024-2-3",
        " 2024-02-29 ",
        "0000-01-01",
        "2024-01-01T00:00",
    ],
]
_BAD_PAYLOADS = [
    *[
        None,
        b"",
        b" ",
        b"null",
        b"[]",
        b'"ping"',
        b"7",
        b"{}",
        b" {} \n",
        b"{} {}",
        b"{},{}",
        b"{} junk",
    ],
    b"{'id': '1'}",
    *[
        b'{"id": NaN}',
        b'{"id": "1",}',
        b'{"id": "\\x"}',
        b'{"id": "a\nb"}',
        b'{"id": 01}',
        b"\xef\xbb\xbf{}",
    ],
    *[
        b'{"id": "\xe9"}',
        b'{"id": "\xed\xa0\x80"}',
        b"{}]}",
        b'{}],"items":[{}',
        b'{"z": "", "B": "", "z": ""}',
    ],
]


class _SkewedDataGenerator(random.Random):
    """Generate mostly typical rows, with one customer ID and one claim ID each in about a third of them."""

    def mostly(
        self, default: object, alternatives: list, probability: float = 0.04
    ) -> object:
        return self.choice(alternatives) if self.random() < probability else default

    def customer(self) -> int | None:
        return self.mostly(
            self.mostly(self.randrange(1200), [HOT_CUSTOMER_ID], 0.35), _EDGE_CASE_IDS
        )

    def text(self, *choices: str) -> str | None:
        return self.mostly(self.choice(choices), _EDGE_CASE_TEXT + _LINE_BREAKS)

    def policy(self) -> tuple:
        premium = self.choice(
            [5_000_000, 6_000_000, 5_714_286, self.randrange(9_000_000)]
        )
        return (
            self.customer(),
            self.text("Male", "Female"),
            self.mostly(
                self.choice([25, 55, 56, 60, 61, 65, 66]), [None, -1, 2**31 - 1]
            ),
            self.mostly(1, [None, 0]),
            self.mostly(float(self.randrange(4)), _EDGE_CASE_CODES, 0.2),
            self.mostly(self.randrange(2), [None, 9]),
            self.text(
                "> 2 Years",
                "> 2 Years",
                "1-2 Year",
                ">\u00a02\u3000YEARS",
                "> 2 Years\u200b",
            ),
            self.text("Yes", "Yes", "No", "yes\u0085", "Yeſ"),
            self.mostly(Decimal(premium).scaleb(-2), _EDGE_CASE_AMOUNTS),
            self.mostly(float(self.randrange(3)), _EDGE_CASE_CODES),
            self.mostly(100, [None, -(2**31)]),
            self.mostly(self.randrange(2), [None, 5]),
        )

    def claim(self, ids: int = 2500) -> tuple:
        amount = self.choice(
            [100_000, 2_500_000, 25_000_000, self.randrange(-100_000, 3_000_000)]
        )
        claim_date = date(2023, 1, 1) + timedelta(
            self.choice([0, 7, 15, 365, 366, 425, self.randrange(600)])
        )
        return (
            self.text("HOT", f"C{self.randrange(ids)}", f"C{self.randrange(ids)}"),
            self.customer(),
            self.mostly(Decimal(amount).scaleb(-2), _EDGE_CASE_AMOUNTS),
            self.mostly(claim_date, _EDGE_CASE_DATES),
            self.text("Approved", "Rejected", "Pending", "approved"),
            self.text(*BRANCHES),
        )

    def record(self, schema: TableSchema) -> dict[str, str]:
        row = self.policy() if schema is POLICY else self.claim(ids=3500)
        string_values = ("" if value is None else str(value) for value in row)
        return {
            name: self.mostly(value, _DIRTY_VALUES, 0.02)
            for name, value in zip(schema.headers, string_values)
        }

    def lines(self, schema: TableSchema) -> list[tuple]:
        expected_header = schema.headers
        file_specs = {
            "a.csv": (expected_header, 500),
            "b +50% [new] {x}.csv": (expected_header[::-1], 150),
            "B=1.csv": (expected_header, 150),
            "extra.csv": ([*expected_header, 'note, "free"', ""], 40),
            "short.csv": (expected_header[:-2], 40),
            "upper.csv": ([name.upper() for name in expected_header], 20),
            **dict.fromkeys(["bare.csv", "", "_north/é:1.csv"], (expected_header, 0)),
            **{f"single{i}.csv": (expected_header, 2) for i in range(6)},
        }
        rows = [("blank.csv", 1, ""), ("blank.csv", 2, "1,2")]
        for name, (header, row_count) in file_specs.items():
            csv_lines = [self._line(header)]
            for _ in range(row_count):
                record = self.record(schema)
                fields = [
                    record.get(column, "x").replace("\n", " ").replace("\r", " ")
                    for column in header
                ]
                fields = self.mostly(fields, [fields[:2], [*fields, "more"], header])
                csv_lines.append(
                    self.mostly(self._line(fields), ["", "   ", ",", "\t"], 0.02)
                )
            first_line_no = self.choice([-3, 0, 1, 90])
            rows += [
                (name, first_line_no + 2 * index, line)
                for index, line in enumerate(csv_lines)
            ]
        return self.sample(rows, len(rows))

    def _line(self, fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(fields)
        return buffer.getvalue()

    def messages(self, schema: TableSchema) -> list[tuple]:
        payloads = list(_BAD_PAYLOADS)
        edge_case_fields = [
            {"note": "x"},
            {"Branch": "x"},
            {schema.headers[1]: None},
            {schema.headers[2]: 61},
        ]
        for _ in range(1800):
            record = self.record(schema)
            record.update(self.mostly({}, edge_case_fields))
            record.pop(self.mostly(None, schema.headers), None)
            payloads.append(
                json.dumps(record, ensure_ascii=self.random() < 0.5).encode()
            )
        self.shuffle(payloads)

        now = datetime(2024, 1, 31, 23, 59, 55, tzinfo=timezone.utc)
        rows = []
        for index, payload in enumerate(payloads):
            now += timedelta(seconds=self.choice([0, 3, 10, 10, 10.000001, 60]))
            if self.random() < 0.05:
                now = (now + timedelta(days=1)).replace(
                    hour=23, minute=59, second=50, microsecond=0
                )
            lateness = timedelta(
                seconds=self.mostly(
                    0, [5, 55, 60, 3600, 86_400, 604_800, 3_000_000], 0.1
                )
            )
            rows.append((3 * index - 10, now - lateness, payload))
        return self.sample(rows, len(rows))


def write_edge_case_warehouse(warehouse_dir: Path, seed: int = 1) -> str:
    """Write a warehouse with hot keys, ties, boundary values, extreme numbers and dates, and malformed text."""
    generator = _SkewedDataGenerator(seed)
    fleet_policy = (
        HOT_CUSTOMER_ID,
        "",
        -2,
        1,
        1.0,
        0,
        "> 2 Years",
        "Yes",
        Decimal("900000.00"),
        1.0,
        1,
        0,
    )
    policies = [fleet_policy, *(generator.policy() for _ in range(2400))]
    claims = [
        (*generator.claim(), generator.mostly(generator.randrange(4), [-1, 10]))
        for _ in range(3000)
    ]
    served_ids = [*range(0, 1500, 2), *filter(None, _EDGE_CASE_IDS)]
    premiums = [None, Decimal(0), Decimal("-5"), Decimal("50000"), Decimal("60000")]
    return write_warehouse(
        warehouse_dir,
        files_per_table=3,
        policies=policies + policies[:200] + [fleet_policy] * 300,
        branch_claims=claims
        + claims[:200]
        + [(*claim[:-1], 2) for claim in claims[200:400]],
        policy_csv_lines=generator.lines(POLICY),
        claim_csv_lines=generator.lines(CLAIM),
        policy_messages=generator.messages(POLICY),
        claim_messages=generator.messages(CLAIM),
        served_premium=[
            (
                key,
                Decimal("50000"),
                generator.choice(premiums),
                generator.text("Normal"),
            )
            for key in served_ids
        ],
        served_claims=[
            (key, generator.choice([None, Decimal("1000"), Decimal("1e19")]))
            for key in served_ids
        ],
        served_risk=[
            (
                key,
                generator.choice([None, 0, 25, -(2**31)]),
                generator.text("Low", "absent"),
            )
            for key in served_ids
        ],
    )
