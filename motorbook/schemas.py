"""Schemas of the two input feeds and the three result tables."""

from __future__ import annotations

from dataclasses import dataclass

MONEY = "decimal(12,2)"
PRICE = "decimal(14,2)"
TOTAL = "decimal(22,2)"

MESSAGE_SCHEMA = "msg_offset bigint, sent_at timestamp, payload binary"
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

# Branch offices in priority order. If several file the same claim, the first listed takes precedence.
BRANCHES = ("Chennai", "Bangalore", "Hyderabad", "Mumbai")


@dataclass(frozen=True)
class Field:
    """A column definition. ``header`` is its exact name in CSV files, JSON messages and the database."""

    header: str
    type: str
    required: bool = False

    @property
    def name(self) -> str:
        """The column name used in DataFrames."""
        return self.header.lower()


@dataclass(frozen=True)
class TableSchema:
    """A table's column definitions, with the key column first.

    ``amount`` is the column summed for control totals. A ``closed`` schema rejects uploads and
    messages with extra columns; an open schema ignores those columns.
    """

    name: str
    fields: tuple[Field, ...]
    amount: str
    closed: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_names(self) -> list[str]:
        return self.names[1:]

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def required_names(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def required_headers(self) -> list[str]:
        return [field.header for field in self.fields if field.required]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{header} string" for header in self.headers)


POLICY = TableSchema(
    "policy",
    (
        Field("id", "bigint", required=True),
        Field("Gender", "string"),
        Field("Age", "int", required=True),
        Field("Driving_License", "int"),
        Field("Region_Code", "double"),
        Field("Previously_Insured", "int", required=True),
        Field("Vehicle_Age", "string", required=True),
        Field("Vehicle_Damage", "string", required=True),
        Field("Annual_Premium", MONEY, required=True),
        Field("Policy_Sales_Channel", "double"),
        Field("Vintage", "int"),
        Field("Response", "int"),
    ),
    amount="annual_premium",
)

CLAIM = TableSchema(
    "claims",
    (
        Field("claim_id", "string", required=True),
        Field("customer_id", "bigint", required=True),
        Field("claim_amount", MONEY, required=True),
        Field("claim_date", "date", required=True),
        Field("claim_status", "string", required=True),
        Field("branch", "string", required=True),
    ),
    amount="claim_amount",
    closed=True,
)

PREMIUM = TableSchema(
    "premium",
    (
        Field("id", "bigint", required=True),
        Field("Base_Premium", MONEY, required=True),
        Field("Final_Premium", PRICE, required=True),
        Field("Premium_Status", "string", required=True),
    ),
    amount="final_premium",
)

CLAIM_TOTAL = TableSchema(
    "claims",
    (
        Field("customer_id", "bigint", required=True),
        Field("Total_Claim_Amount", TOTAL, required=True),
    ),
    amount="total_claim_amount",
)

RISK = TableSchema(
    "risk",
    (
        Field("id", "bigint", required=True),
        Field("Risk_Score", "int", required=True),
        Field("Risk_Level", "string", required=True),
    ),
    amount="risk_score",
)

FEEDS = (POLICY, CLAIM)

# Result tables in load order.
RESULTS = (PREMIUM, CLAIM_TOTAL, RISK)
