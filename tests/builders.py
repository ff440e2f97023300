"""Helpers for building test rows, files and messages. All data is synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motorbook.schemas import CLAIM, MESSAGE_SCHEMA, POLICY

POLICY_HEADER = ",".join(POLICY.required_headers)
CLAIM_HEADER = ",".join(CLAIM.headers)
NEW_YEAR = datetime(2024, 1, 1, tzinfo=timezone.utc)


def table(spark: SparkSession, rows: Iterable[tuple | dict], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_columns = columns or df.columns
    return [
        tuple(row)
        for row in df.select(*selected_columns).orderBy(*selected_columns).collect()
    ]


def policy(key: int | None, **changes: object) -> dict:
    """Build a complete policy record whose default values trigger no rules."""
    defaults = {
        "age": 30,
        "previously_insured": 1,
        "vehicle_age": "1-2 Year",
        "vehicle_damage": "No",
    }
    return {"id": key, **defaults, "annual_premium": Decimal(1000), **changes}


def claim(
    key: str | None,
    customer_id: int | None = 1,
    amount: int | str | None = 100,
    **changes: object,
) -> dict:
    defaults = {
        "claim_date": date(2024, 1, 1),
        "claim_status": "Approved",
        "branch": "Chennai",
        "source_rank": 0,
    }
    claim_amount = None if amount is None else Decimal(amount)
    return {
        "claim_id": key,
        "customer_id": customer_id,
        "claim_amount": claim_amount,
        **defaults,
        **changes,
    }


def policies(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, rows, POLICY.schema)


def claims(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, rows, f"{CLAIM.schema}, source_rank int")


def encode_payload(row: dict) -> bytes:
    """Serialize a policy or claim as a JSON message payload."""
    schema = POLICY if "id" in row else CLAIM
    values = {field.header: row.get(field.name) for field in schema.fields}
    return json.dumps(
        {name: "" if value is None else str(value) for name, value in values.items()}
    ).encode()


def messages(
    spark: SparkSession, *records: tuple[int, float, dict | bytes | None]
) -> DataFrame:
    """Build a message DataFrame from (offset, seconds since ``NEW_YEAR``, row or raw bytes) tuples."""
    rows = [
        (
            offset,
            NEW_YEAR + timedelta(seconds=seconds),
            encode_payload(payload) if isinstance(payload, dict) else payload,
        )
        for offset, seconds, payload in records
    ]
    return table(spark, rows, MESSAGE_SCHEMA)


def write_lines(path: Path | str, *lines: str, ending: str = "\n") -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_bytes("".join(line + ending for line in lines).encode())
    return str(path)


def drop_last_checkpoint_commits(root_dir: Path) -> None:
    """Simulate a crash between writing a batch and committing it, for every checkpoint under ``root_dir``."""
    for commits_dir in root_dir.rglob("commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda entry: int(entry.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)
