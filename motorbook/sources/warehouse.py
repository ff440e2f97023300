"""The insurer's data as a directory of Parquet tables, each stored as ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorbook.errors import require_columns
from motorbook.schemas import CLAIM, LINE_SCHEMA, MESSAGE_SCHEMA, POLICY, TableSchema
from motorbook.sources.topics import FolderTopic

_TABLE_PREFIX = {POLICY: "policy", CLAIM: "claim"}


class Warehouse:
    """Read-only access to the raw tables, each with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, schema: str, **options: bool) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table_name), **options)

    def as_stored(self, table_name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(self._path(table_name))

    def policies(self) -> DataFrame:
        """Read the policies, typed but not cleaned. Raises if a required column is missing."""
        require_columns(self.as_stored("policies"), POLICY.required_names)
        return self._read("policies", POLICY.schema)

    def claims(self) -> DataFrame:
        """Read the branch claims, typed but not cleaned. ``source_rank`` identifies the source file.

        Raises if a required column is missing.
        """
        require_columns(
            self.as_stored("branch_claims"), [*CLAIM.required_names, "source_rank"]
        )
        return self._read("branch_claims", f"{CLAIM.schema}, source_rank int")

    def upload_lines(self, feed: TableSchema) -> DataFrame:
        """Read the feed's uploaded CSV files, one row per line."""
        return self._read(f"{_TABLE_PREFIX[feed]}_csv_lines", LINE_SCHEMA)

    def messages(self, feed: TableSchema) -> DataFrame:
        """Read the feed's topic as a batch DataFrame."""
        return self._read(
            f"{_TABLE_PREFIX[feed]}_messages", MESSAGE_SCHEMA, recursiveFileLookup=True
        )

    def topic(self, feed: TableSchema) -> FolderTopic:
        """Return the feed's topic for streaming reads."""
        return FolderTopic(self.spark, self._path(f"{_TABLE_PREFIX[feed]}_messages"))

    def topics(self) -> dict[TableSchema, FolderTopic]:
        return {feed: self.topic(feed) for feed in _TABLE_PREFIX}

    def served(self, table_schema: TableSchema) -> DataFrame:
        """Read a serving table as of the most recent load."""
        return self._read(f"served_{table_schema.name}", table_schema.schema)
