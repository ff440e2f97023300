"""Data lake zones for uploads under a common root, and the tables stored in them."""

from __future__ import annotations

from dataclasses import dataclass

from motorbook.errors import require_settings
from motorbook.schemas import TableSchema
from motorbook.sources.store import Table

VERDICTS = Table(
    "verdicts",
    "feed string, file_name string, accepted boolean, missing_columns array<string>, unknown_columns array<string>",
)
VALIDATION = Table(
    "validation",
    f"{VERDICTS.schema}, records bigint, ragged_records bigint, incomplete_records bigint",
)


def rows_table(feed: TableSchema) -> Table:
    """Return the table of typed rows from a feed's accepted uploads, with source file and line number."""
    return Table(
        f"{feed.name}_rows", f"file_name string, line_no bigint, {feed.schema}"
    )


def records_table(feed: TableSchema) -> Table:
    """Return the table for all of a feed's uploads: the ``rows_table`` columns plus validation flags."""
    return Table(
        f"{feed.name}_records",
        f"{rows_table(feed).schema}, accepted boolean, is_ragged boolean",
    )


@dataclass(frozen=True)
class Zones:
    """Zone paths. Uploads arrive in ``raw`` and are moved to ``archive`` or ``rejected``."""

    root: str

    def __post_init__(self) -> None:
        require_settings(root=self.root)

    def raw(self, feed: TableSchema) -> str:
        return f"{self.root}/raw/{feed.name}"

    def landed(self, feed: TableSchema) -> str:
        """Return the landing path for topic messages written as raw CSV."""
        return f"{self.root}/landed/{feed.name}"

    def processed(self, feed: TableSchema) -> str:
        """Return the path for the typed rows of promoted uploads."""
        return f"{self.root}/processed/{feed.name}_rows"

    def result(self, table_schema: TableSchema) -> str:
        return f"{self.root}/processed/{table_schema.name}"

    def run(self, run_id: str) -> str:
        """Return the path for one full run's validation results and typed rows."""
        return f"{self.root}/processed/runs/{run_id}"

    def archive(self, feed: TableSchema) -> str:
        return f"{self.root}/archive/{feed.name}"

    def rejected(self, feed: TableSchema) -> str:
        return f"{self.root}/rejected/{feed.name}"

    def status(self, job_name: str) -> str:
        return f"{self.root}/status/{job_name}"
