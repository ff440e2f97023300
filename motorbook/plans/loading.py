"""Load job outputs into the serving tables."""

from __future__ import annotations

import logging

from motorbook.errors import require_settings
from motorbook.schemas import RESULTS, TableSchema
from motorbook.sources.csv_files import read_result
from motorbook.sources.serving import LoadReport, ServingStore

log = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """Raised when loading ``table`` fails. That table is unchanged, and the tables in ``loaded`` remain committed."""

    def __init__(self, table: str, loaded: dict[str, LoadReport]):
        super().__init__(
            f"loading {table} failed; already loaded: {', '.join(loaded) or 'nothing'}"
        )
        self.table = table
        self.loaded = loaded


def load_result(serving: ServingStore, schema: TableSchema, folder: str) -> LoadReport:
    """Atomically insert the rows from a result folder whose keys are not yet in the serving table."""
    require_settings(folder=folder)
    report = serving.insert_absent(schema, read_result(serving.spark, folder, schema))
    level = logging.INFO if report.rows_offered else logging.WARNING
    log.log(
        level,
        "%s offered %d rows, of which %d were inserted",
        folder,
        report.rows_offered,
        report.rows_inserted,
    )
    return report


def load_results(
    serving: ServingStore, premium: str, claims: str, risk: str
) -> dict[str, LoadReport]:
    """Load the three result folders sequentially, committing each table separately.

    Existing keys are skipped, so it is safe to retry after fixing the cause of a ``LoadError``.
    """
    require_settings(premium=premium, claims=claims, risk=risk)
    reports: dict[str, LoadReport] = {}
    for schema, folder in zip(RESULTS, (premium, claims, risk)):
        try:
            reports[schema.name] = load_result(serving, schema, folder)
        except Exception as error:
            raise LoadError(schema.name, reports) from error
    return reports
