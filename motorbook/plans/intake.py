"""Validate and read uploaded files before processing."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from motorbook.operators.uploads import Uploads
from motorbook.schemas import TableSchema
from motorbook.sources.store import Store
from motorbook.sources.zones import VALIDATION, VERDICTS

log = logging.getLogger(__name__)

_MAX_LOGGED_FILES = 20


def read_uploads(lines: DataFrame, feed: TableSchema, store: Store) -> DataFrame:
    """Return the typed rows from the accepted files.

    Rejected files and their validation errors are recorded in the store's ``verdicts`` table, and the
    first few are logged.
    """
    uploads = Uploads(lines, feed)
    with store.change() as txn:
        rejected_df = txn.append(VERDICTS, uploads.rejected()).drop("accepted")
    if rejected_count := rejected_df.count():
        log.warning(
            "rejected %d %s files; all are listed in %s",
            rejected_count,
            feed.name,
            store.path,
        )
        for row in rejected_df.orderBy("file_name").take(_MAX_LOGGED_FILES):
            log.warning(
                "rejected %s file %s: missing columns %s, unknown columns %s", *row
            )
    return uploads.rows()


def validate_uploads(feeds: Iterable[Uploads], store: Store) -> DataFrame:
    """Validate every file, append the results to the store's ``validation`` table, and return them."""
    with store.change() as txn:
        return txn.append(
            VALIDATION, reduce(DataFrame.union, (feed.validation() for feed in feeds))
        )
