"""Promote uploads from the raw zone to the processed zone as they arrive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from motorbook.files import Files
from motorbook.functions.columns import money_sum, coalesce_zero
from motorbook.operators.uploads import Uploads
from motorbook.schemas import TOTAL, TableSchema
from motorbook.sources.store import Change, Store, Table
from motorbook.sources.upload_files import UploadFolder, number_lines
from motorbook.sources.zones import VERDICTS, Zones, rows_table
from motorbook.streaming.runner import run_into_store

log = logging.getLogger(__name__)

_PENDING_MOVES = Table("to_move", "file_name string, accepted boolean")


def promote(spark: SparkSession, zones: Zones, feed: TableSchema) -> int:
    """Store each new upload's typed rows and validation result, then move it out of the raw zone.

    Accepted files are archived and the rest go to the rejected zone; ``VERDICTS`` records the reason.
    Files are moved only after their rows and the stream's checkpoint are committed, and a restart
    completes any pending moves. Files are tracked by name, so a corrected file needs a new name.
    Returns the number of files moved.
    """
    if not Files(spark).exists(zones.raw(feed)):
        return 0
    raw_folder = UploadFolder(spark, zones.raw(feed))
    store = Store(spark, zones.processed(feed))

    def process_batch(batch_df: DataFrame, txn: Change) -> None:
        uploads = Uploads(number_lines(batch_df), feed)
        txn.append(rows_table(feed), uploads.rows())
        txn.append(_PENDING_MOVES, txn.append(VERDICTS, uploads.verdicts()))

    run_into_store(store, "uploads", raw_folder.stream(), process_batch)
    with store.change() as txn:
        moved_count = raw_folder.move(
            txn.read(_PENDING_MOVES), zones.archive(feed), zones.rejected(feed)
        )
        txn.clear(_PENDING_MOVES)
    if remaining_count := Files(spark).count(raw_folder.path, "[^_.]*"):
        log.warning(
            "%d entries stay in %s: they are empty, reuse a name, or have just arrived",
            remaining_count,
            raw_folder.path,
        )
    return moved_count


def build_promotion_report(
    spark: SparkSession, zones: Zones, feed: TableSchema
) -> DataFrame:
    """Return each file's promotion outcome, with the count and control total of its stored rows."""
    snapshot = Store(spark, zones.processed(feed)).snapshot()
    totals_df = (
        snapshot.read(rows_table(feed))
        .groupBy("file_name")
        .agg(count("*").alias("rows"), money_sum(feed.amount).alias("total"))
    )
    return (
        snapshot.read(VERDICTS)
        .join(totals_df, "file_name", "left")
        .select(
            "feed",
            "file_name",
            when(col("accepted"), "processed").otherwise("rejected").alias("outcome"),
            coalesce_zero("rows").alias("processed_rows"),
            coalesce_zero("total", TOTAL).alias("control_total"),
        )
    )
