"""Rate policy messages as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from motorbook.errors import require_settings
from motorbook.functions.rating import STANDARD_TARIFF, Tariff
from motorbook.operators.messages import rate_messages
from motorbook.operators.survivors import latest_per_key
from motorbook.schemas import RISK
from motorbook.sources.divided import PartitionedTable, partition_by_hash
from motorbook.sources.store import Store
from motorbook.sources.topics import Topic
from motorbook.streaming.runner import (
    build_file_sink_writer,
    run_available_now,
    run_into_store,
)

CURRENT_RISK = PartitionedTable(
    "current_risk",
    f"{RISK.schema}, updated_at timestamp, msg_offset bigint",
    partition_by_hash("id"),
)


def rate_policies(
    topic: Topic, output_path: str, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Append each new complete policy message to a table with its price and score; return the table."""
    require_settings(folder=output_path)
    rated_df = rate_messages(topic.stream(), tariff)
    run_available_now(topic.spark, build_file_sink_writer(rated_df, output_path))
    return topic.spark.read.schema(rated_df.schema).parquet(output_path)


def upsert_current_risk(
    topic: Topic,
    store: Store,
    opening: DataFrame | None = None,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Upsert new amendments into a risk table initialized from ``opening``, and return the table.

    The latest amendment by send time is kept, so a late arrival never overwrites a newer record.
    """
    if opening is not None and not store.snapshot().has(CURRENT_RISK):
        with store.change() as txn:
            CURRENT_RISK.write(
                txn,
                opening.withColumns({"updated_at": lit(None), "msg_offset": lit(None)}),
            )
    amendments_df = rate_messages(topic.stream(), tariff).select(
        *RISK.names, col("sent_at").alias("updated_at"), "msg_offset"
    )
    deduplicate = partial(
        latest_per_key, keys=["id"], order=["updated_at", "msg_offset"]
    )
    run_into_store(
        store,
        "risk",
        amendments_df,
        lambda batch_df, txn: CURRENT_RISK.merge(txn, batch_df, deduplicate),
    )
    return store.read(CURRENT_RISK)
