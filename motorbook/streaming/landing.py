"""Write a topic's messages to a landing folder as raw CSV, and quarantine invalid messages."""

from __future__ import annotations

import logging
import uuid
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, isnotnull, when

from motorbook.errors import ConcurrentChangeError, require_settings
from motorbook.files import Files, escape_glob
from motorbook.operators.messages import (
    validate_messages,
    select_accepted_messages,
    select_rejected_messages,
)
from motorbook.schemas import MESSAGE_SCHEMA, TableSchema
from motorbook.sources.csv_files import LOSSLESS_DIALECT, WRITE_DIALECT, mark_as_written
from motorbook.sources.replacing import recover_folder_swap
from motorbook.sources.topics import Topic
from motorbook.streaming.runner import (
    build_file_sink_writer,
    run_available_now,
    run_until_idle,
    build_foreach_batch_writer,
)

log = logging.getLogger(__name__)

DEAD_LETTER_SCHEMA = (
    f"topic string, {MESSAGE_SCHEMA}, reason string, unknown_keys array<string>"
)


@dataclass(frozen=True)
class LandingReport:
    """Message counts for a single ingestion run."""

    consumed: int
    landed: int
    quarantined: int


def get_quarantine_path(landing_path: str) -> str:
    """Return the path that holds a landing folder's rejected messages."""
    return f"{landing_path.rstrip('/')}_quarantine"


def land(
    topic: Topic,
    feed: TableSchema,
    landing_path: str,
    strict: bool = False,
    silence_seconds: float | None = None,
    on_batch: Callable[[DataFrame], object] | None = None,
) -> LandingReport:
    """Append the topic's new messages to a folder of CSV files with headers, in the feed's column order.

    The first run starts at the earliest offset and later runs resume from the checkpoint, so each
    message is written exactly once. Invalid messages are quarantined; with ``strict`` they fail the
    run instead, and none of their batch is committed. By default a run processes the available
    backlog. With ``silence_seconds`` it continues until the topic has been idle for that long.
    ``on_batch`` is called with each batch's validation results after the batch is committed.
    """
    require_settings(landing=landing_path)
    spark = topic.spark
    files = Files(topic.spark)
    totals = Counter()
    # Only rejected messages need their raw payload again, so avoid caching the rest between the two writes.
    rejected_payload = when(isnotnull("reason"), col("payload"))
    messages_df = validate_messages(topic.stream(), feed, strict).withColumn(
        "payload", rejected_payload
    )
    recover_folder_swap(spark, landing_path)
    mark_as_written(spark, landing_path, feed)
    files.make_folder(get_quarantine_path(landing_path))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if files.exists(f"{landing_path}/batch_no={batch_id}"):
            return
        batch_df.persist()
        try:
            totals.update(_write_batch(batch_df, feed, landing_path, batch_id))
            if on_batch:
                on_batch(batch_df)
        finally:
            batch_df.unpersist()

    writer = build_foreach_batch_writer(
        messages_df, f"{landing_path}/_progress", process_batch
    )
    if silence_seconds is None:
        run_available_now(spark, writer)
    else:
        run_until_idle(spark, writer, silence_seconds, lambda: totals["consumed"])
    log.info(
        "consumed %d %s messages, of which %d can't land",
        totals["consumed"],
        feed.name,
        totals["refused"],
    )
    return LandingReport(
        totals["consumed"], totals["consumed"] - totals["refused"], totals["refused"]
    )


def _write_batch(
    validated_df: DataFrame, feed: TableSchema, landing_path: str, batch_id: int
) -> dict[str, int]:
    """Stage both outputs and rename them to the batch's partition. Accepted rows move last, committing the batch."""
    files = Files(validated_df.sparkSession)
    observation = Observation()
    staging_dir = f"_writing-{uuid.uuid4().hex}"
    partition_dir = f"batch_no={batch_id}"
    quarantine_path = get_quarantine_path(landing_path)
    observed_df = validated_df.observe(
        observation, count("*").alias("consumed"), count("reason").alias("refused")
    )
    select_accepted_messages(observed_df, feed).select(*feed.headers).write.options(
        **WRITE_DIALECT
    ).csv(f"{landing_path}/{staging_dir}")
    if observation.get["refused"] and not files.exists(
        f"{quarantine_path}/{partition_dir}"
    ):
        select_rejected_messages(validated_df, feed).write.parquet(
            f"{quarantine_path}/{staging_dir}"
        )
        files.move(
            f"{quarantine_path}/{staging_dir}", f"{quarantine_path}/{partition_dir}"
        )
    if not files.move(
        f"{landing_path}/{staging_dir}", f"{landing_path}/{partition_dir}"
    ):
        raise ConcurrentChangeError(f"another consumer is writing to {landing_path}")
    return observation.get


def read_landing_table(
    spark: SparkSession,
    landing_path: str,
    feed: TableSchema,
    with_batches: bool = False,
) -> DataFrame:
    """Read all rows in a landing folder as strings, optionally with the ``batch_no`` partition column."""
    recover_folder_swap(spark, landing_path)
    df = (
        spark.read.schema(f"{feed.text_schema}, batch_no bigint")
        .options(**LOSSLESS_DIALECT)
        .csv(escape_glob(landing_path))
    )
    return df if with_batches else df.drop("batch_no")


def write_dead_letters(topics: Mapping[TableSchema, Topic], output_path: str) -> None:
    """Append the rejected messages from several topics to a single dead-letter table."""
    require_settings(topics=topics, folder=output_path)
    feeds = sorted(topics, key=lambda feed: feed.name)
    dead_letters_df = reduce(
        DataFrame.union,
        [
            select_rejected_messages(
                validate_messages(topics[feed].stream(), feed), feed
            )
            for feed in feeds
        ],
    )
    run_available_now(
        dead_letters_df.sparkSession,
        build_file_sink_writer(dead_letters_df, output_path),
    )


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """Read a dead-letter table or a landing folder's quarantine."""
    return spark.read.schema(DEAD_LETTER_SCHEMA).parquet(path).drop("batch_no")
