"""Replay a message backlog with rate limiting, and redrive repaired dead letters."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from motorbook.errors import require_settings
from motorbook.files import Files
from motorbook.operators.messages import repair_dead_letters
from motorbook.operators.pacing import Batches, Pace
from motorbook.schemas import TableSchema
from motorbook.sources.topics import Topic
from motorbook.streaming.landing import DEAD_LETTER_SCHEMA
from motorbook.streaming.runner import run_available_now, build_foreach_batch_writer


def replay(
    source: Topic, target: Topic, checkpoint_path: str, rate_limit: Pace
) -> None:
    """Forward new messages unchanged and in order at ``rate_limit``, regardless of the source's batch sizes.

    Each forwarded batch gets a marker in ``checkpoint_path``, and a restart with the same rate limit resumes
    after the last marker. A batch sent but not yet marked is skipped by a folder topic, but duplicated on Kafka.
    """
    require_settings(progress=checkpoint_path)
    files = Files(source.spark)

    def forward_backlog(backlog_df: DataFrame, batch_key: str) -> None:
        def get_marker_path(batch_index: int) -> str:
            return f"{checkpoint_path}/forwarded/{batch_key}-{rate_limit.messages}/{batch_index}"

        batches = Batches(backlog_df, ["msg_offset"], rate_limit)
        publish_batch = target.prepare(batches, f"{batch_key}-{rate_limit.messages}")
        for batch_index in rate_limit.turns(
            batches.numbers[files.sequence_length(get_marker_path) :]
        ):
            publish_batch(batch_index)
            files.create(get_marker_path(batch_index))

    _forward_with_batch_ids(
        source.stream(in_order=True), checkpoint_path, forward_backlog
    )


def redrive(dead_letter_path: str, feed: TableSchema, target: Topic) -> None:
    """Republish a feed's new repairable dead letters with new offsets and their original timestamps.

    Because the offsets are new, ``target`` may be the original topic. ``dead_letter_path`` points to a
    dead-letter table or a landing folder's quarantine. The original records are not deleted.
    """
    require_settings(dead_letters=dead_letter_path)
    dead_letters_df = target.spark.readStream.schema(DEAD_LETTER_SCHEMA).parquet(
        dead_letter_path, recursiveFileLookup=True
    )
    repaired_df = repair_dead_letters(
        dead_letters_df.filter(col("topic") == feed.name), feed
    )

    def send_batch(batch_df: DataFrame, batch_key: str) -> None:
        ordered_batches = Batches(
            batch_df.withColumnRenamed("msg_offset", "original"),
            ["original"],
            Pace(sys.maxsize),
        )
        target.prepare(ordered_batches, batch_key)(0)

    _forward_with_batch_ids(
        repaired_df, f"{dead_letter_path}/_redriven/{feed.name}", send_batch
    )


def _forward_with_batch_ids(
    messages_df: DataFrame,
    checkpoint_path: str,
    send_batch: Callable[[DataFrame, str], object],
) -> None:
    producer_id = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint_path).hex
    run_available_now(
        messages_df.sparkSession,
        build_foreach_batch_writer(
            messages_df,
            checkpoint_path,
            lambda batch_df, batch_id: send_batch(
                batch_df, f"{producer_id}-{batch_id}"
            ),
        ),
    )
