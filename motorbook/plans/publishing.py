"""Publish CSV records as JSON messages, without cleaning or deduplication."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    map_from_arrays,
    monotonically_increasing_id,
    transform,
)

from motorbook.errors import require_locations
from motorbook.functions.columns import array_literal
from motorbook.functions.json_text import encode_object, wire_text
from motorbook.operators.conform import union_sources
from motorbook.operators.pacing import Batches, Pace
from motorbook.operators.uploads import DELIVERY_ORDER, Uploads
from motorbook.schemas import TableSchema
from motorbook.session import map_concurrently
from motorbook.sources.csv_files import MULTILINE_DIALECT, read_text
from motorbook.sources.topics import Topic
from motorbook.sources.upload_files import UploadFolder

log = logging.getLogger(__name__)


def publish(
    paths: Sequence[str],
    feed: TableSchema,
    topic: Topic,
    rate_limit: Pace | None = None,
    multiline: bool = False,
) -> int:
    """Publish the policy file or all branch claim files to one topic, and return the message count.

    Each path is a CSV file or a folder of CSV files. With ``multiline``, quoted values may contain line
    breaks, but files are not splittable and all files under one path must have the same header.
    """
    require_locations("location", paths)
    spark = topic.spark

    def read_payloads(path: str) -> DataFrame:
        if multiline:
            return _read_multiline_payloads(spark, path)
        return (
            UploadFolder(spark, path)
            .uploads(feed, numbered=rate_limit is not None)
            .payloads()
        )

    return _send(map_concurrently(spark, paths, read_payloads), topic, rate_limit)


def publish_lines(
    lines: DataFrame, feed: TableSchema, topic: Topic, rate_limit: Pace | None = None
) -> int:
    """Publish records from a DataFrame of CSV lines. See ``publish``."""
    return _send([Uploads(lines, feed).payloads()], topic, rate_limit)


def _read_multiline_payloads(spark: SparkSession, path: str) -> DataFrame:
    raw_df = read_text(spark, path, MULTILINE_DIALECT)
    values = transform(array("*"), wire_text)
    return raw_df.select(
        "_metadata.file_name",
        monotonically_increasing_id().alias("line_no"),
        encode_object(map_from_arrays(array_literal(raw_df.columns), values)).alias(
            "payload"
        ),
    )


def _send(sources: Sequence[DataFrame], topic: Topic, rate_limit: Pace | None) -> int:
    """Send messages from all tasks in parallel, or in source and file order when rate limited."""
    if rate_limit is None:
        sent_count = topic.send(union_sources(sources))
    else:
        batches = Batches(
            union_sources(sources), ["source_rank", *DELIVERY_ORDER], rate_limit
        )
        sent_count = batches.size
        publish_batch = topic.prepare(batches)
        for batch_no in rate_limit.turns(batches.numbers):
            publish_batch(batch_no)
    log.info("sent %d messages", sent_count)
    return sent_count
