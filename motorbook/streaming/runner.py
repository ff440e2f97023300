"""Run streaming queries until their backlog is drained or their topic is idle. Each batch is applied exactly once.

A query's checkpoint is stored inside its output folder, so the two are always restored together.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from motorbook.scratch import short_lived_tables
from motorbook.sources.store import Change, Store

# Use RocksDB to keep state on disk rather than on the heap, unless the session overrides it.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 0.1
_starting = threading.Lock()


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query. It copies the session config at startup, so the defaults are only set temporarily."""
    with _starting, ExitStack() as stack:
        for key, value in _STREAM_SETTINGS.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        return writer.start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop the query."""
    query = _start_query(spark, writer.trigger(availableNow=True))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_until_idle(
    spark: SparkSession,
    writer: DataStreamWriter,
    silence_seconds: float,
    get_consumed_count: Callable[[], int],
) -> None:
    """Run a query until the consumed count is unchanged for ``silence_seconds`` and no messages are pending."""
    query = _start_query(
        spark, writer.trigger(processingTime=f"{_POLL_SECONDS} seconds")
    )
    try:
        last_count, last_activity_time, last_poll_time = (
            None,
            time.monotonic(),
            float("-inf"),
        )
        while last_poll_time - last_activity_time < silence_seconds:
            last_poll_time = time.monotonic()
            query.processAllAvailable()
            if get_consumed_count() != last_count:
                last_count, last_activity_time = get_consumed_count(), time.monotonic()
    finally:
        query.stop()


def build_foreach_batch_writer(
    df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each batch and its ID, then frees its intermediate tables."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables():
            process_batch(batch_df, batch_id)

    return df.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", checkpoint_path
    )


def build_file_sink_writer(
    df: DataFrame, output_path: str, file_format: str = "parquet", **options: str
) -> DataStreamWriter:
    """Build a file sink writer. The sink's metadata log hides uncommitted files from Spark readers."""
    writer = df.writeStream.format(file_format).options(**options)
    return writer.options(
        path=output_path, checkpointLocation=f"{output_path}/_progress"
    )


def run_into_store(
    store: Store,
    stream_name: str,
    df: DataFrame,
    process_batch: Callable[[DataFrame, Change], object],
    output_mode: str = "append",
) -> None:
    """Drain a stream into a store, committing each batch's ``process_batch`` writes in one transaction.

    The commit records the batch ID under ``stream_name`` to make writes idempotent. If Spark stops
    after the commit and replays the batch, the replay only rebuilds the streaming state.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.change() as txn:
            if batch_id > txn.marks.get(stream_name, -1):
                txn.marks[stream_name] = batch_id
                process_batch(batch_df, txn)
            else:
                batch_df.write.format("noop").mode("append").save()

    run_available_now(
        store.spark,
        build_foreach_batch_writer(
            df, f"{store.path}/_progress/{stream_name}", commit_batch
        ).outputMode(output_mode),
    )
