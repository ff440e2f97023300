"""Message topics backed by Kafka or by a directory of Parquet files.

Both expose ``msg_offset`` (arrival order), ``sent_at`` and ``payload``.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    isnotnull,
    lit,
    make_dt_interval,
    monotonically_increasing_id,
    regexp_extract,
    zeroifnull,
)

from motorbook.errors import ConcurrentChangeError, require_settings
from motorbook.files import Files, escape_glob
from motorbook.operators.pacing import Batches
from motorbook.schemas import MESSAGE_SCHEMA
from motorbook.scratch import create_empty_df

log = logging.getLogger(__name__)

# Kafka offsets are per partition. Scaling them by this factor leaves room to encode the partition ID.
_MAX_KAFKA_PARTITIONS = 100_000

_FILE_LIMIT_OPTIONS = ("maxfilespertrigger", "maxbytespertrigger")
_DATA_FILE_GLOB = "[^_.]*"

# Rate-limited batches up to this size are written as one file. Larger ones are split across tasks.
_MAX_FILE_MESSAGES = 100_000

# Matches the path suffix of a single-file batch or of a part file in a multi-file batch.
_BATCH_PATH_PATTERN = r"/batch_no=(\d+)(/[^/=]+)?$"

# Publishes the prepared batch with the given number.
ReleaseCallback = Callable[[int], None]


class Topic(Protocol):
    """Topic interface for producers and consumers.

    If ``is_sequential`` is true, offsets are strictly increasing. Order-sensitive consumers must then
    process a backlog at most ``batch_limit`` messages at a time. A retried send passes the same
    ``label``, which the topic may use as an idempotency key.
    """

    spark: SparkSession
    is_sequential: bool
    batch_limit: int | None

    def stream(self, in_order: bool = False) -> DataFrame:
        """Stream messages, from the earliest on first use. ``in_order`` preserves order across batches."""

    def send(self, payloads_df: DataFrame) -> int:
        """Append the ``payload`` column as new, keyless messages and return their count."""

    def forward(self, messages_df: DataFrame, label: str) -> None:
        """Append another topic's messages, preserving their offsets where supported."""

    def prepare(self, batches: Batches, label: str | None = None) -> ReleaseCallback:
        """Return a callback that publishes one batch, preserving any existing ``msg_offset`` and ``sent_at``."""


class KafkaTopic:
    """A Kafka topic. The session needs the ``spark-sql-kafka-0-10`` connector.

    ``options`` are passed to the connector: ``maxOffsetsPerTrigger``, ``minPartitions``, security
    settings and so on. Delivery is at least once; downstream cleaning removes duplicates from retries.
    """

    # Kafka guarantees order only within a partition, and the connector limits batch size itself.
    is_sequential, batch_limit = False, None

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        require_settings(servers=servers, topic=name)
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    @staticmethod
    def as_messages(records_df: DataFrame) -> DataFrame:
        """Convert Kafka records to messages with unique offsets that preserve per-partition order."""
        return records_df.select(
            (col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")).alias(
                "msg_offset"
            ),
            col("timestamp").alias("sent_at"),
            col("value").alias("payload"),
        )

    def stream(self, in_order: bool = False) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }
        return self.as_messages(self.spark.readStream.load(format="kafka", **options))

    def send(self, payloads_df: DataFrame) -> int:
        """Send payloads, then count them in a separate pass because the Kafka writer reports no observed metrics."""
        self._write(payloads_df)
        return payloads_df.count()

    def forward(self, messages_df: DataFrame, label: str) -> None:
        self._write(messages_df)

    def prepare(self, batches: Batches, label: str | None = None) -> ReleaseCallback:
        return lambda batch_no: self._write(batches.batch(batch_no))

    def _write(self, messages_df: DataFrame) -> None:
        records_df = messages_df.select(col("payload").alias("value"))
        records_df.write.save(
            format="kafka", mode="append", topic=self.name, **self.options
        )


class FolderTopic:
    """A topic backed by Parquet files, with one producer at a time.

    One job stages all batches of a send in a hidden outbox. Each is then renamed to ``batch_no=N``,
    so consumers see complete batches in order and a retry finds only unpublished batches. Any
    Parquet table of messages can be consumed this way.

    ``batch_no=N`` is a single file, or a directory if the batch has several files. On every poll, Spark
    runs a task for each subdirectory of the topic, old or new, whereas top-level files need only one
    listing. Because of this mixed layout, all readers must set ``recursiveFileLookup``.

    Consumers read all new messages at once unless ``options`` set a limit. ``maxBytesPerTrigger`` and
    ``maxFilesPerTrigger`` select files by modification time, so they apply only when arrival order
    doesn't matter, as in landing. Otherwise, ``maxOffsetsPerTrigger`` splits a backlog by offset.
    """

    is_sequential = True

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        require_settings(topic=path)
        self.spark = spark
        self.path = path.rstrip("/")
        self.options = {"recursivefilelookup": "true"} | {
            key.lower(): value for key, value in (options or {}).items()
        }
        self.batch_limit = int(self.options.pop("maxoffsetspertrigger", 0)) or None
        self._files = Files(spark)

    def stream(self, in_order: bool = False) -> DataFrame:
        options = {
            key: value
            for key, value in self.options.items()
            if not (in_order and key in _FILE_LIMIT_OPTIONS)
        }
        if options != self.options:
            log.warning(
                "a limit by files would break the order of %s; use maxOffsetsPerTrigger",
                self.path,
            )
        return (
            self.spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**options)
            .parquet(escape_glob(self.path))
        )

    def sent(self) -> DataFrame:
        """Return the messages sent or forwarded to this topic, each with its ``batch_no``."""
        if not self._batches():
            return create_empty_df(self.spark, f"{MESSAGE_SCHEMA}, batch_no bigint")
        batch_no = regexp_extract(
            "_metadata.file_path", _BATCH_PATH_PATTERN, 1
        ).try_cast("bigint")
        return (
            self._table().withColumn("batch_no", batch_no).filter(isnotnull("batch_no"))
        )

    def send(self, payloads_df: DataFrame) -> int:
        return self._append(
            self._stamped(payloads_df, monotonically_increasing_id(), lit(0)),
            label=None,
        )

    def forward(self, messages_df: DataFrame, label: str) -> None:
        self._append(messages_df, label)

    def prepare(self, batches: Batches, label: str | None = None) -> ReleaseCallback:
        messages_df = batches.numbered()
        if "msg_offset" not in messages_df.columns:
            messages_df = self._stamped(
                messages_df, col("place"), col("batch") * batches.pace.seconds
            )
        if batches.pace.messages <= _MAX_FILE_MESSAGES:
            messages_df = messages_df.repartition("batch").sortWithinPartitions(
                "batch", "place"
            )
        return self._fill_outbox(messages_df, label)[0]

    def _table(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            escape_glob(self.path), recursiveFileLookup=True
        )

    def _stamped(
        self, payloads_df: DataFrame, relative_offset: Column, delay_seconds: Column
    ) -> DataFrame:
        scheduled_at = current_timestamp() + make_dt_interval(secs=delay_seconds)
        sent_at = col("sent_at") if "sent_at" in payloads_df.columns else scheduled_at
        return payloads_df.withColumns(
            {"msg_offset": relative_offset + self.next_offset(), "sent_at": sent_at}
        )

    def _append(self, messages_df: DataFrame, label: str | None) -> int:
        publish_batch, message_count = self._fill_outbox(
            messages_df.withColumn("batch", lit(0)), label
        )
        publish_batch(0)
        return message_count

    def _fill_outbox(
        self, messages_df: DataFrame, label: str | None
    ) -> tuple[ReleaseCallback, int]:
        """Stage messages and return a publish callback and their count (0 if an earlier attempt staged them)."""
        outbox_path, message_count = (
            f"{self.path}/_outbox/{label or uuid.uuid4().hex}",
            0,
        )
        if not self._files.exists(outbox_path):
            temp_path, observation = f"{outbox_path}.{uuid.uuid4().hex}", Observation()
            observed_df = messages_df.observe(
                observation,
                count("*").alias("count"),
                F.max("msg_offset").alias("highest"),
            )
            observed_df.select(
                "msg_offset", "sent_at", "payload", "batch"
            ).write.partitionBy("batch").parquet(temp_path)
            if message_count := observation.get["count"]:
                self._reserve_offsets(observation.get["highest"] + 1)
            self._require_alone(self._files.move(temp_path, outbox_path))
        next_batch_no = self._batches()

        def publish_batch(batch_no: int) -> None:
            nonlocal next_batch_no
            folder = f"{outbox_path}/batch={batch_no}"
            if file_count := self._files.count(folder, _DATA_FILE_GLOB):
                source_path = (
                    f"{folder}/{self._files.names(folder, _DATA_FILE_GLOB)[0]}"
                    if file_count == 1
                    else folder
                )
                self._require_alone(
                    self._files.move(source_path, self._batch_path(next_batch_no))
                )
                next_batch_no += 1

        return publish_batch, message_count

    def _require_alone(self, succeeded: bool) -> None:
        if not succeeded:
            raise ConcurrentChangeError(f"another sender is writing to {self.path}")

    def _batch_path(self, batch_no: int) -> str:
        return f"{self.path}/batch_no={batch_no}"

    def _batches(self) -> int:
        return self._files.sequence_length(self._batch_path)

    def _reservation_path(self, reservation_no: int) -> str:
        return f"{self.path}/_next_offset/{reservation_no}"

    def _reserve_offsets(self, end_offset: int) -> None:
        path = self._reservation_path(
            self._files.sequence_length(self._reservation_path)
        )
        self._require_alone(
            self._files.create(path, str(max(end_offset, self.next_offset())))
        )

    def next_offset(self) -> int:
        """Return the next send's starting offset. Each send records it, so only a plain table needs a scan."""
        if reservation_count := self._files.sequence_length(self._reservation_path):
            return int(
                self._files.read_text(self._reservation_path(reservation_count - 1))
            )
        if not self._files.count(self.path, _DATA_FILE_GLOB):
            return 0
        return self._table().agg(zeroifnull(F.max("msg_offset") + 1)).first()[0]
