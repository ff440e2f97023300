"""Stream a feed with a rate-limited producer and a concurrent landing consumer, timing each batch."""

from __future__ import annotations

import logging
import threading
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from motorbook.functions.columns import array_literal, money_sum, integer_divide
from motorbook.operators.conform import parse_fields
from motorbook.operators.pacing import FEED_RATE_LIMIT, Batches, Pace
from motorbook.operators.uploads import DELIVERY_ORDER, Uploads
from motorbook.schemas import TOTAL
from motorbook.scratch import create_scratch_folder
from motorbook.session import run_concurrently
from motorbook.sources.topics import FolderTopic
from motorbook.streaming.landing import LandingReport, land

log = logging.getLogger(__name__)

_RECEIPT_SCHEMA = (
    f"group_no bigint, consumed bigint, control_total {TOTAL}, taken_ms bigint"
)


@dataclass(frozen=True)
class TransferReport:
    """Message counts and timings for a live transfer.

    ``groups`` has one row per sent batch: the number of messages ``consumed``, their ``control_total``,
    and when the batch became readable (``sent_ms``) and was landed (``taken_ms``). All times come from
    the same monotonic clock.
    """

    sent: int
    landing: LandingReport
    stopped_ms: int
    groups: DataFrame


def _now_ms() -> int:
    return time.monotonic_ns() // 1_000_000


def transfer_live(
    uploads: Uploads,
    topic: FolderTopic,
    landing_path: str,
    rate_limit: Pace = FEED_RATE_LIMIT,
    silence_seconds: float = 10,
) -> TransferReport:
    """Publish the uploaded records in order while a single consumer run lands them.

    The consumer stops only after an idle timeout of ``silence_seconds``. The producer waits for its
    first batch to land before sending more, so later timings exclude consumer startup.
    """
    spark = topic.spark
    feed = uploads.layout
    first_offset = topic.next_offset()
    batches = Batches(uploads.payloads(), DELIVERY_ORDER, rate_limit)
    publish_batch = topic.prepare(batches)
    receipts_path = create_scratch_folder(spark, "receipts")
    resume_producer, sent_ms = threading.Event(), []

    def acknowledge_batch(batch_df: DataFrame) -> None:
        landed_ms = lit(_now_ms()).cast("bigint").alias("taken_ms")
        resume_producer.set()
        parsed_df = parse_fields(
            batch_df.select("msg_offset", "record.*"), feed, keep=["msg_offset"]
        )
        relative_offset = col("msg_offset") - first_offset
        by_batch = parsed_df.filter(relative_offset >= 0).groupBy(
            integer_divide(relative_offset, rate_limit.messages).alias("group_no")
        )
        receipts = by_batch.agg(
            count("*").alias("consumed"),
            money_sum(feed.amount).alias("control_total"),
            landed_ms,
        )
        receipts.write.parquet(receipts_path, mode="append")

    def produce() -> None:
        for batch_no in rate_limit.turns(batches.numbers):
            publish_batch(batch_no)
            sent_ms.append(_now_ms())
            resume_producer.wait()

    def consume() -> tuple[LandingReport, int]:
        try:
            return (
                land(
                    topic,
                    feed,
                    landing_path,
                    silence_seconds=silence_seconds,
                    on_batch=acknowledge_batch,
                ),
                _now_ms(),
            )
        finally:
            resume_producer.set()

    _, (landing_report, stopped_ms) = run_concurrently(spark, produce, consume)
    log.info("sent %d messages, and consumed %d", batches.size, landing_report.consumed)
    sent_at = array_literal(sent_ms, "bigint")[col("group_no").cast("int")]
    batch_metrics = (
        spark.read.schema(_RECEIPT_SCHEMA)
        .parquet(receipts_path)
        .withColumn("sent_ms", sent_at)
    )
    return TransferReport(batches.size, landing_report, stopped_ms, batch_metrics)
