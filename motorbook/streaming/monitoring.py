"""Topic monitoring: daily message counts, producer bursts and heavy-hitter customers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, length, lit, trunc, when

from motorbook.functions.columns import coalesce_zero, to_utc_date
from motorbook.operators.bursts import (
    BURST_SCHEMA,
    INACTIVITY_GAP_SECONDS,
    as_bursts,
    merge_across_days,
    merge_within_days,
)
from motorbook.operators.messages import validate_messages, parse_messages
from motorbook.schemas import CLAIM, TableSchema
from motorbook.scratch import materialize
from motorbook.sources.divided import PartitionedTable
from motorbook.sources.store import Change, Store, Table
from motorbook.sources.topics import Topic
from motorbook.streaming.runner import run_into_store

TRANSFER_COUNTS = Table(
    "transfer_counts",
    "topic string, sent_day date, consumed bigint, landed bigint, malformed bigint, "
    "unknown_key bigint, payload_bytes bigint",
)
CUSTOMER_COUNTERS = Table("customer_counters", "customer_id bigint, messages bigint")


def _union_topics(
    topics: Mapping[TableSchema, Topic],
    transform: Callable[[DataFrame, TableSchema], DataFrame],
) -> DataFrame:
    """Union all topics in a deterministic order, since the checkpoint tracks sources by position."""
    streams = [
        transform(topics[feed].stream(), feed).withColumn("topic", lit(feed.name))
        for feed in sorted(topics, key=lambda feed: feed.name)
    ]
    return reduce(DataFrame.unionByName, streams)


def count_transfers(topics: Mapping[TableSchema, Topic], store: Store) -> DataFrame:
    """Count new messages by topic, UTC send date and validation outcome, and return the cumulative counts."""
    reason = col("reason")
    counts_df = (
        _union_topics(
            topics, lambda df, feed: validate_messages(df, feed).drop("record")
        )
        .groupBy("topic", to_utc_date("sent_at").alias("sent_day"))
        .agg(
            count("*").alias("consumed"),
            count_if(reason.isNull()).alias("landed"),
            count_if(reason != "unknown_key").alias("malformed"),
            count_if(reason == "unknown_key").alias("unknown_key"),
            coalesce_zero(F.sum(length("payload"))).alias("payload_bytes"),
        )
    )
    run_into_store(
        store,
        "transfers",
        counts_df,
        lambda batch_df, txn: txn.replace(TRANSFER_COUNTS, batch_df),
        "complete",
    )
    return store.read(TRANSFER_COUNTS)


def find_bursts(
    topics: Mapping[TableSchema, Topic],
    store: Store,
    silence_seconds: int = INACTIVITY_GAP_SECONDS,
) -> DataFrame:
    """Sessionize new messages and return all bursts so far. A late message may merge two bursts."""
    name = f"bursts_{silence_seconds}s"
    daily_table = PartitionedTable(
        name, BURST_SCHEMA, lambda state: trunc(to_utc_date("first_sent"), "month")
    )
    merge_bursts = partial(merge_within_days, silence_seconds=silence_seconds)
    messages_df = _union_topics(topics, lambda df, feed: df)
    run_into_store(
        store,
        name,
        as_bursts(messages_df),
        lambda batch_df, txn: daily_table.merge(txn, batch_df, merge_bursts),
    )
    return merge_across_days(store.read(daily_table), silence_seconds)


def find_heavy_hitters(
    topic: Topic, store: Store, share: float = 0.005, max_counters: int = 2000
) -> DataFrame:
    """Consume new claim messages and return the customers who account for at least ``share`` of all messages.

    The only state between batches is a Misra-Gries summary of at most ``max_counters`` rows, merged as in
    Agarwal et al., "Mergeable Summaries" (2012). For N messages it undercounts a customer by less than
    N / max_counters, so there are no false negatives and false positives are within that bound of the threshold.
    """
    if share * max_counters <= 1:
        raise ValueError("there must be more than 1 / share counters")

    def update_summary(batch_df: DataFrame, txn: Change) -> None:
        observation = Observation()
        batch_counts_df = batch_df.groupBy("customer_id").agg(
            count("*").alias("messages")
        )
        batch_counts_df = materialize(
            batch_counts_df.observe(
                observation, coalesce_zero(F.sum("messages")).alias("messages")
            )
        )
        grouped_counts = (
            txn.read(CUSTOMER_COUNTERS).union(batch_counts_df).groupBy("customer_id")
        )
        top_df = (
            grouped_counts.agg(F.sum("messages").alias("messages"))
            .orderBy(desc("messages"))
            .limit(max_counters + 1)
        )
        top_df = materialize(top_df)
        decrement = top_df.agg(
            when(count("*") > max_counters, F.min("messages")).otherwise(0)
        ).scalar()
        decremented_df = top_df.withColumn("messages", col("messages") - decrement)
        txn.replace(CUSTOMER_COUNTERS, decremented_df.filter(col("messages") > 0))
        txn.marks["counted_messages"] = (
            txn.marks.get("counted_messages", 0) + observation.get["messages"]
        )

    customers_df = parse_messages(topic.stream(), CLAIM).select("customer_id").dropna()
    run_into_store(store, "heavy_customers", customers_df, update_summary)

    snapshot = store.snapshot()
    total_messages = snapshot.marks.get("counted_messages", 0)
    heavy_hitters_df = snapshot.read(CUSTOMER_COUNTERS).filter(
        col("messages") >= total_messages * (share - 1 / max_counters)
    )
    return heavy_hitters_df.withColumn(
        "all_messages", lit(total_messages).cast("bigint")
    )
