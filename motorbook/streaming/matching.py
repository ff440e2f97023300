"""Match streamed claims to streamed policies, with a grace period for late policies.

A stream-stream join would need watermarks, which drop late messages, and would suffer from skew,
with every message of a fleet account in one task. Instead each topic maintains a state table (claim
outcomes, and each policy's earliest send time). Both are partitioned by customer, and a micro-batch
from either topic reads and updates only the affected partitions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, unix_micros, when

from motorbook.operators.messages import parse_messages
from motorbook.operators.skew import LookupTable
from motorbook.operators.survivors import first_per_key
from motorbook.schemas import POLICY
from motorbook.sources.divided import BY_CUSTOMER, PartitionedTable
from motorbook.sources.store import Change, Store
from motorbook.sources.topics import Topic
from motorbook.streaming.claims import consume_claims
from motorbook.streaming.runner import run_into_store

GRACE_PERIOD = timedelta(days=30)


def _get_earliest_sent(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(F.min("first_sent").alias("first_sent"))


def _get_best_outcomes(rows: DataFrame) -> DataFrame:
    """Deduplicate by claim. ``first_sent`` can only decrease, so the best outcome is also the latest."""
    return first_per_key(rows, ["claim_id"], ["policy_sent_at"])


FIRST_SENT = PartitionedTable(
    "policy_first_sent", "customer_id bigint, first_sent timestamp", BY_CUSTOMER
)


class PolicyMatcher:
    """Classify claims as ``known`` (policy already sent), ``awaited`` (sent in the grace period) or ``unmatched``."""

    table = PartitionedTable(
        "policy_matches",
        "claim_id string, customer_id bigint, sent_at timestamp, outcome string, policy_sent_at timestamp",
        BY_CUSTOMER,
    )

    def __init__(self, grace: timedelta = GRACE_PERIOD):
        self._grace_micros = grace // timedelta(microseconds=1)

    def update(self, claims: DataFrame, change: Change) -> None:
        """Match new claims against the policies seen so far and upsert the outcomes."""
        first_sent_df = change.read_parts(
            FIRST_SENT, FIRST_SENT.touched(change, claims)
        )
        policy_lookup = LookupTable(
            first_sent_df.join(claims.select("customer_id").distinct(), "customer_id"),
            ["customer_id"],
        )
        self.table.merge(
            change,
            self._outcomes(policy_lookup.attach(claims, "left")),
            _get_best_outcomes,
        )

    def add_policies(self, messages: DataFrame, change: Change) -> None:
        """Upsert earliest policy send times and rematch claims with a new earliest time within the grace period."""
        policy_lookup = LookupTable(_get_earliest_sent(messages), ["customer_id"])
        FIRST_SENT.merge(change, policy_lookup.table, _get_earliest_sent)
        if change.has(self.table):
            affected_df = policy_lookup.attach(
                change.read_parts(
                    self.table, self.table.touched(change, policy_lookup.table)
                )
            )
            rematch_df = affected_df.filter(
                isnull("policy_sent_at") | (col("first_sent") < col("policy_sent_at"))
            )
            self.table.merge(
                change,
                self._outcomes(rematch_df).dropna(subset="policy_sent_at"),
                _get_best_outcomes,
            )

    def _outcomes(self, claims: DataFrame) -> DataFrame:
        delay_micros = unix_micros("first_sent") - unix_micros("sent_at")
        within_grace = delay_micros <= self._grace_micros
        return claims.select(
            "claim_id",
            "customer_id",
            "sent_at",
            when(delay_micros <= 0, "known")
            .when(within_grace, "awaited")
            .otherwise("unmatched")
            .alias("outcome"),
            when(within_grace, col("first_sent")).alias("policy_sent_at"),
        )


def match_claims(
    policy_topic: Topic,
    claims_topic: Topic,
    store: Store,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Consume new messages from both topics and return every claim's outcome.

    A policy message only needs a parseable id to be matched; other fields may be missing.
    """
    matcher = PolicyMatcher(grace)
    policies_df = parse_messages(policy_topic.stream(), POLICY).dropna(subset="id")
    sent_times_df = policies_df.select(
        col("id").alias("customer_id"), col("sent_at").alias("first_sent")
    )
    run_into_store(store, "policies", sent_times_df, matcher.add_policies)
    consume_claims(claims_topic, store, [matcher])
    return store.read(matcher.table).drop("sent_at")
