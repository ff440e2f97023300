"""Clean the claims stream and incrementally maintain views derived from it.

One consumer can maintain any number of views. They share its claim ID deduplication state, and each
batch's clean claims and view updates are committed atomically.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    isnull,
    lit,
    struct,
    timestamp_micros,
    trunc,
    window,
)

from motorbook.errors import OutOfOrderError
from motorbook.functions.columns import (
    MICROS_PER_DAY,
    money_sum,
    coalesce_zero,
    time_bucket,
    to_utc_date,
)
from motorbook.operators.claims import get_known_customers
from motorbook.operators.conform import drop_incomplete
from motorbook.operators.messages import ENVELOPE_COLUMNS, parse_messages
from motorbook.operators.ordered import (
    with_window_measures,
    row_number_measure,
    running_sum,
)
from motorbook.operators.pacing import Batches, Pace
from motorbook.operators.skew import LookupTable
from motorbook.operators.survivors import first_per_key
from motorbook.schemas import CLAIM, MONEY, PRICE, TOTAL
from motorbook.scratch import materialize_with_metrics, short_lived_tables
from motorbook.sources.divided import BY_CUSTOMER, PartitionedCache, PartitionedTable
from motorbook.sources.store import Change, Store, Table
from motorbook.sources.topics import Topic
from motorbook.streaming.runner import run_available_now, build_foreach_batch_writer

CLEAN_CLAIMS = Table(
    "clean_claims",
    f"{CLAIM.schema}, msg_offset bigint, sent_at timestamp, batch_no bigint",
)

# Progress markers in the store: the last fully processed micro-batch and its highest offset, the last
# committed batch, and the last committed offset within a micro-batch that is split into batches.
_BACKLOG = "claims_backlog"
_HIGHEST = "claims_highest"
_BATCH = "claims_batch"
_TAKEN = "claims_taken"


class ClaimView(Protocol):
    """A materialized view that is updated incrementally from the clean claims."""

    table: Table

    def update(self, claims_df: DataFrame, txn: Change) -> None:
        """Apply new claims to the view. They must all have arrived after those already applied."""


def consume_claims(
    topic: Topic, store: Store, views: Sequence[ClaimView] = ()
) -> DataFrame:
    """Append each new claim to ``CLEAN_CLAIMS`` exactly once, update the views, and return all clean claims.

    Each micro-batch is committed in offset order, in batches of up to ``topic.batch_limit``, and a
    restart resumes after the last commit. Out-of-order messages on a sequential topic fail the run
    before they are applied. A view that is new to the store, or was omitted from earlier runs, is
    first backfilled from the stored claims it missed.
    """

    def update_view(view: ClaimView, claims_df: DataFrame, txn: Change) -> None:
        view.update(claims_df, txn)
        txn.marks[view.table.name] = txn.marks[_BATCH]

    def process_micro_batch(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        claims_df, min_offset, max_offset = _deduplicate_new_claims(micro_batch_df)
        progress = store.snapshot().marks
        if micro_batch_id <= progress.get(_BACKLOG, -1) or max_offset is None:
            return
        if (
            topic.is_sequential
            and _HIGHEST in progress
            and min_offset <= progress[_HIGHEST]
        ):
            raise OutOfOrderError(
                f"message {min_offset} arrived after message {progress[_HIGHEST]} was consumed"
            )
        pending_df = (
            claims_df.filter(col("msg_offset") > progress[_TAKEN])
            if _TAKEN in progress
            else claims_df
        )
        for batch_df, is_last in _batches(pending_df, topic.batch_limit):
            with short_lived_tables(), store.change() as txn:
                txn.marks[_BATCH] = txn.marks.get(_BATCH, -1) + 1
                appended_df = txn.append(
                    CLEAN_CLAIMS,
                    batch_df.withColumn("batch_no", lit(txn.marks[_BATCH])),
                )
                for view in views:
                    update_view(view, appended_df, txn)
                if is_last:
                    txn.marks |= {_BACKLOG: micro_batch_id, _HIGHEST: max_offset}
                else:
                    txn.marks[_TAKEN] = appended_df.agg(F.max("msg_offset")).first()[0]

    progress = store.snapshot().marks
    for view in views:
        if (last_applied_batch := progress.get(view.table.name, -1)) < progress.get(
            _BATCH, -1
        ):
            with short_lived_tables(), store.change() as txn:
                update_view(
                    view,
                    txn.read(CLEAN_CLAIMS).filter(col("batch_no") > last_applied_batch),
                    txn,
                )
    run_available_now(
        store.spark,
        build_foreach_batch_writer(
            _flag_new_claim_ids(topic.stream(in_order=True)),
            f"{store.path}/_progress/claims",
            process_micro_batch,
        ),
    )
    return store.read(CLEAN_CLAIMS).drop("batch_no")


def _flag_new_claim_ids(messages_df: DataFrame) -> DataFrame:
    """Return each message as a ``claim`` struct, plus a marker row with a null claim for each new ID.

    This keeps only the IDs in the streaming state. There is no watermark because claims can be
    resent months later.
    """
    parsed_df = parse_messages(messages_df, CLAIM).dropna(subset="claim_id")
    claims_df = parsed_df.select(
        "claim_id", struct(*ENVELOPE_COLUMNS, *CLAIM.value_names).alias("claim")
    )
    return claims_df.unionByName(
        parsed_df.select("claim_id").dropDuplicates(), allowMissingColumns=True
    )


def _deduplicate_new_claims(
    micro_batch_df: DataFrame,
) -> tuple[DataFrame, int | None, int | None]:
    """Return each new ID's first message, if complete, and the min and max offsets of the whole micro-batch."""
    grouped_df = micro_batch_df.groupBy("claim_id").agg(
        F.min("claim").alias("first"),
        F.max("claim.msg_offset").alias("last_offset"),
        bool_or(isnull("claim")).alias("is_new"),
    )
    grouped_df, offsets = materialize_with_metrics(
        grouped_df, lowest=F.min("first.msg_offset"), highest=F.max("last_offset")
    )
    new_claims_df = grouped_df.filter("is_new").select("claim_id", "first.*")
    return drop_incomplete(new_claims_df, CLAIM), offsets["lowest"], offsets["highest"]


def _batches(
    claims_df: DataFrame, batch_limit: int | None
) -> Iterator[tuple[DataFrame, bool]]:
    """Split claims by offset range into ``(batch_df, is_last)`` pairs. Always yields at least one."""
    if batch_limit is None:
        yield claims_df, True
        return
    batches = Batches(claims_df, ["msg_offset"], Pace(batch_limit))
    for batch_no in batches.numbers or [0]:
        yield batches.batch(batch_no), batch_no + 1 not in batches.numbers


def _aggregate_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(
        F.sum("claims").alias("claims"),
        money_sum("total_claim_amount").alias("total_claim_amount"),
        F.max("last_offset").alias("last_offset"),
    )


def _compute_customer_totals(claims_df: DataFrame) -> DataFrame:
    renamed_df = claims_df.withColumnsRenamed(
        {"claim_amount": "total_claim_amount", "msg_offset": "last_offset"}
    )
    return _aggregate_totals(renamed_df.withColumn("claims", lit(1)))


_TOTALS_SCHEMA = (
    f"customer_id bigint, claims bigint, total_claim_amount {TOTAL}, last_offset bigint"
)


class CustomerTotals:
    """Claim count and total claim amount for each known customer."""

    table = PartitionedTable("customer_totals", _TOTALS_SCHEMA, BY_CUSTOMER)

    def __init__(self, policies: DataFrame):
        self._known = PartitionedCache(get_known_customers(policies), BY_CUSTOMER)

    def update(self, claims_df: DataFrame, txn: Change) -> None:
        known_customers_df = self._known.read_parts(
            txn, self.table.touched(txn, claims_df)
        )
        self.table.merge(
            txn,
            _compute_customer_totals(claims_df).join(known_customers_df, "customer_id"),
            _aggregate_totals,
        )


def _aggregate_windows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "branch").agg(
        F.sum("claims").alias("claims"),
        money_sum("total_amount").alias("total_amount"),
        F.max("max_amount").alias("max_amount"),
    )


class BranchWindows:
    """Claim aggregates per branch over sliding windows of ``days`` days, starting at every UTC midnight.

    Windows never close, so late-arriving claims are still counted in their event-time windows.
    """

    table = PartitionedTable(
        "branch_windows",
        f"window_start timestamp, branch string, claims bigint, total_amount {TOTAL}, max_amount {MONEY}",
        lambda state: trunc(to_utc_date("window_start"), "month"),
    )

    def __init__(self, days: int = 7):
        self._days = days

    def update(self, claims_df: DataFrame, txn: Change) -> None:
        # Pre-aggregate by day so that only daily totals are replicated across overlapping windows.
        day_start = timestamp_micros(
            time_bucket("sent_at", MICROS_PER_DAY) * MICROS_PER_DAY
        )
        daily_df = claims_df.groupBy(day_start.alias("day"), "branch").agg(
            count("*").alias("claims"),
            money_sum("claim_amount").alias("total_amount"),
            F.max("claim_amount").alias("max_amount"),
        )
        window_start = window("day", f"{self._days} days", "1 day")["start"]
        self.table.merge(
            txn, daily_df.withColumn("window_start", window_start), _aggregate_windows
        )


def _aggregate_balances(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(
        F.sum("claims").alias("claims"),
        money_sum("total").alias("total"),
        bool_or("alerted").alias("alerted"),
    )


class PremiumAlerts:
    """One alert per customer, raised when their running claim total first exceeds their final premium."""

    table = Table(
        "premium_alerts",
        f"customer_id bigint, claim_id string, msg_offset bigint, running_total {TOTAL}, "
        f"claims_so_far bigint, final_premium {PRICE}",
    )
    _balances = PartitionedTable(
        "alert_balances",
        f"customer_id bigint, claims bigint, total {TOTAL}, alerted boolean",
        BY_CUSTOMER,
    )

    def __init__(self, premiums_df: DataFrame):
        self._premiums = PartitionedCache(
            premiums_df.select(col("id").alias("customer_id"), "final_premium"),
            BY_CUSTOMER,
        )

    def update(self, claims_df: DataFrame, txn: Change) -> None:
        amounts_df = claims_df.select(
            "customer_id", "msg_offset", "claim_id", "claim_amount"
        )
        running_totals_df = with_window_measures(
            self._at_risk(claims_df, txn).attach(amounts_df),
            ["customer_id"],
            ["msg_offset"],
            probe=claims_df,
            added=running_sum("claim_amount"),
            place=row_number_measure(),
        ).withColumns(
            {
                "running_total": col("opening_total") + col("added"),
                "claims_so_far": col("opening_claims") + col("place"),
            }
        )
        over_premium_df = running_totals_df.filter(
            col("running_total") > col("final_premium")
        )
        alerts_df = txn.append(
            self.table, first_per_key(over_premium_df, ["customer_id"], ["msg_offset"])
        )
        deltas_df = claims_df.selectExpr(
            "customer_id", "1 AS claims", "claim_amount AS total", "false AS alerted"
        )
        self._balances.merge(
            txn,
            deltas_df.union(alerts_df.selectExpr("customer_id", "0", "0", "true")),
            _aggregate_balances,
        )

    def _at_risk(self, claims_df: DataFrame, txn: Change) -> LookupTable:
        """Return opening balances for customers with no alert whose total could exceed their premium in this batch."""
        max_increase = F.sum(greatest("claim_amount", lit(0))).alias("most_added")
        partitions = self._balances.touched(txn, claims_df)
        candidates_df = (
            claims_df.groupBy("customer_id")
            .agg(max_increase)
            .join(self._premiums.read_parts(txn, partitions), "customer_id")
            .join(txn.read_parts(self._balances, partitions), "customer_id", "left")
            .filter(~col("alerted").eqNullSafe(True))
            .withColumns(
                {
                    "opening_total": coalesce_zero("total", TOTAL),
                    "opening_claims": coalesce_zero("claims"),
                }
            )
            .filter(col("opening_total") + col("most_added") > col("final_premium"))
            .select("customer_id", "opening_total", "opening_claims", "final_premium")
        )
        return LookupTable(candidates_df, ["customer_id"])
