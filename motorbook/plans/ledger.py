"""A ledger of valid claims, partitioned by loss month, with upserts for late and corrected claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    struct,
    trunc,
    when,
)

from motorbook.functions.columns import money_sum
from motorbook.operators.claims import filter_known_customer_claims
from motorbook.operators.conform import drop_incomplete
from motorbook.operators.messages import EVENT_TIME_ORDER, parse_messages
from motorbook.operators.skew import LookupTable
from motorbook.operators.survivors import latest_per_key
from motorbook.schemas import CLAIM
from motorbook.scratch import materialize
from motorbook.sources.store import Store, Table

LEDGER = Table("ledger", CLAIM.schema)


def _truncate_to_month(date_col: str) -> Column:
    return trunc(date_col, "month")


def get_latest_corrections(messages: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the latest complete message per claim id, considering only known customers."""
    complete_df = materialize(drop_incomplete(parse_messages(messages, CLAIM), CLAIM))
    latest_df = latest_per_key(
        filter_known_customer_claims(complete_df, policies),
        ["claim_id"],
        EVENT_TIME_ORDER,
    )
    return latest_df.select(*CLAIM.names)


class ClaimLedger:
    """A table with one row per claim id, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path)

    def open(self, valid_claims: DataFrame) -> None:
        """Initialize the ledger from ``valid_claims``. No-op if already initialized."""
        if not self.store.snapshot().has(LEDGER):
            with self.store.change() as txn:
                txn.replace_parts(
                    LEDGER, valid_claims, _truncate_to_month("claim_date")
                )

    def merge(self, corrections: DataFrame) -> list[str]:
        """Upsert claims and return the first day of each month that changed.

        Only those partitions are rewritten. A claim whose month changes is removed from its old
        partition in the same commit.
        """
        incoming_lookup = LookupTable(corrections.select(*CLAIM.names), ["claim_id"])
        value_struct = struct(*CLAIM.value_names)
        with self.store.change() as txn:
            existing_df = incoming_lookup.attach(txn.read(LEDGER), "left_semi").select(
                "claim_id", value_struct.alias("old")
            )
            changed_df = incoming_lookup.table.join(
                existing_df, "claim_id", "left"
            ).filter(~value_struct.eqNullSafe(col("old")))
            upsert_lookup = LookupTable(changed_df, ["claim_id"])
            month_expr = explode(
                array(
                    _truncate_to_month("claim_date"),
                    _truncate_to_month("old.claim_date"),
                ).cast("array<string>")
            )
            changed_months = {
                month
                for (month,) in upsert_lookup.table.select(month_expr)
                .dropna()
                .distinct()
                .collect()
            }
            if changed_months:
                unchanged_df = upsert_lookup.attach(
                    txn.read_parts(LEDGER, changed_months), "left_anti"
                )
                merged_df = unchanged_df.unionByName(upsert_lookup.table.drop("old"))
                txn.replace_parts(
                    LEDGER, merged_df, _truncate_to_month("claim_date"), changed_months
                )
        return sorted(changed_months)

    def read(self) -> DataFrame:
        return self.store.read(LEDGER)


def summarize_monthly_changes(
    before_df: DataFrame, after_df: DataFrame, changed_months: list[str]
) -> DataFrame:
    """Compare monthly claim counts and amounts in two ledger snapshots, flagging the months ``merge`` changed."""
    is_after = col("is_after")
    amount = col("claim_amount")
    combined_df = before_df.withColumn("is_after", lit(False)).union(
        after_df.withColumn("is_after", lit(True))
    )
    monthly_totals = combined_df.groupBy(
        _truncate_to_month("claim_date").alias("claim_month")
    ).agg(
        count_if(~is_after).alias("claims_before"),
        count_if(is_after).alias("claims_after"),
        money_sum(when(~is_after, amount)).alias("amount_before"),
        money_sum(when(is_after, amount)).alias("amount_after"),
    )
    return monthly_totals.withColumn(
        "changed", col("claim_month").cast("string").isin(changed_months)
    )
