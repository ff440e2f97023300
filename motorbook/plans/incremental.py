"""Update claim totals incrementally, one batch at a time, without a full recompute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from motorbook.functions.columns import money_sum
from motorbook.operators.claims import claim_totals, summarise_claimants, clean_claims
from motorbook.operators.conform import drop_incomplete
from motorbook.operators.skew import LookupTable
from motorbook.operators.survivors import first_per_key
from motorbook.operators.uploads import DELIVERY_ORDER
from motorbook.schemas import CLAIM, TOTAL
from motorbook.scratch import materialize, short_lived_tables
from motorbook.session import run_concurrently
from motorbook.sources.divided import BY_CUSTOMER, PartitionedTable
from motorbook.sources.store import Store, Table


def _add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(
        money_sum("opening_total").alias("opening_total"),
        F.sum("added_claims").alias("added_claims"),
        money_sum("total_claim_amount").alias("total_claim_amount"),
    )


TOTALS = PartitionedTable(
    "totals",
    f"customer_id bigint, opening_total {TOTAL}, added_claims bigint, total_claim_amount {TOTAL}",
    BY_CUSTOMER,
)
SEEN_CLAIMS = Table("seen_claims", "claim_id string")


class IncrementalTotals:
    """Per-customer claim totals and the claim ids processed so far.

    Both tables are updated in one commit, which makes applying a batch idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path)

    def open(self, claims: DataFrame, policies: DataFrame) -> None:
        """Initialize the totals from raw branch claims. No-op if already initialized."""
        if self.store.snapshot().has(TOTALS):
            return
        initial_columns = {
            "opening_total": col("total_claim_amount"),
            "added_claims": lit(0),
        }
        with self.store.change() as txn:
            TOTALS.write(
                txn,
                claim_totals(clean_claims(claims), policies).withColumns(
                    initial_columns
                ),
            )
            txn.replace(SEEN_CLAIMS, claims.select("claim_id").dropna().distinct())

    def apply(self, batch_df: DataFrame, policies: DataFrame) -> None:
        """Merge a batch of typed upload rows. Only a claim id's first row across all batches can count."""
        deduplicated_df = first_per_key(
            batch_df.dropna(subset="claim_id"), ["claim_id"], DELIVERY_ORDER
        )
        with short_lived_tables(), self.store.change() as txn:
            batch_lookup = LookupTable(deduplicated_df, ["claim_id"])
            # Use the small batch as the lookup side of the semi join to avoid shuffling the large history.
            duplicate_ids = batch_lookup.attach(
                txn.read(SEEN_CLAIMS), "left_semi"
            ).distinct()
            new_claims = materialize(
                batch_lookup.table.join(duplicate_ids, "claim_id", "left_anti")
            )
            deltas = summarise_claimants(
                drop_incomplete(new_claims, CLAIM), policies
            ).filter("is_known")
            deltas = deltas.withColumns(
                {"opening_total": lit(0), "added_claims": col("claims")}
            )
            run_concurrently(
                txn.spark,
                lambda: txn.append(SEEN_CLAIMS, new_claims),
                lambda: TOTALS.merge(txn, deltas, _add_up),
            )

    def read(self) -> DataFrame:
        return self.store.read(TOTALS)
