"""Claim totals that support rolling back files delivered in error."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from motorbook.functions.columns import all_not_null, money_sum, coalesce_zero
from motorbook.operators.claims import get_known_customers
from motorbook.operators.skew import LookupTable, salted_join
from motorbook.operators.survivors import first_per_key
from motorbook.operators.uploads import DELIVERY_ORDER
from motorbook.schemas import CLAIM, TOTAL
from motorbook.scratch import materialize, create_literal_df
from motorbook.session import run_concurrently
from motorbook.sources.divided import BY_CUSTOMER, PartitionedTable, partition_by_hash
from motorbook.sources.store import Store, Table

# Validity is stored at ingestion for every row, duplicates included, so a recall reverses exactly what was added.
_ROW_SCHEMA = f"file_name string, line_no bigint, {CLAIM.schema}, is_valid boolean"

DELIVERED = PartitionedTable("delivered", _ROW_SCHEMA, partition_by_hash("file_name"))
RECALLED = Table("recalled", _ROW_SCHEMA)
TOTALS = PartitionedTable(
    "totals",
    f"customer_id bigint, claims bigint, total_claim_amount {TOTAL}",
    BY_CUSTOMER,
)


def _compute_total_deltas(claims: DataFrame, sign: int) -> DataFrame:
    """Return a signed delta for each claim's first delivered row, if valid. ``sign`` is 1 to add or -1 to reverse."""
    valid_claims = first_per_key(claims, ["claim_id"], DELIVERY_ORDER).filter(
        "is_valid"
    )
    return valid_claims.withColumns(
        {"claims": lit(sign), "total_claim_amount": col("claim_amount") * sign}
    )


def _add_up(entries: DataFrame) -> DataFrame:
    totals = entries.groupBy("customer_id").agg(
        F.sum("claims").alias("claims"),
        money_sum("total_claim_amount").alias("total_claim_amount"),
    )
    return totals.filter((col("claims") != 0) | (col("total_claim_amount") != 0))


class RecallableTotals:
    """All delivered claim rows, including duplicates, and per-customer totals of the deduplicated valid claims."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path)

    def open(self, claims: DataFrame, policies: DataFrame) -> None:
        """Initialize the store with typed claim upload rows and their totals. No-op if already initialized."""
        if self.store.snapshot().has(TOTALS):
            return
        known_customers = get_known_customers(policies).withColumn(
            "is_known", lit(True)
        )
        joined_df = salted_join(
            materialize(claims), known_customers, ["customer_id"], "left"
        )
        with self.store.change() as txn:
            DELIVERED.write(
                txn,
                joined_df.withColumn(
                    "is_valid", all_not_null([*CLAIM.names, "is_known"])
                ),
            )
            TOTALS.write(txn, _add_up(_compute_total_deltas(txn.read(DELIVERED), 1)))

    def recall(self, file_names: Collection[str]) -> DataFrame:
        """Move the files' rows to ``RECALLED`` and restate the totals without them, in one commit.

        Returns the reversed rows (``claims`` = -1) and the later duplicates that replace them
        (``claims`` = 1). Unknown or already recalled files are ignored.
        """
        is_recalled = col("file_name").isin(list(file_names))
        with self.store.change() as txn:
            partitions = DELIVERED.touched(
                txn, create_literal_df(txn.spark, zip(file_names), "file_name string")
            )
            partition_rows = txn.read_parts(DELIVERED, partitions)
            recalled_lookup = LookupTable(
                partition_rows.filter(is_recalled).select("claim_id").distinct(),
                ["claim_id"],
            )
            affected_rows = materialize(
                recalled_lookup.attach(txn.read(DELIVERED), "left_semi")
            )
            before_df = _compute_total_deltas(affected_rows, -1)
            after_df = _compute_total_deltas(affected_rows.filter(~is_recalled), 1)
            deltas = materialize(
                before_df.filter(is_recalled).unionByName(
                    after_df.join(before_df, [*DELIVERY_ORDER], "anti")
                )
            )
            if recalled_lookup.bytes:
                run_concurrently(
                    txn.spark,
                    lambda: txn.append(RECALLED, partition_rows.filter(is_recalled)),
                    lambda: DELIVERED.write(
                        txn, partition_rows.filter(~is_recalled), partitions
                    ),
                    lambda: TOTALS.merge(txn, deltas, _add_up),
                )
        return deltas

    def read(self) -> DataFrame:
        return self.store.read(TOTALS)


def build_restatement(
    before_df: DataFrame, after_df: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Return each customer's total before and after a recall, with counts of withdrawn and promoted claims."""
    summary_df = deltas.groupBy("customer_id").agg(
        count_if(col("claims") < 0).alias("withdrawn_claims"),
        count_if(col("claims") > 0).alias("promoted_claims"),
    )
    totals = {"total_before": before_df, "total_after": after_df}
    for name, df in totals.items():
        summary_df = summary_df.join(
            df.select("customer_id", col("total_claim_amount").alias(name)),
            "customer_id",
            "full",
        )
    return summary_df.select(
        "customer_id",
        *(coalesce_zero(name, TOTAL).alias(name) for name in totals),
        *(
            coalesce_zero(name).alias(name)
            for name in ("withdrawn_claims", "promoted_claims")
        ),
    )
