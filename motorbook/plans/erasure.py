"""Erase customer data from target datasets and record an audit of the deletions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from motorbook.files import Files
from motorbook.functions.columns import coalesce_zero
from motorbook.functions.values import parse_value
from motorbook.operators.skew import BROADCAST_LIMIT_BYTES, LookupTable
from motorbook.schemas import CLAIM, MONEY, TOTAL
from motorbook.scratch import create_literal_df
from motorbook.session import map_concurrently
from motorbook.sources.csv_files import write_table
from motorbook.sources.replacing import replace_folder, get_versions_path
from motorbook.sources.store import Store, Table
from motorbook.streaming.landing import read_landing_table

CUSTOMERS = Table("customers", "customer_id bigint")
ERASURE_AUDIT = Table(
    "accounts",
    f"store string, rows_before bigint, rows_after bigint, customers_erased bigint, total_after {TOTAL}",
)


class ErasureTarget(Protocol):
    """A dataset containing customer rows.

    ``customer`` and ``amount`` are column expressions that return null for missing or unparseable values.
    Amounts must be decimals or integers so that the control totals are exact.
    """

    customer: Column
    amount: Column

    def read(self) -> DataFrame:
        """Return the rows as stored."""

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the dataset with ``df``."""

    def superseded(self) -> list[str]:
        """Return the folders containing previous versions of the dataset."""


class StoredTableTarget:
    """Erasure target for an unpartitioned store table, such as a serving table."""

    def __init__(self, store: Store, table: Table, customer: str, amount: str):
        self._store, self._table = store, table
        self.customer = col(customer)
        self.amount = col(amount)

    def read(self) -> DataFrame:
        return self._store.read(self._table)

    def replace(self, df: DataFrame) -> None:
        with self._store.change() as txn:
            txn.replace(self._table, df)

    def superseded(self) -> list[str]:
        table_prefix = f"{self._store.path}/{self._table.name}/"
        return [
            folder
            for folder in self._store.unused_folders()
            if folder.startswith(table_prefix)
        ]


class LandedClaimsTarget:
    """Erasure target for the raw CSV landed from the claims topic.

    Preserves the file format, batch partitions and consumer progress. Does not erase data from the
    associated quarantine or from the topic itself.
    """

    def __init__(self, spark: SparkSession, landing: str):
        self._spark, self._landing = spark, landing
        self.customer = parse_value(col("customer_id"), "bigint")
        self.amount = parse_value(col("claim_amount"), MONEY)

    def read(self) -> DataFrame:
        return read_landing_table(self._spark, self._landing, CLAIM, with_batches=True)

    def replace(self, df: DataFrame) -> None:
        replace_folder(
            self._spark,
            self._landing,
            lambda staging_path: write_table(df, staging_path, CLAIM, ["batch_no"]),
        )

    def superseded(self) -> list[str]:
        versions_path = get_versions_path(self._landing)
        return [
            f"{versions_path}/{name}"
            for name in Files(self._spark).names(versions_path)
        ]


@dataclass(frozen=True)
class ErasureReport:
    """The result of a customer erasure.

    ``accounts`` has one audit row per target, with a null control total on overflow.
    ``to_expire`` lists superseded folders that still contain erased rows.
    """

    accounts: DataFrame
    to_expire: list[str]


def find_orphaned_customers(
    serving_dfs: Iterable[DataFrame], policy_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Return the serving table keys that have no matching ``id`` in any policy table."""
    serving_keys = reduce(
        DataFrame.union, (df.select(df.columns[0]) for df in serving_dfs)
    ).toDF("customer_id")
    policy_ids = reduce(DataFrame.union, (df.select("id") for df in policy_dfs)).toDF(
        "customer_id"
    )
    return serving_keys.distinct().join(policy_ids.distinct(), "customer_id", "anti")


def _build_erasure_audit(
    spark: SparkSession,
    targets: Mapping[str, ErasureTarget],
    erasure_lookup: LookupTable,
) -> DataFrame:
    """Compute the expected effect of the erasure on every target in a single aggregation.

    Only erased customers need a distinct count, so retained rows reduce to one partial sum per task.
    """

    def build_audit_rows(name: str) -> DataFrame:
        target = targets[name]
        target_df = target.read().select(
            target.customer.alias("_customer"),
            lit(1).alias("rows"),
            target.amount.alias("amount"),
        )
        if erasure_lookup.bytes > BROADCAST_LIMIT_BYTES:
            # The lookup is too large to broadcast, so pre-aggregate to shuffle only one row per customer.
            target_df = target_df.groupBy("_customer").agg(
                count("*").alias("rows"), F.sum("amount").alias("amount")
            )
        erased_id = when(col("_listed"), col("_customer")).alias("erased")
        return erasure_lookup.attach(target_df, "left").select(
            lit(name).alias("store"), erased_id, "rows", "amount"
        )

    # Seed each target with a zero-count row so that empty targets also appear in the audit.
    seed_df = create_literal_df(
        spark,
        [(name, None, 0, 0) for name in targets],
        "store string, erased bigint, rows int, amount int",
    )
    by_store = reduce(
        DataFrame.union, map_concurrently(spark, targets, build_audit_rows), seed_df
    ).groupBy("store")
    is_retained = isnull("erased")
    return by_store.agg(
        F.sum("rows").alias("rows_before"),
        coalesce_zero(F.sum(when(is_retained, col("rows")))).alias("rows_after"),
        count_distinct("erased").alias("customers_erased"),
        F.sum(when(is_retained, col("amount"))).try_cast(TOTAL).alias("total_after"),
    )


def erase_customers(
    state_store: Store, customers: DataFrame, targets: Mapping[str, ErasureTarget]
) -> ErasureReport:
    """Delete all rows for the given ``customer_id`` values from each target, keeping rows with a null customer.

    The first call saves the customer list and audit in ``state_store``. Later calls ignore ``customers``,
    resume that same erasure, and are no-ops once it has finished. The library never deletes stored
    files, so the erasure is complete only after the data owner removes the ``to_expire`` folders.
    """
    if not state_store.snapshot().has(CUSTOMERS):
        with state_store.change() as txn:
            txn.replace(CUSTOMERS, customers.select("customer_id").dropna().distinct())
    erasure_lookup = LookupTable(
        state_store.read(CUSTOMERS).toDF("_customer").withColumn("_listed", lit(True)),
        ["_customer"],
    )
    if not state_store.snapshot().has(ERASURE_AUDIT):
        with state_store.change() as txn:
            txn.replace(
                ERASURE_AUDIT,
                _build_erasure_audit(state_store.spark, targets, erasure_lookup),
            )
    completed_targets = state_store.snapshot().marks
    for (name,) in (
        state_store.read(ERASURE_AUDIT)
        .filter(col("customers_erased") > 0)
        .select("store")
        .collect()
    ):
        if name not in completed_targets:
            target_df = targets[name].read()
            retained_df = erasure_lookup.attach(
                target_df.withColumn("_customer", targets[name].customer), "left_anti"
            )
            targets[name].replace(retained_df.select(*target_df.columns))
            with state_store.change() as txn:
                txn.marks[name] = 1
    return ErasureReport(
        state_store.read(ERASURE_AUDIT),
        [folder for target in targets.values() for folder in target.superseded()],
    )
