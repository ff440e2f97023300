"""The serving tables ``premium``, ``claims`` and ``risk``, and their Parquet implementation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from motorbook.functions.columns import money_sum
from motorbook.operators.merging import flag_new_keys, merge
from motorbook.operators.survivors import first_per_key
from motorbook.schemas import TableSchema
from motorbook.scratch import materialize
from motorbook.session import map_concurrently
from motorbook.sources.store import Store, Table


@dataclass(frozen=True)
class LoadReport:
    """Incoming and inserted row counts for a load, with control totals of the amount column."""

    rows_offered: int
    offered_total: Decimal
    rows_inserted: int
    inserted_total: Decimal


@dataclass(frozen=True)
class MergeReport:
    """Upsert row counts. ``rows`` is the merged table with ``outcome`` and ``previous_amount``."""

    inserted: int
    updated: int
    unchanged: int
    kept: int
    rows: DataFrame


class ServingStore(Protocol):
    """Storage interface for serving tables. Each write updates one table atomically."""

    spark: SparkSession

    def read(self, table_schema: TableSchema) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written."""

    def insert_absent(
        self, table_schema: TableSchema, offered: DataFrame
    ) -> LoadReport:
        """Insert rows whose key is not in the table. Existing rows are never modified."""

    def upsert(self, table_schema: TableSchema, source_df: DataFrame) -> MergeReport:
        """Insert rows with new keys and replace rows with matching keys. Other rows are retained."""


class InsertPlan:
    """Deduplicated incoming rows with new keys. Writing ``rows`` also collects the load metrics."""

    def __init__(
        self, offered: DataFrame, target_df: DataFrame, table_schema: TableSchema
    ):
        self._counted = Observation()
        is_absent = col("is_absent")
        amount = col(table_schema.amount)
        deduplicated_df = first_per_key(
            offered.select(*table_schema.names),
            [table_schema.key],
            table_schema.value_names,
        )
        flagged_df = flag_new_keys(
            deduplicated_df, target_df, table_schema.key
        ).observe(
            self._counted,
            count("*").alias("rows_offered"),
            money_sum(amount).alias("offered_total"),
            count_if(is_absent).alias("rows_inserted"),
            money_sum(when(is_absent, amount)).alias("inserted_total"),
        )
        self.rows = flagged_df.filter(is_absent).drop("is_absent")

    def report(self) -> LoadReport:
        return LoadReport(**self._counted.get)


def plan_merge(
    target_df: DataFrame, source_df: DataFrame, table_schema: TableSchema
) -> MergeReport:
    """Materialize an upsert in shared scratch storage so the result doesn't depend on the live table."""
    observation = Observation()
    outcome_counts = [
        count_if(col("outcome") == outcome).alias(outcome)
        for outcome in ("inserted", "updated", "unchanged", "kept")
    ]
    merged_df = materialize(
        merge(target_df, source_df, table_schema).observe(observation, *outcome_counts)
    )
    return MergeReport(**observation.get, rows=merged_df)


class ParquetServing:
    """Parquet-backed serving tables. An insert-only load writes just the new rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = Store(spark, path)

    def read(self, table_schema: TableSchema) -> DataFrame:
        return self.store.read(serving_table(table_schema))

    def restore(self, tables: Mapping[TableSchema, DataFrame]) -> None:
        """Overwrite the given tables. Each DataFrame must have one row per key."""
        with self.store.change() as txn:
            map_concurrently(
                self.spark,
                tables,
                lambda schema: txn.replace(serving_table(schema), tables[schema]),
            )

    def insert_absent(
        self, table_schema: TableSchema, offered: DataFrame
    ) -> LoadReport:
        with self.store.change() as txn:
            insert_plan = InsertPlan(
                offered, txn.read(serving_table(table_schema)), table_schema
            )
            txn.append(serving_table(table_schema), insert_plan.rows)
        return insert_plan.report()

    def upsert(self, table_schema: TableSchema, source_df: DataFrame) -> MergeReport:
        with self.store.change() as txn:
            report = plan_merge(
                txn.read(serving_table(table_schema)), source_df, table_schema
            )
            if report.inserted or report.updated:
                txn.replace(serving_table(table_schema), report.rows)
        return report


def serving_table(table_schema: TableSchema) -> Table:
    return Table(table_schema.name, table_schema.schema)
