"""Partitioned tables that let a batch read and rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from motorbook.scratch import materialize_with_metrics, release, create_scratch_folder
from motorbook.sources.store import Change, Snapshot, Table

# The bucket count is read on a store's first write and then persisted in the store.
BUCKETS_SETTING = "spark.motorbook.buckets"
DEFAULT_BUCKETS = 8

Partitioner = Callable[[Snapshot], Column]


def partition_by_hash(column_name: str) -> Partitioner:
    """Return a partitioner that hashes a column into the store's configured number of buckets."""

    def get_bucket(snapshot: Snapshot) -> Column:
        num_buckets = snapshot.marks.setdefault(
            "buckets",
            int(snapshot.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))),
        )
        return pmod(xxhash64(col(column_name).cast("string")), lit(num_buckets))

    return get_bucket


BY_CUSTOMER = partition_by_hash("customer_id")


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A table partitioned by ``division``, which must map each key to one of a bounded set of partitions."""

    division: Partitioner

    def touched(self, snapshot: Snapshot, rows: DataFrame) -> list[str]:
        """Return the partitions that ``rows`` belong to."""
        return rows.agg(self._parts(snapshot)).first()[0]

    def write(
        self, change: Change, rows: DataFrame, partitions: Collection[str] = ()
    ) -> None:
        """Overwrite the given partitions with ``rows``."""
        change.replace_parts(self, rows, self.division(change), partitions)

    def merge(
        self,
        change: Change,
        rows: DataFrame,
        reduce_by_key: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge rows into the table. ``reduce_by_key`` reduces any mix of stored and new rows to one per key."""
        if not change.locations(self):
            self.write(change, reduce_by_key(rows))
            return
        incoming_df, metrics = materialize_with_metrics(
            reduce_by_key(rows), parts=self._parts(change)
        )
        if partitions := metrics["parts"]:
            stored_df = change.read_parts(self, partitions)
            self.write(
                change,
                reduce_by_key(stored_df.union(incoming_df.select(*stored_df.columns))),
                partitions,
            )
        release(incoming_df)

    def _parts(self, snapshot: Snapshot) -> Column:
        return collect_set(self.division(snapshot).cast("string"))


class PartitionedCache:
    """Lookup data shared by all batches in a run, computed once and partitioned like the store's tables."""

    def __init__(self, rows: DataFrame, partitioner: Partitioner):
        self._rows, self._division = rows, partitioner
        self._copies: dict[str, DataFrame] = {}

    def read_parts(self, snapshot: Snapshot, partitions: Collection[str]) -> DataFrame:
        if snapshot.path not in self._copies:
            partitioned_df = self._rows.withColumn(
                "part", self._division(snapshot).cast("string")
            )
            path = f"{create_scratch_folder(snapshot.spark)}/rows"
            partitioned_df.hint("rebalance", "part").write.partitionBy("part").parquet(
                path
            )
            self._copies[snapshot.path] = snapshot.spark.read.schema(
                partitioned_df.schema
            ).parquet(path)
        return (
            self._copies[snapshot.path]
            .filter(col("part").isin(list(partitions)))
            .drop("part")
        )
