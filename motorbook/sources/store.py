"""Parquet tables with atomic commits on any file system.

Each write goes to a new directory, and a small commit manifest then lists the directories of every
table. Readers see the previous snapshot until the manifest exists, so a failed job needs no recovery.
Data files are never modified or deleted; ``Store.unused_folders`` lists those that can be expired.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from motorbook.errors import ConcurrentChangeError, require_settings
from motorbook.files import Files, escape_glob
from motorbook.scratch import create_empty_df


@dataclass(frozen=True)
class Table:
    """A table in a store. Its committed directories can be read directly by any Parquet reader."""

    name: str
    schema: str


class Snapshot:
    """The store as of one commit. Its DataFrames stay valid after later commits."""

    def __init__(
        self, store: Store, folders: dict[str, list[str]], marks: dict[str, int]
    ):
        self.spark = store.spark
        self.path = store.path
        self.folders = folders
        self.marks = marks

    def has(self, table: Table) -> bool:
        return table.name in self.folders

    def locations(self, table: Table) -> list[str]:
        """Return the paths of the table's data directories."""
        return [f"{self.path}/{folder}" for folder in self.folders.get(table.name, [])]

    def read(self, table: Table) -> DataFrame:
        return self._scan(table, self.folders.get(table.name, []))

    def read_parts(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions of a table written by ``replace_parts``, pruning the rest."""
        folders = self.folders.get(table.name, [])
        return self._scan(
            table,
            [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ],
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, table.schema)
        paths = [escape_glob(f"{self.path}/{folder}") for folder in folders]
        return self.spark.read.schema(table.schema).parquet(*paths)


class Change(Snapshot):
    """A transaction that reads its own writes. Other readers see them only after the commit."""

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows and return a scan of the written files, so reusing them avoids recomputation."""
        folder = self._write(table, df)
        self.folders.setdefault(table.name, []).append(folder)
        return self._scan(table, [folder])

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table and return a scan of the written files."""
        self.folders[table.name] = [self._write(table, df)]
        return self.read(table)

    def clear(self, table: Table) -> None:
        self.folders[table.name] = []

    def replace_parts(
        self,
        table: Table,
        df: DataFrame,
        partition_col: Column,
        partitions: Collection[str] = (),
    ) -> None:
        """Replace the given partitions with ``df``, partitioned by ``partition_col``. Others are retained.

        Range partitioning on the partition value and first column spreads large partitions across tasks.
        """
        folder = self._new_folder(table)
        conformed_df = _conform_to_schema(df, table)
        partitioned_df = conformed_df.withColumn(
            "part", partition_col
        ).repartitionByRange("part", conformed_df.columns[0])
        partitioned_df.write.partitionBy("part").parquet(f"{self.path}/{folder}")
        new_partitions = Files(self.spark).names(f"{self.path}/{folder}", "part=*")
        retained_folders = [
            path
            for path in self.folders.get(table.name, [])
            if _parse_partition_value(path) not in partitions
        ]
        self.folders[table.name] = [
            *retained_folders,
            *(f"{folder}/{name}" for name in new_partitions),
        ]

    def _new_folder(self, table: Table) -> str:
        return f"{table.name}/{uuid.uuid4().hex}"

    def _write(self, table: Table, df: DataFrame) -> str:
        folder = self._new_folder(table)
        _conform_to_schema(df, table).write.parquet(f"{self.path}/{folder}")
        return folder


class Store:
    """A directory of tables that are committed together, with one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        require_settings(store=path)
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = Files(spark)

    def snapshot(self) -> Snapshot:
        return Snapshot(self, **self._state(self._commits()))

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Open a transaction that commits on exit. Nothing is committed if the block raises."""
        commit_count = self._commits()
        txn = Change(self, **self._state(commit_count))
        yield txn
        manifest = json.dumps({"folders": txn.folders, "marks": txn.marks})
        if not self._files.create(self._commit_path(commit_count), manifest):
            raise ConcurrentChangeError(f"{self.path} was changed by another writer")

    def unused_folders(self) -> list[str]:
        """List directories the latest commit doesn't reference: overwritten data and uncommitted writes."""
        unreferenced = []
        for table_name, folders in self.snapshot().folders.items():
            referenced, referenced_roots = set(folders), {
                folder.partition("/part=")[0] for folder in folders
            }
            for write_dir in (
                f"{table_name}/{entry}"
                for entry in self._files.names(f"{self.path}/{table_name}")
            ):
                if write_dir not in referenced_roots:
                    unreferenced.append(write_dir)
                elif write_dir not in referenced:
                    partition_dirs = (
                        f"{write_dir}/{name}"
                        for name in self._files.names(
                            f"{self.path}/{write_dir}", "part=*"
                        )
                    )
                    unreferenced += [
                        path for path in partition_dirs if path not in referenced
                    ]
        return [f"{self.path}/{folder}" for folder in unreferenced]

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:08d}.json"

    def _commits(self) -> int:
        return self._files.sequence_length(self._commit_path)

    def _state(self, commit_count: int) -> dict:
        if not commit_count:
            return {"folders": {}, "marks": {}}
        return json.loads(self._files.read_text(self._commit_path(commit_count - 1)))


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("/part=")[2]


def _conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    return df.to(StructType.fromDDL(table.schema))
