"""Intermediate tables written to the cluster's shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from motorbook.errors import MissingSettingError
from motorbook.files import Files
from motorbook.session import is_local

_temporary_tables: ContextVar[list[DataFrame]] = ContextVar("short_lived")
_folder_by_table: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, label: str = "work") -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application.

    Only a local session may leave that setting out; it then uses the machine's temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise MissingSettingError(
            "spark.checkpoint.dir must name a folder that all executors share"
        )
    return Files(spark).temporary_folder(
        checkpoint_dir or tempfile.gettempdir(), f"motorbook-{label}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and read them back, truncating their lineage."""
    folder = create_scratch_folder(rows.sparkSession)
    rows.write.parquet(f"{folder}/rows")
    table = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
    _folder_by_table[table] = folder
    _temporary_tables.get([]).append(table)
    return table


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the table with the aggregate metrics observed during the write."""
    observation = Observation()
    table = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return table, observation.get


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by ``materialize``. The tables must not be read afterwards."""
    for table in tables:
        if folder := _folder_by_table.pop(table, None):
            Files(table.sparkSession).remove_temporary(folder)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Release all tables materialized within the block on exit."""
    tables: list[DataFrame] = []
    token = _temporary_tables.set(tables)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        release(*tables)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal expressions, so reading it needs no Python workers."""
    records = [struct(*map(lit, row)).cast(StructType.fromDDL(schema)) for row in rows]
    return (
        spark.range(1, numPartitions=1).select(inline(array(*records)))
        if records
        else create_empty_df(spark, schema)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
