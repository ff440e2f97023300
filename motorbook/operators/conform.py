"""Conform data to a table schema, mapping between external headers and strings and typed columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from motorbook.errors import LayoutError, require_columns
from motorbook.functions.columns import all_not_null
from motorbook.functions.values import try_cast_value, parse_value, cast_value_strict
from motorbook.schemas import TableSchema


def union_sources(sources: Sequence[DataFrame]) -> DataFrame:
    """Union the sources by column name, adding each source's index as ``source_rank``.

    All sources must have the same columns, in any order.
    """
    column_sets = [set(source.columns) for source in sources]
    mismatched_cols = set.union(*column_sets) - set.intersection(*column_sets)
    if mismatched_cols:
        raise LayoutError(
            f"columns are missing from some sources: {', '.join(sorted(mismatched_cols))}"
        )
    ranked_dfs = [
        source.withColumn("source_rank", lit(rank))
        for rank, source in enumerate(sources)
    ]
    return reduce(DataFrame.unionByName, ranked_dfs)


def cast_fields(
    raw_df: DataFrame, schema: TableSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast a machine-generated export to the schema.

    Optional columns may be absent, and extra columns not in ``keep`` are dropped. A value that can't
    be cast becomes null, so the cleaning step drops and counts its row.
    """
    present_cols = set(require_columns(raw_df, schema.required_headers).columns)
    raw_cols = [
        col(header) if header in present_cols else lit(None)
        for header in schema.headers
    ]
    typed_cols = [
        try_cast_value(value, field.type).alias(field.name)
        for value, field in zip(raw_cols, schema.fields)
    ]
    return raw_df.select(*typed_cols, *keep)


def parse_fields(
    raw_df: DataFrame, schema: TableSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse user-submitted strings into typed columns using the ``parse_value`` rules."""
    typed_cols = [
        parse_value(col(field.header), field.type).alias(field.name)
        for field in schema.fields
    ]
    return raw_df.select(*keep, *typed_cols)


def cast_fields_strict(raw_df: DataFrame, schema: TableSchema) -> DataFrame:
    """Cast string columns to the schema before serving. A malformed number fails the job."""
    return raw_df.select(
        *[
            cast_value_strict(col(field.header), field.type, field.header).alias(
                field.name
            )
            for field in schema.fields
        ]
    )


def rename_to_headers(
    df: DataFrame, schema: TableSchema, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the schema's columns and rename them to their external header names."""
    return df.select(
        *[col(field.name).alias(field.header) for field in schema.fields], *keep
    )


def drop_incomplete(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Drop rows with a null in any required column. Empty strings don't count as missing."""
    return df.filter(all_not_null(schema.required_names))
