"""Compare a DataFrame with the result of a DuckDB query over the same tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(warehouse_dir: str | Path, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_path in Path(warehouse_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.sql(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
        return conn.sql(query).to_arrow_table()


def _values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64()).to_pylist()
    if pa.types.is_floating(column.type):
        return [
            None if value is None else f"{value + 0.0:.12g}"
            for value in column.to_pylist()
        ]
    if pa.types.is_list(column.type):
        return [None if value is None else tuple(value) for value in column.to_pylist()]
    return column.to_pylist()


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Count each row's occurrences, ignoring order. Floats are rounded to 12 significant digits."""
    return Counter(zip(*map(_values, _as_arrow(data).columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus {unexpected[:3]}; {len(missing)} lacking {missing[:3]}"


def assert_matches_sql(
    data: DataFrame | pa.Table, warehouse_dir: str | Path, query: str
) -> None:
    """Assert that column names, types and rows match the query result. Types are not checked if it is empty."""
    actual = _as_arrow(data)
    expected = run_sql(warehouse_dir, query)
    assert actual.column_names == expected.column_names
    if expected.num_rows:
        assert list(map(_normalize_type, actual.schema.types)) == list(
            map(_normalize_type, expected.schema.types)
        ), (actual.schema, expected.schema)
    assert_rows_equal(actual, expected)
