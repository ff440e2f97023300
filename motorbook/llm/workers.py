"""Helpers for running Python code on the executors in size-bounded chunks."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import motorbook
from motorbook.files import Files
from motorbook.llm.rows import column, get_passthrough_columns
from motorbook.scratch import create_scratch_folder

# Intermediate arrays take tens of times the memory of the chunk they are derived from.
CHUNK_BYTES = 1024 * 1024

# Several off-heap copies of an Arrow batch exist during transfer to Python. This size splits into four chunks.
BATCH_BYTES = 7 * CHUNK_BYTES // 2
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_ship_lock = threading.Lock()
_shipped_to: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the workers and cap the Arrow batch size unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip so workers can import it even if it is only installed on the driver."""
    sc = spark.sparkContext
    package_dir = Path(motorbook.__file__).parent
    with _ship_lock:
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        files = Files(spark)
        zip_path = (
            f"{create_scratch_folder(spark, 'code')}/motorbook-{uuid.uuid4().hex}.zip"
        )
        files.create(zip_path, buffer.getvalue())
        sc.addPyFile(files.qualified(zip_path))
        _shipped_to.add(sc.applicationId)


def pieces(values: pa.Array) -> Iterator[pa.Array]:
    """Split an array into chunks of at most ``CHUNK_BYTES``. An oversized value is yielded as its own chunk."""
    if len(values) > 1 and values.nbytes > CHUNK_BYTES:
        yield from pieces(values[: len(values) // 2])
        yield from pieces(values[len(values) // 2 :])
    elif len(values):
        yield values


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], dict[str, Any]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each chunk of ``input_col``.

    ``compute`` returns its results keyed by column name. Only ``input_col`` is serialized to Python,
    and no shuffle is needed.
    """
    prepare_workers(df.sparkSession)
    output_schema = ddl_to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in pieces(batch):
                yield pa.RecordBatch.from_pydict(
                    compute(chunk), output_schema
                ).to_struct_array()

    # The generator blocks predicate pushdown on the output columns, which would evaluate the UDF twice.
    return df.select(
        *map(column, get_passthrough_columns(df, output_schema.names)),
        inline(array(compute_udf(input_col))),
    )
