"""Read and write job inputs and results as CSV files with headers."""

from __future__ import annotations

import csv
import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from motorbook.errors import LayoutError
from motorbook.files import Files, escape_glob
from motorbook.functions.columns import evaluate_once
from motorbook.functions.csv_text import has_unclosed_quote, split_fields
from motorbook.operators.conform import (
    cast_fields,
    union_sources,
    cast_fields_strict,
    rename_to_headers,
)
from motorbook.schemas import CLAIM, TableSchema
from motorbook.scratch import create_empty_df
from motorbook.session import map_concurrently
from motorbook.sources.replacing import recover_folder_swap, replace_folder
from motorbook.sources.upload_files import WHOLE_LINE_DIALECT, UploadFolder

Dialect = Mapping[str, str]

# One record per line, with quotes escaped by doubling. Blank fields are null. Large files are splittable.
DEFAULT_DIALECT: Dialect = {"header": "true", "escape": '"', "enforceSchema": "false"}

# Quoted values may contain line breaks, so files are not splittable and must be of moderate size.
MULTILINE_DIALECT: Dialect = {**DEFAULT_DIALECT, "multiLine": "true"}

# Round-trips files written with WRITE_DIALECT, which are bounded in size. The null sentinel never
# matches a real value, so only an unquoted empty field is null, and "" remains an empty string.
LOSSLESS_DIALECT: Dialect = {
    **MULTILINE_DIALECT,
    "lineSep": "\n",
    "nullValue": uuid.uuid4().hex,
}

WRITE_DIALECT: Dialect = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "2000000",
}

_PART_FILE_GLOB = "part-*.csv"

# Marks every folder written with WRITE_DIALECT. Stores the header and, for results, the part file count.
_MARKER_FILE = "_WRITTEN"


def _build_marker_json(table_schema: TableSchema, part_count: int | None) -> str:
    return json.dumps({"header": table_schema.headers, "parts": part_count})


def mark_as_written(
    spark: SparkSession,
    folder: str,
    table_schema: TableSchema,
    part_count: int | None = None,
) -> None:
    Files(spark).create(
        f"{folder}/{_MARKER_FILE}", _build_marker_json(table_schema, part_count)
    )


def _read_marker_header(spark: SparkSession, path: str | list[str]) -> list[str] | None:
    """Return the marker's header if every path is a folder this library wrote, or a partition or file in one."""
    files, marker_paths = Files(spark), []
    for location in map(files.qualified, [path] if isinstance(path, str) else path):
        folder = location.rpartition("/")[0] if files.is_file(location) else location
        while not files.exists(f"{folder}/{_MARKER_FILE}"):
            folder, _, name = folder.rpartition("/")
            if "=" not in name:
                return None
        marker_paths.append(f"{folder}/{_MARKER_FILE}")
    return json.loads(files.read_text(marker_paths[0]))["header"]


def read_text(
    spark: SparkSession, path: str | list[str], dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Read all columns as strings, named by the header. The read fails if headers differ between files.

    Files written by this library always use ``LOSSLESS_DIALECT``, regardless of ``dialect``. With
    ``DEFAULT_DIALECT``, a line with an unclosed quote fails the read instead of passing as a complete record.
    """
    if header := _read_marker_header(spark, path):
        schema = StructType([StructField(name, StringType()) for name in header])
        return (
            spark.read.schema(schema)
            .options(**LOSSLESS_DIALECT)
            .csv(path, recursiveFileLookup=True)
        )
    if dialect == DEFAULT_DIALECT:
        return _read_lines(spark, path)
    return spark.read.options(**dialect).csv(path, recursiveFileLookup=True)


def _read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    lines = spark.read.options(**WHOLE_LINE_DIALECT).csv(
        path, enforceSchema=False, recursiveFileLookup=True
    )
    if not lines.columns:
        return lines
    header = next(csv.reader(lines.columns[:1]))
    line = col("line")
    names = [
        name if name and header.count(name) == 1 else f"{name}_c{index}"
        for index, name in enumerate(header)
    ]
    error_message = concat(
        lit("unclosed quote; values with line breaks need the multiline dialect: "),
        line,
    )
    fields = when(has_unclosed_quote(line), raise_error(error_message)).otherwise(
        split_fields(line)
    )
    parsed_df = lines.toDF("line").select(evaluate_once(fields).alias("fields"))
    return parsed_df.selectExpr(
        *(f"nullif(get(fields, {index}), '')" for index in range(len(names)))
    ).toDF(*names)


def read_inferred(
    spark: SparkSession, path: str, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Read a CSV file with schema inference, which costs an extra scan."""
    dialect = LOSSLESS_DIALECT if _read_marker_header(spark, path) else dialect
    return spark.read.options(**dialect).csv(
        path, inferSchema=True, recursiveFileLookup=True
    )


def read_table(
    spark: SparkSession,
    path: str,
    table_schema: TableSchema,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Read the schema's columns and cast them to their declared types. Fails if a required column is missing."""
    return cast_fields(read_text(spark, path, dialect), table_schema)


def read_branches(
    spark: SparkSession, paths: Sequence[str], dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Union the branch claim files into one typed DataFrame. ``source_rank`` is the position in ``paths``."""
    claims = union_sources(
        map_concurrently(spark, paths, lambda path: read_text(spark, path, dialect))
    )
    return cast_fields(claims, CLAIM, keep=["source_rank"])


def write_table(
    df: DataFrame, path: str, table_schema: TableSchema, split_by: Sequence[str] = ()
) -> None:
    """Write CSV part files with headers to a new folder, partitioned by ``split_by``."""
    writer = rename_to_headers(df, table_schema, keep=split_by).write.options(
        **WRITE_DIALECT
    )
    writer.partitionBy(*split_by).csv(path)
    mark_as_written(
        df.sparkSession,
        path,
        table_schema,
        Files(df.sparkSession).count(path, _PART_FILE_GLOB),
    )


def overwrite_result(df: DataFrame, path: str, table_schema: TableSchema) -> None:
    """Overwrite a job's previous result with new CSV part files, including headers.

    The new result is swapped in only once fully written, so a failed job leaves the previous one
    intact. Nothing is deleted: the previous result is archived in ``get_versions_path(path)``. To guard
    against a mistyped path, a location containing anything other than a result is rejected.
    """
    files = Files(df.sparkSession)
    if files.is_file(path) or files.count(path) > files.count(
        path, f"{{{_PART_FILE_GLOB},_SUCCESS,{_MARKER_FILE}}}"
    ):
        raise FileExistsError(f"{path} holds something other than an earlier result")
    replace_folder(
        df.sparkSession,
        path,
        lambda staging_path: write_table(df, staging_path, table_schema),
    )


def read_written_result(
    spark: SparkSession, folder: str, table_schema: TableSchema
) -> DataFrame:
    """Read a folder written by ``overwrite_result`` using the schema's types."""
    recover_folder_swap(spark, folder)
    return (
        spark.read.schema(table_schema.schema)
        .options(**WRITE_DIALECT)
        .csv(escape_glob(folder), mode="FAILFAST")
    )


def read_result(
    spark: SparkSession, folder: str, table_schema: TableSchema
) -> DataFrame:
    """Read each ``part-*.csv`` in a result folder using its own header, and cast to the serving types.

    Returns no rows if there are no part files. A malformed number fails any action that reads it. Headers
    are read up front only if the folder has no matching marker; otherwise the scan just validates them.
    """
    recover_folder_swap(spark, folder)
    files = Files(spark)
    marker_path = f"{folder}/{_MARKER_FILE}"
    if not (part_count := files.count(folder, _PART_FILE_GLOB)):
        return create_empty_df(spark, table_schema.schema)
    if files.exists(marker_path) and files.read_text(marker_path) == _build_marker_json(
        table_schema, part_count
    ):
        reader = spark.read.schema(table_schema.text_schema).options(
            **LOSSLESS_DIALECT, pathGlobFilter=_PART_FILE_GLOB
        )
        return cast_fields_strict(reader.csv(escape_glob(folder)), table_schema)
    uploads = UploadFolder(spark, folder, only=_PART_FILE_GLOB).uploads(
        table_schema, numbered=False
    )
    if rejected := uploads.rejected().first():
        raise LayoutError(
            f"{rejected.file_name}: required columns are missing: {', '.join(rejected.missing_columns)}"
        )
    return cast_fields_strict(
        uploads.text().replace("", None, table_schema.headers), table_schema
    )
