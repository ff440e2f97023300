"""Parse any number of uploaded CSV files in one scan, using each file's own header.

Spark's CSV reader applies one schema to all files in a scan, but senders reorder, add and omit
columns. The input is therefore a table of lines (``file_name``, ``line_no``, ``line_text``), and
each record is joined to its file's header. One scan handles all schemas, and no file has to fit in
a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from motorbook.functions.columns import (
    all_not_null,
    array_literal,
    evaluate_once,
    coalesce_zero,
)
from motorbook.functions.csv_text import split_fields
from motorbook.functions.json_text import encode_object, wire_text
from motorbook.functions.values import common_type, infer_narrowest_type, parse_value
from motorbook.operators.conform import parse_fields
from motorbook.operators.skew import LookupTable
from motorbook.schemas import TableSchema

# File names sort in delivery order, so these columns sort records in delivery order too.
DELIVERY_ORDER = ("file_name", "line_no")


def _get_header_lines(lines: DataFrame) -> DataFrame:
    first_line = min_by("line_text", "line_no").alias("line_text")
    return lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"), first_line)


def _headers(lines: DataFrame, schema: TableSchema) -> DataFrame:
    names = col("names")
    missing = sort_array(array_except(array_literal(schema.required_headers), names))
    unknown = sort_array(array_except(names, array_literal(schema.headers)))
    violations = concat(missing, unknown) if schema.closed else missing
    column_indices = transform(
        array_literal(schema.headers), lambda name: _index_of(names, name)
    )
    parsed_headers = _get_header_lines(lines).withColumn(
        "names", split_fields(col("line_text"))
    )
    return parsed_headers.select(
        "file_name",
        col("line_no").alias("header_line"),
        "names",
        (array_distinct(names) == names).alias("names_differ"),
        column_indices.alias("places"),
        (size(violations) == 0).alias("accepted"),
        missing.alias("missing_columns"),
        unknown.alias("unknown_columns"),
    )


def _index_of(names: Column, name: Column) -> Column:
    """Return the 0-based index of ``name`` in ``names``, or -1 if it is absent."""
    return (array_position(names, name) - 1).cast("int")


def filter_accepted_rows(records: DataFrame) -> DataFrame:
    """Filter the output of ``Uploads.records`` to rows from accepted files."""
    return records.filter("accepted").drop("accepted", "is_ragged")


class Uploads:
    """The uploaded files of one feed.

    A file's first line is its header, and each later non-blank line is a record. A file is accepted
    if it has every required column and, for a closed schema, no unknown columns. To read headers
    from a smaller table containing every file's first line, pass it as ``header_lines``.
    """

    def __init__(
        self,
        lines: DataFrame,
        schema: TableSchema,
        header_lines: DataFrame | None = None,
    ):
        self.layout = schema
        self._lines = lines.select(*DELIVERY_ORDER, "line_text")
        self._headers = LookupTable(
            _headers(self._lines if header_lines is None else header_lines, schema),
            ["file_name"],
        )

    def _split(self) -> DataFrame:
        non_blank_lines = self._lines.filter(trim("line_text") != "")
        records = self._headers.attach(non_blank_lines).filter(
            col("line_no") > col("header_line")
        )
        return records.withColumn(
            "fields", evaluate_once(split_fields(col("line_text")))
        )

    def text(self) -> DataFrame:
        """Return the records with a string column for each header in the schema."""
        string_columns = {
            name: F.expr(f"get(fields, places[{index}])")
            for index, name in enumerate(self.layout.headers)
        }
        return self._split().withColumns(string_columns)

    def verdicts(self) -> DataFrame:
        """Return each file's header validation result, including missing and unknown columns."""
        return self._headers.table.select(
            lit(self.layout.name).alias("feed"),
            "file_name",
            "accepted",
            "missing_columns",
            "unknown_columns",
        )

    def rejected(self) -> DataFrame:
        """Return the header validation results for rejected files."""
        return self.verdicts().filter(~col("accepted"))

    def records(self) -> DataFrame:
        """Return typed records from all files, with ``accepted`` and ``is_ragged`` flags."""
        raw_records = self.text().withColumn(
            "is_ragged", size("fields") != size("names")
        )
        return parse_fields(
            raw_records, self.layout, keep=[*DELIVERY_ORDER, "accepted", "is_ragged"]
        )

    def rows(self) -> DataFrame:
        """Return the records from accepted files, typed but not cleaned."""
        return filter_accepted_rows(self.records())

    def payloads(self) -> DataFrame:
        """Serialize each record of every file to a JSON payload keyed by the file's header names.

        Values are unchanged, missing values become empty strings, and fields beyond the header are dropped.
        """
        names = col("names")
        keys = array_distinct("names")
        aligned_values = transform(
            keys, lambda key: wire_text(get("fields", _index_of(names, key)))
        )
        matches_header = col("names_differ") & (size("fields") == size(names))
        record = when(matches_header, map_from_arrays(names, "fields")).otherwise(
            map_from_arrays(keys, aligned_values)
        )
        payload = encode_object(record)
        return self._split().select(*DELIVERY_ORDER, payload.alias("payload"))

    def validation(self, records: DataFrame | None = None) -> DataFrame:
        """Return each file's header validation result with its total, ragged and incomplete record counts.

        Pass already materialized ``records`` to avoid parsing the lines again.
        """
        records = self.records() if records is None else records
        count_exprs = {
            "records": count("*"),
            "ragged_records": count_if("is_ragged"),
            "incomplete_records": count_if(~all_not_null(self.layout.required_names)),
        }
        record_counts = records.groupBy("file_name").agg(
            *[expr.alias(name) for name, expr in count_exprs.items()]
        )
        header_results = self.verdicts()
        return header_results.join(record_counts, "file_name", "left").select(
            *header_results.columns,
            *[coalesce_zero(name).alias(name) for name in count_exprs],
        )

    def unreadable_values(self) -> DataFrame:
        """Return the non-empty numeric and date values in accepted files that fail to parse."""
        parse_errors = [
            when(
                (col(field.header) != "")
                & parse_value(col(field.header), field.type).isNull(),
                struct(
                    lit(field.header).alias("column_name"),
                    col(field.header).alias("raw_value"),
                    lit(field.required).alias("is_required"),
                ),
            )
            for field in self.layout.fields
            if field.type != "string"
        ]
        exploded = (
            self.text()
            .filter("accepted")
            .withColumn("finding", explode(array(*parse_errors)))
        )
        return exploded.filter(col("finding").isNotNull()).select(
            lit(self.layout.name).alias("feed"), *DELIVERY_ORDER, "finding.*"
        )

    def inferred_types(self) -> DataFrame:
        """Infer the narrowest type that fits all non-empty values, per file and column."""
        column_stats = (
            self._split()
            .select("file_name", posexplode("fields").alias("place", "value"))
            .filter(col("value") != "")
            .groupBy(
                "file_name", "place", infer_narrowest_type(col("value")).alias("type")
            )
            .count()
            .groupBy("file_name", "place")
            .agg(
                F.sum("count").alias("filled_values"),
                collect_set("type").alias("types"),
            )
        )
        header_columns = self._headers.table.select(
            "file_name", posexplode("names").alias("place", "column_name")
        )
        return header_columns.join(column_stats, ["file_name", "place"], "left").select(
            lit(self.layout.name).alias("feed"),
            "file_name",
            (col("place") + 1).alias("column_no"),
            "column_name",
            common_type(col("types")).alias("inferred_type"),
            coalesce_zero("filled_values").alias("filled_values"),
        )
