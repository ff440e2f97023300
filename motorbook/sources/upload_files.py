"""Read a directory of uploaded CSV files as a table of numbered lines.

An upload is a file identified by its relative path. A very large upload may instead be a
``file_name=NAME.parts`` subdirectory of part files, ordered by name. Uploads must appear
atomically: senders write to a name that starts with ``_`` or ``.`` and then rename.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from motorbook.errors import require_settings
from motorbook.files import Files, escape_glob
from motorbook.operators.skew import LookupTable
from motorbook.operators.uploads import DELIVERY_ORDER, Uploads
from motorbook.schemas import TableSchema
from motorbook.scratch import materialize
from motorbook.sources.moving import URI_PREFIX, move_all

_MULTIPART_PATH_PATTERN = r"^file_name=([^/]*)\.parts(/|$)"

# Makes Spark's CSV reader skip each file's header and leave the other lines unparsed. The separator
# is a Unicode noncharacter; if a line does contain it, the read fails.
WHOLE_LINE_DIALECT = {
    "header": "true",
    "sep": "\ufdd1",
    "quote": "\ufdd2",
    "escape": "\ufdd2",
    "mode": "FAILFAST",
}


class UploadFolder:
    """An upload directory or a single uploaded file. ``only`` filters by glob and disables recursive lookup."""

    def __init__(self, spark: SparkSession, path: str, only: str | None = None):
        require_settings(upload_location=path)
        self.spark = spark
        self._options = {"lineSep": "\n"} | (
            {"pathGlobFilter": only} if only else {"recursiveFileLookup": "true"}
        )
        self._files = Files(spark)
        self.path = self._files.qualified(path)
        self._base = (
            self.path.rpartition("/")[0]
            if self._files.is_file(self.path)
            else self.path
        )

    def lines(self) -> DataFrame:
        """Return the numbered lines of all current uploads."""
        return number_lines(self._scan(self.spark.read.format("text")))

    def uploads(self, feed: TableSchema, numbered: bool = True) -> Uploads:
        """Read the current uploads as files of the given feed.

        Line numbering materializes a copy of the data. If ``numbered`` is false and no upload is multipart,
        files are read in place and identified by URI, and lines of only control characters count as blank.
        """
        if numbered or self._files.count(self._base, "file_name=*.parts"):
            return Uploads(self.lines(), feed)
        reader = (
            self.spark.read.format("csv")
            .schema("value string")
            .options(**WHOLE_LINE_DIALECT)
        )
        records_df = self._scan(reader).withColumns(
            {"file_name": col("uri"), "line_no": lit(2**63 - 1)}
        )
        header_candidates_df = (
            self._scan(self.spark.read.format("text"))
            .filter((col("block") == 0) & col("line_text").rlike(r"[^\x00-\x20]"))
            .withColumns(
                {"file_name": col("uri"), "line_no": monotonically_increasing_id()}
            )
        )
        return Uploads(records_df, feed, header_candidates_df)

    def stream(self) -> DataFrame:
        """Stream the lines of new uploads. Pass each micro-batch to ``number_lines``.

        By default Spark skips files a week older than the newest, but copied files keep their modification time.
        """
        return self._scan(
            self.spark.readStream.format("text").option("maxFileAge", "36500d")
        )

    def restore(self, lines_df: DataFrame) -> None:
        """Write a table of lines back as uploads. Large files are written in parallel as part files."""
        multipart_df = lines_df.withColumn(
            "file_name", concat("file_name", lit(".parts"))
        )
        sorted_df = multipart_df.repartitionByRange(
            *DELIVERY_ORDER
        ).sortWithinPartitions(*DELIVERY_ORDER)
        sorted_df.select("file_name", "line_text").write.partitionBy("file_name").text(
            self.path
        )

    def move(
        self, validation_df: DataFrame, archive_dir: str, rejected_dir: str
    ) -> int:
        """Move ``accepted`` uploads to ``archive_dir`` and the rest to ``rejected_dir``. Return the number moved.

        Existing files are never overwritten, and uploads that no longer exist are skipped.
        """
        if not self._files.exists(self.path):
            return 0
        files_df = self._located(self.spark.read.format("binaryFile"))
        rel_path = _relative_path()
        entry = when(
            rel_path.rlike(_MULTIPART_PATH_PATTERN), substring_index(rel_path, "/", 1)
        ).otherwise(rel_path)
        entries_df = files_df.select(
            _upload_name().alias("file_name"), entry.alias("entry")
        ).distinct()
        target_dir = when(
            col("accepted"), self._files.qualified(archive_dir)
        ).otherwise(self._files.qualified(rejected_dir))
        path_cols = [
            concat_ws("/", parent, "entry") for parent in (lit(self._base), target_dir)
        ]
        # Materialize the list first, since a retried task couldn't list files that were already moved.
        moves_df = materialize(
            entries_df.join(validation_df, "file_name")
            .select(path_cols)
            .toDF("source", "target")
        )
        return move_all(moves_df, self.path)

    def _located(
        self, reader: DataFrameReader | DataStreamReader, *content_cols: Column
    ) -> DataFrame:
        return (
            reader.options(**self._options)
            .load(escape_glob(self.path))
            .select(
                col("_metadata.file_path").alias("uri"),
                lit(len(re.sub(URI_PREFIX, "", self._base).rstrip("/"))).alias(
                    "base_length"
                ),
                col("_metadata.file_block_start").alias("block"),
                *content_cols,
            )
        )

    def _scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return self._located(reader, rtrim("value", lit("\r")).alias("line_text"))


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _relative_path() -> Column:
    return substr(
        _percent_decode(regexp_replace("uri", URI_PREFIX, "")), col("base_length") + 2
    )


def _upload_name() -> Column:
    rel_path = _relative_path()
    multipart_name = _percent_decode(
        regexp_extract(rel_path, _MULTIPART_PATH_PATTERN, 1)
    )
    return when(rel_path.rlike(_MULTIPART_PATH_PATTERN), multipart_name).otherwise(
        rel_path
    )


def number_lines(scanned_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``line_text`` for scanned uploads without shuffling the text.

    Each task reads a file block in order and assigns consecutive IDs to its lines. The cumulative
    line count of the file's blocks then converts each ID to a line number.
    """
    indexed_df = materialize(
        scanned_df.withColumn("stamp", monotonically_increasing_id())
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("uri", "block")
    block_offsets_df = (
        indexed_df.groupBy("uri", "block", "base_length")
        .agg(F.max("stamp").alias("last_stamp"), count("*").alias("lines"))
        .withColumn("file_name", _upload_name())
        .withColumn("shift", F.sum("lines").over(cumulative_window) - col("last_stamp"))
        .select("uri", "block", "file_name", "shift")
    )
    joined_df = LookupTable(block_offsets_df, ["uri", "block"]).attach(indexed_df)
    return joined_df.select(
        "file_name", (col("stamp") + col("shift")).alias("line_no"), "line_text"
    )
