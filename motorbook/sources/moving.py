"""Move files in bulk without collecting all their paths on the driver."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, zeroifnull

from motorbook.files import Files
from motorbook.session import map_concurrently

URI_PREFIX = r"^[^:/]+:(//[^/]*)?"

_MOVES_PER_THREAD, _MOVES_AT_ONCE = 10, 1000


def move_all(moves: DataFrame, filesystem_uri: str) -> int:
    """Move each ``source`` file or folder to its ``target`` and return the number moved.

    Both are URIs on the same file system as ``filesystem_uri``. Existing targets and missing sources
    are skipped, so the operation is idempotent. Moves run on the executors if Arrow supports renames
    on that file system. Otherwise the paths are streamed through the driver in bounded batches.
    """
    filesystem = _renaming_system(filesystem_uri)
    if filesystem is None:
        return _move_through_hadoop(moves)

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moved_count = 0
        for source, target in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            if [
                info.type == fs.FileType.NotFound
                for info in filesystem.get_file_info([source, target])
            ] == [False, True]:
                filesystem.create_dir(target.rpartition("/")[0])
                filesystem.move(source, target)
                moved_count += 1
        yield pa.record_batch({"moved": [moved_count]})

    paths = moves.select(
        *(
            regexp_replace(name, URI_PREFIX, "").alias(name)
            for name in ("source", "target")
        )
    )
    return (
        paths.mapInArrow(move_partition, "moved bigint")
        .agg(zeroifnull(F.sum("moved")))
        .first()[0]
    )


def _renaming_system(uri: str) -> fs.FileSystem | None:
    if not uri.startswith(("file:", "hdfs:")):
        return None
    try:
        return fs.FileSystem.from_uri(f"{re.match(URI_PREFIX, uri).group()}/")[0]
    except OSError:
        return None


def _move_through_hadoop(moves: DataFrame) -> int:
    spark = moves.sparkSession
    files = Files(moves.sparkSession)

    def move_files(path_pairs: Iterable[tuple[str, str]]) -> int:
        return sum(
            files.exists(source) and files.move(source, target)
            for source, target in path_pairs
        )

    batches = batched(
        moves.select("source", "target").toLocalIterator(), _MOVES_AT_ONCE
    )
    return sum(
        sum(map_concurrently(spark, batched(batch, _MOVES_PER_THREAD), move_files))
        for batch in batches
    )
