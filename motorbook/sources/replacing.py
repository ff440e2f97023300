"""Crash-safe folder replacement: an interruption at any point leaves the old or new version intact."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from motorbook.errors import ConcurrentChangeError
from motorbook.files import Files


def get_versions_path(path: str) -> str:
    """Return the hidden sibling folder that stores replaced and unfinished versions of ``path``."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}_{name}_versions"


def replace_folder(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` to create a staging folder, then swap it in at ``path``. Nothing is deleted."""
    files = Files(spark)
    recover_folder_swap(spark, path)
    version_prefix = f"{get_versions_path(path)}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    write(f"{version_prefix}-unfinished")
    if files.exists(path):
        files.move(path, f"{version_prefix}-replaced")
    _swap_in_version(files, version_prefix, path)


def recover_folder_swap(spark: SparkSession, path: str) -> None:
    """Complete a swap interrupted between its two renames, when the new version was already fully written."""
    files = Files(spark)
    if not files.exists(path):
        for replaced_name in files.names(get_versions_path(path), "*-replaced")[-1:]:
            _swap_in_version(
                files,
                f"{get_versions_path(path)}/{replaced_name.removesuffix('-replaced')}",
                path,
            )


def _swap_in_version(files: Files, version_prefix: str, path: str) -> None:
    """Move the staged version to ``path``, preserving any progress that a stream stored in the old folder."""
    staging_path = f"{version_prefix}-unfinished"
    progress_path = f"{version_prefix}-replaced/_progress"
    if files.exists(staging_path):
        if files.exists(progress_path):
            files.move(progress_path, f"{staging_path}/_progress")
        if not files.move(staging_path, path) and files.exists(staging_path):
            raise ConcurrentChangeError(f"another job is writing to {path}")
