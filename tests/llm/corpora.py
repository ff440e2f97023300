"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, length: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeilnorstué", k=rng.randrange(2, 9)))
        for _ in range(length)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"changed{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a document DataFrame with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", "web", None if text is None else len(text))
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, DOCUMENT_SCHEMA)


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
