"""A bounded-memory membership filter that lets workers skip strings a later exact join would drop."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, shiftright

from motorbook.llm.workers import with_computed_columns

_NUM_SLOTS = 1 << 23


def _hash_to_slot(key: str) -> int:
    return crc32(key.encode()) % _NUM_SLOTS


class MembershipFilter:
    """Single-hash Bloom filter over the ``keys`` of each string in a one-column table. May give false positives."""

    def __init__(self, strings: DataFrame, keys: Callable[[str], Iterable[str]]):
        def hash_batch(batch: pa.Array) -> dict[str, list[list[int]]]:
            return {
                "slots": [
                    list(map(_hash_to_slot, keys(string)))
                    for string in batch.to_pylist()
                ]
            }

        slots = with_computed_columns(
            strings.toDF("string"), col("string"), hash_batch, "slots array<int>"
        )
        slots_by_word = slots.select(explode("slots").alias("slot")).groupBy(
            shiftright("slot", 6)
        )
        self._words = dict(
            slots_by_word.agg(expr("bit_or(shiftleft(1L, slot & 63))")).collect()
        )

    def __bool__(self) -> bool:
        return bool(self._words)

    def __contains__(self, key: str) -> bool:
        slot = _hash_to_slot(key)
        return self._words.get(slot >> 6, 0) >> (slot & 63) & 1 == 1
