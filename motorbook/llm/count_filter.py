"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom Filter Language Models", 2007).

A count is quantised to a level equal to its bit length. The key is inserted once for each level
up to that one, and a lookup probes successive levels until one is missing. Lookups never
underestimate the level, and overestimate it by one about 2% of the time.

The key space is range-partitioned into shards, each sized for its entries. This makes the error
rate independent of the corpus and lets shards be built and queried independently.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np

from motorbook.llm.words import mix64

SHARD_SCHEMA = "shard int, cells binary, exact_keys binary, exact_counts binary"

_BITS_PER_ENTRY, _BITS_SET = 10, 5
_MAX_LEVEL = 63


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition the keys, so that sorted keys get non-decreasing shard ids."""
    return ((keys >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return np.where(levels > 0, (3 * 2.0 ** (levels - 1.0) - 1) / 2, 0.0)


def _hash_to_cells(
    keys: np.ndarray, level: int, n_cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's cell index and bitmask. Its bits share one 64-bit cell, so a probe is one memory access."""
    hashes = mix64(keys + np.uint64(level))
    bitmasks = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_SET):
        bitmasks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * n_cells >> 32).astype(np.int64), bitmasks


def build_shard(
    shard_id: int, keys: np.ndarray, counts: np.ndarray, exact_mask: np.ndarray
) -> dict[str, Any]:
    """Build a ``SHARD_SCHEMA`` row from sorted keys, also storing exact counts where ``exact_mask`` is true."""
    levels = np.frexp(counts)[1]
    cells = np.zeros(levels.sum() * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        np.bitwise_or.at(
            cells, *_hash_to_cells(keys[levels >= level], level, np.uint64(len(cells)))
        )
    arrays = {
        "cells": cells,
        "exact_keys": keys[exact_mask],
        "exact_counts": counts[exact_mask].astype(np.int64),
    }
    return {"shard": shard_id} | {
        name: values.tobytes() for name, values in arrays.items()
    }


@dataclass(frozen=True)
class CountFilter:
    """A contiguous range of shards, out of ``shards`` in total, concatenated into one array of cells."""

    shards: int
    first_shard: int
    cells: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    exact_keys: np.ndarray
    exact_counts: np.ndarray

    @classmethod
    def of(
        cls,
        rows: Iterable[Mapping[str, Any]],
        n_shards: int,
        cell_bytes: int,
        shard_range: range | None = None,
    ) -> CountFilter:
        """Build a filter from ``SHARD_SCHEMA`` rows in any order. Missing shards map to the empty cell at index 0.

        The filter supports lookups for keys in ``shard_range``, which defaults to all shards.
        """
        shard_range = range(n_shards) if shard_range is None else shard_range
        cells = np.zeros(cell_bytes // 8 + 1, np.uint64)
        offset = 1
        starts = np.zeros(len(shard_range), np.int64)
        sizes = np.ones(len(shard_range), np.uint64)
        keys = [b""] * len(shard_range)
        counts = [b""] * len(shard_range)
        for row in rows:
            idx = row["shard"] - shard_range.start
            shard_cells = np.frombuffer(row["cells"], np.uint64)
            starts[idx], sizes[idx], cells[offset : offset + len(shard_cells)] = (
                offset,
                len(shard_cells),
                shard_cells,
            )
            keys[idx], counts[idx], offset = (
                row["exact_keys"],
                row["exact_counts"],
                offset + len(shard_cells),
            )
        exact_arrays = np.frombuffer(b"".join(keys), np.uint64), np.frombuffer(
            b"".join(counts), np.int64
        )
        return cls(n_shards, shard_range.start, cells, starts, sizes, *exact_arrays)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        shard_indices = assign_shards(keys, self.shards) - self.first_shard
        levels = np.zeros(len(keys), np.uint8)
        active = np.arange(len(keys))
        for level in range(1, _MAX_LEVEL + 1):
            cell_indices, bitmasks = _hash_to_cells(
                keys[active], level, self.sizes[shard_indices[active]]
            )
            active = active[
                self.cells[self.starts[shard_indices[active]] + cell_indices] & bitmasks
                == bitmasks
            ]
            if not len(active):
                break
            levels[active] = level
        return levels

    def exact(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's exact count, or 0 if none was stored."""
        if not len(self.exact_keys):
            return np.zeros(len(keys), np.int64)
        indices = np.minimum(
            np.searchsorted(self.exact_keys, keys), len(self.exact_keys) - 1
        )
        return np.where(self.exact_keys[indices] == keys, self.exact_counts[indices], 0)
