"""Skew-aware joins that stay parallel when a hot key, such as a fleet account, dominates a table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from motorbook.functions.columns import array_literal
from motorbook.scratch import materialize_with_metrics
from motorbook.session import get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# Hot keys are detected from a small sample. Sampling only affects how the work is partitioned; every
# row is still processed, and results don't depend on which keys are detected.
_PROBE_SHARE = 0.02
_MIN_PROBE_HITS = 10

# Keep salt buckets much smaller than a partition so they distribute evenly.
_PIECES_PER_PARTITION = 16

# The column that holds each row's salt bucket.
PIECE = "_salt"


def _find_hot_key_shares(
    rows: DataFrame, keys: Sequence[str], partitions: int
) -> dict[int, float]:
    """Map the hash of each hot key to its estimated fraction of the rows.

    A key is hot if it would fill at least half a shuffle partition. There can be at most two such
    keys per partition, which bounds the data collected to the driver.
    """
    max_hot_keys = 2 * partitions
    counts = dict(
        rows.select(*keys)
        .sample(_PROBE_SHARE, seed=1)
        .select(xxhash64(*keys).alias("key"))
        .rollup("key")
        .count()
        .filter(col("count") >= _MIN_PROBE_HITS)
        .orderBy(desc("count"), "key")
        .take(max_hot_keys + 1)
    )
    total = counts.pop(None, 0)
    return {
        key_hash: count / total
        for key_hash, count in counts.items()
        if count * max_hot_keys >= total
    }


def build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys too frequent for one task, or None if there are none."""
    shares = _find_hot_key_shares(rows, keys, get_shuffle_partitions(rows.sparkSession))
    return xxhash64(*keys).isin(*shares) if shares else None


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
    keep_pieces: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``table`` with one row per key, salting hot keys to mitigate skew.

    Supports inner, left, semi and anti joins, and both sides may be of any size. Each hot key gets
    salt buckets in proportion to its share of the rows, and its ``table`` row is replicated to each
    bucket; other keys are joined as usual. The salt is derived from a row's values and partition
    id, so it is deterministic across task retries.

    Hot key detection scans the join keys of ``rows``. If they are expensive to compute, pass a cheaper
    DataFrame with a similar key distribution as ``probe``.

    An unsalted join co-locates each key's rows, so grouping by key needs no further shuffle. With
    ``keep_pieces``, a join that applied salting also returns the ``PIECE`` column, and the same holds
    for grouping by key and salt. Salts then start at 1 for hot keys and are 0 for all other keys.
    """
    probe = rows if probe is None else probe
    if (
        not rows.select(*keys).dtypes
        == table.select(*keys).dtypes
        == probe.select(*keys).dtypes
    ):
        raise TypeError(
            f"join keys must have the same types on both sides: {', '.join(keys)}"
        )
    # Halve the rows per task when it must buffer them for both the join and the caller's aggregation.
    partitions = get_shuffle_partitions(rows.sparkSession) * (2 if keep_pieces else 1)
    shares = _find_hot_key_shares(probe, keys, partitions)
    if not shares:
        return rows.join(table, list(keys), how)
    key_hash = xxhash64(*keys)
    total_buckets = _PIECES_PER_PARTITION * partitions
    bucket_counts = array_literal(
        (math.ceil(share * total_buckets) for share in shares.values()), "int"
    )
    buckets_by_key = map_from_arrays(array_literal(shares, "bigint"), bucket_counts)
    is_hot = key_hash.isin(*shares)
    num_buckets = when(is_hot, buckets_by_key[key_hash]).otherwise(1)
    hashable_columns = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted = rows.withColumn(
        PIECE, pmod(F.hash(spark_partition_id(), *hashable_columns), num_buckets)
    )
    replicated = table.withColumn(PIECE, explode(sequence(lit(0), num_buckets - 1)))
    if not keep_pieces:
        return salted.join(replicated, [*keys, PIECE], how).drop(PIECE)
    salted, replicated = (
        side.withColumn(PIECE, col(PIECE) + is_hot.cast("int"))
        for side in (salted, replicated)
    )
    return salted.join(
        replicated.repartition(partitions, *keys, PIECE), [*keys, PIECE], how
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's broadcast size as 16 bytes per column plus its variable-length values."""
    variable_length_columns = [
        name
        for name, dtype in table.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    size_exprs = [
        f"ifnull(octet_length(string(`{name}`)), 0)" for name in variable_length_columns
    ]
    return expr(" + ".join([str(16 * len(table.columns)), *size_exprs]))


class LookupTable:
    """A table with one row per key that is usually small but has no fixed size limit.

    It is materialized and measured once. Up to ``BROADCAST_LIMIT_BYTES`` it is broadcast to avoid
    shuffling the other side of the join; above that it falls back to a salted join.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table, metrics = materialize_with_metrics(
            table, bytes=F.sum(_estimate_row_bytes(table))
        )
        self.keys = list(keys)
        self.bytes = metrics["bytes"] or 0

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        if self.bytes <= BROADCAST_LIMIT_BYTES:
            return rows.join(broadcast(self.table), self.keys, how)
        return salted_join(rows, self.table, self.keys, how)
