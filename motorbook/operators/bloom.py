"""A distributed Bloom filter, built, stored and probed as a table so it never has to fit on one machine.

It is a split-block filter: each key hashes to one row of eight 64-bit words and sets one bit in each.
At 12 bits per key, the false positive rate is about 0.5%.
"""

from __future__ import annotations

import json
import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from motorbook.files import Files, escape_glob

_WORD_COLUMNS = tuple(f"word{i}" for i in range(8))
_SCHEMA = ", ".join(f"{name} bigint" for name in ("block", *_WORD_COLUMNS))
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)
_BLOCKS_PER_FILE = 2_000_000


def _block_index(key: Column, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks))


def _bit_masks(key: Column) -> dict[str, Column]:
    """Return the key's single-bit mask for each word, using consecutive six-bit slices of a second hash."""
    second_hash = xxhash64(key, lit(1))
    bit_offsets = (
        shiftrightunsigned(second_hash, 6 * i).bitwiseAND(63)
        for i in range(len(_WORD_COLUMNS))
    )
    one = lit(1).cast("bigint")
    return {
        word: call_function("shiftleft", one, offset.cast("int"))
        for word, offset in zip(_WORD_COLUMNS, bit_offsets)
    }


def write_bloom_filter(
    df: DataFrame, key_col: str, path: str, bits_per_key: int = 12
) -> None:
    """Build a Bloom filter on the integer column ``key_col`` and write it to a new directory."""
    keys_df = df.select(col(key_col).cast("bigint").alias("key")).dropna()
    n_blocks = max(
        1, math.ceil(keys_df.distinct().count() * bits_per_key / _BLOCK_BITS)
    )
    blocks_df = keys_df.groupBy(_block_index(col("key"), n_blocks).alias("block")).agg(
        *[bit_or(mask).alias(word) for word, mask in _bit_masks(col("key")).items()]
    )
    blocks_df.repartition(
        math.ceil(n_blocks / _BLOCKS_PER_FILE), "block"
    ).write.parquet(path)
    Files(df.sparkSession).create(
        f"{path}/_filter.json", json.dumps({"blocks": n_blocks})
    )


def probe_bloom_filter(
    df: DataFrame, key_col: str, path: str, output_col: str
) -> DataFrame:
    """Add the membership flag ``output_col`` to rows with distinct keys. False means definitely absent."""
    spark = df.sparkSession
    key = col(key_col).cast("bigint")
    n_blocks = json.loads(Files(spark).read_text(f"{path}/_filter.json"))["blocks"]
    blocks_df = spark.read.schema(_SCHEMA).parquet(escape_glob(path))
    all_bits_set = reduce(
        operator.and_,
        (col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(key).items()),
    )
    joined_df = df.withColumn("block", _block_index(key, n_blocks)).join(
        blocks_df, "block", "left"
    )
    return joined_df.select(
        *df.columns, all_bits_set.eqNullSafe(True).alias(output_col)
    )
