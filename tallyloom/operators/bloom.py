"""Pre-filter a large table with a Bloom filter when the key set is too large to broadcast.

Implements the split block Bloom filter of Putze et al. (2007): each key maps to one block of eight
words and sets one bit in each word. Each block is stored as a row, so building the filter is an
aggregation and probing it is a broadcast join, both of which run in compiled code.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16
# Caps the filter at 64 MB. At MAX_KEYS keys, the false positive rate is about one in six.
MAX_BLOCKS = 2**20
MAX_KEYS = 100_000_000
# Each build task shuffles almost an entire filter, so the task count must not grow with the input.
MAX_BUILD_TASKS = 8

_WORDS_PER_BLOCK = 8


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key_count: int, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` appears in ``keys_df``, plus some false positives.

    ``key_count`` is the row count of ``keys_df``. The key columns must have the same types on both
    sides. ``df`` is not shuffled.
    """
    num_blocks = min(
        MAX_BLOCKS, math.ceil((key_count + 1) * BITS_PER_KEY / (64 * _WORDS_PER_BLOCK))
    )
    key_hash = col("_hashed")
    block_index = pmod(xxhash64(key_hash), lit(num_blocks))
    masks = {f"_word_{i}": _bit_mask(key_hash, i) for i in range(_WORDS_PER_BLOCK)}
    bloom_filter = (
        keys_df.select(xxhash64(*key).alias("_hashed"))
        .coalesce(MAX_BUILD_TASKS)
        .groupBy(block_index.alias("_block"))
        .agg(*(bit_or(mask).alias(name) for name, mask in masks.items()))
    )
    bit_checks = (col(name).bitwiseAND(mask) != 0 for name, mask in masks.items())
    return (
        df.withColumn("_hashed", xxhash64(*key))
        .join(
            broadcast(bloom_filter),
            reduce(and_, bit_checks, block_index == col("_block")),
            "left_semi",
        )
        .drop("_hashed")
    )


def _bit_mask(key_hash: Column, word_index: int) -> Column:
    bit_index = shiftright(key_hash, 6 * word_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)
