"""Helpers for running NumPy code on size-limited Arrow batches and summing the resulting arrays."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyloom.execution import repartition_if_small
from tallyloom.session import apply_default_settings

# Sparse encoding of an array block: its index, a bitmap of non-zero elements, and their values.
BLOCK_SCHEMA = "block int, filled binary, cells binary"
CELLS_PER_BLOCK = 2**16


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    With long texts, Spark's default batch of 10,000 rows would exhaust a Python worker's memory.
    """
    apply_default_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"})


def prepare_for_python_udf(df: DataFrame) -> DataFrame:
    """Limit the Arrow batch size and spread ``df`` across all cores for an expensive Python UDF."""
    limit_arrow_batch_size(df.sparkSession)
    return repartition_if_small(df)


def runs[T: Sized](items: Iterable[T], target_length: int) -> Iterator[list[T]]:
    """Batch consecutive items, yielding once their combined length reaches ``target_length``."""
    batch, length = [], 0
    for item in items:
        batch.append(item)
        length += len(item)
        if length >= target_length:
            yield batch
            batch, length = [], 0
    if batch:
        yield batch


def to_blocks(array: np.ndarray) -> pa.RecordBatch:
    """Encode a 1-D array as ``BLOCK_SCHEMA`` rows, omitting all-zero blocks."""
    blocks = np.split(array, range(CELLS_PER_BLOCK, len(array), CELLS_PER_BLOCK))
    return _serialize_blocks(
        {block_id: block for block_id, block in enumerate(blocks) if block.any()}
    )


def sum_blocks(
    blocks_df: DataFrame,
    dtype: type[np.number],
    size: int,
    finalise: Callable[[np.ndarray], np.ndarray] = np.float32,
    num_tasks: int = 1,
) -> np.ndarray:
    """Sum, element-wise, arrays of length ``size`` that any number of tasks encoded as blocks.

    The input rows come from ``to_blocks``. ``finalise`` is applied to each block's final sum, and
    must preserve its length and map zero to zero. Only that fixed-size result is collected to the
    driver. If ``num_tasks`` allows several tasks per block, blocks are salted and pre-aggregated.
    """
    if (num_salts := num_tasks // math.ceil(size / CELLS_PER_BLOCK)) > 1:
        salt = pmod(xxhash64("filled", "cells"), lit(num_salts))
        blocks_df = _sum_blocks_per_partition(
            blocks_df.repartition("block", salt), dtype, np.float64
        )
        dtype = np.float64
    total = np.zeros(size, finalise(np.zeros(0)).dtype)
    for block_id, bitmap, values in _sum_blocks_per_partition(
        blocks_df.repartition("block"), dtype, finalise
    ).collect():
        total[block_id * CELLS_PER_BLOCK + _bitmap_to_indices(bitmap)] = np.frombuffer(
            values, total.dtype
        )
    return total


def _sum_blocks_per_partition(
    blocks_df: DataFrame,
    dtype: type[np.number],
    finalise: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Sum the blocks by index within each partition and apply ``finalise`` to each sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(CELLS_PER_BLOCK))
        for batch in batches:
            for block_id, bitmap, values in zip(*batch.to_pydict().values()):
                totals[block_id][_bitmap_to_indices(bitmap)] += np.frombuffer(
                    values, dtype
                )
        yield _serialize_blocks(
            {block_id: finalise(block) for block_id, block in totals.items()}
        )

    return blocks_df.mapInArrow(sum_partition, BLOCK_SCHEMA)


def _serialize_blocks(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    schema = pa.schema(
        {"block": pa.int32(), "filled": pa.binary(), "cells": pa.binary()}
    )
    bitmaps = [np.packbits(block != 0).tobytes() for block in blocks.values()]
    values = [block[block != 0].tobytes() for block in blocks.values()]
    return pa.record_batch([list(blocks), bitmaps, values], schema=schema)


def _bitmap_to_indices(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool))
