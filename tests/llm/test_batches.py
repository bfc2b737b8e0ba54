import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm.batches import CELLS_PER_BLOCK, runs, sum_blocks, to_blocks


@pytest.mark.parametrize("tasks", [1, 12])
def test_sum_blocks_avoids_overflow_at_any_parallelism(spark, tasks):
    size = 2 * CELLS_PER_BLOCK + 5
    arrays = np.random.default_rng(1).choice(np.uint32([0, 1, 2**32 - 1]), (9, size))
    arrays[:, CELLS_PER_BLOCK:-5] = 0
    blocks_df = spark.createDataFrame(pa.Table.from_batches(map(to_blocks, arrays)))
    total = sum_blocks(blocks_df, np.uint32, size, np.int64, tasks)
    assert np.array_equal(total, arrays.sum(axis=0, dtype=np.int64))


def test_runs_ends_batch_at_length_threshold():
    assert list(runs(["a", "", "bc", "defg", "h"], 3)) == [
        ["a", "", "bc"],
        ["defg"],
        ["h"],
    ]
