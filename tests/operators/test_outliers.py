import random

import pytest

from tallyloom.operators.outliers import trim_outliers
from tallyloom.operators.tallies import MAX_VALUES_PER_TASK
from tallyloom.sources.literals import create_df_from_rows
from tests.brute_force import reference_sigma_trim
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    "max_values",
    [MAX_VALUES_PER_TASK, 50, 1],
    ids=["in tasks", "mixed", "across the cluster"],
)
def test_trim_outliers_matches_exact_arithmetic(spark, max_values):
    rng = random.Random(4)
    groups = {
        "layers": [
            *(rng.gauss(5e4, 5e3) for _ in range(200)),
            2e5,
            -1e6,
            1e8,
            1e30,
            1e300,
        ],
        "exactly three deviations out": [*[0.1] * 9, 0.7],
        "just beyond three": [*[0.1] * 10, 0.7],
        "all equal": [0.1] * 7,
        "all zero": [0.0] * 3,
        None: [1.0, 2.0],
    }
    rows = [(name, x) for name, values in groups.items() for x in [*values, None]]
    df = create_df_from_rows(
        spark, [*rows, ("unknown", None)], "group string, x double"
    )
    result = trim_outliers(df, "x", "group", max_values=max_values)
    assert_same_rows(
        result,
        [(name, *reference_sigma_trim(values)) for name, values in groups.items()],
    )
