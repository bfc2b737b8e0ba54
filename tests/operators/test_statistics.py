import random
import statistics

import pytest

from tallyloom.operators.statistics import describe, fill_missing, fill_missing_by_group
from tallyloom.operators.tallies import MAX_VALUES_PER_TASK, tally
from tallyloom.sources.literals import create_df_from_rows
from tests.helpers import assert_same_rows, collect_sorted_rows

SCHEMA = "group string, x double"


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(2)
    return {
        "even": [rng.gauss(0, 1) for _ in range(400)],
        "odd, with gaps": [*(rng.expovariate(1) for _ in range(301)), *[None] * 500],
        "one value dominates": [
            *[7.0] * 300,
            *(rng.uniform(0, 20) for _ in range(300)),
        ],
        "middle falls between two runs": [*[-1.0] * 200, *map(float, range(200))],
        None: [float(rng.randrange(100)) for _ in range(400)],
        "single": [1e308],
        "nothing known": [None, None],
    }


def reference_statistics(values):
    non_null = [value for value in values if value is not None]
    mean_and_median = (
        (statistics.fmean(non_null), statistics.median(non_null))
        if non_null
        else (None, None)
    )
    return (
        len(non_null),
        len(values) - len(non_null),
        float(sum(non_null)),
        *mean_and_median,
    )


def create_groups_df(spark, groups):
    return create_df_from_rows(
        spark, [(name, x) for name, values in groups.items() for x in values], SCHEMA
    )


@pytest.mark.parametrize("max_values", [MAX_VALUES_PER_TASK, 500, 250, 30])
def test_describe_by_group_is_exact_for_any_split_size(spark, groups, max_values):
    result_df = describe(
        create_groups_df(spark, groups), "x", ["group"], max_values=max_values
    )
    assert_same_rows(
        result_df,
        [(name, *reference_statistics(values)) for name, values in groups.items()],
    )


@pytest.mark.parametrize("max_values", [MAX_VALUES_PER_TASK, 100])
def test_describe_applies_weights_without_grouping(spark, groups, max_values):
    counts_df = create_groups_df(spark, groups).groupBy("group", "x").count()
    result_df = describe(counts_df, "x", weight="count", max_values=max_values)
    assert_same_rows(
        result_df,
        [reference_statistics([x for values in groups.values() for x in values])],
    )


def test_tally_marks_only_high_cardinality_groups_as_heavy(spark, groups):
    tallies = tally(create_groups_df(spark, groups), "x", ["group"], max_values=350)
    assert collect_sorted_rows(tallies.heavy.select("group").distinct()) == [("even",)]
    assert tallies.light.count() + tallies.heavy.count() == tallies.row_count


def test_fill_missing_imputes_from_non_null_values_only(spark):
    rows = [(1.0, 10.0, None), (2.0, None, None), (6.0, 20.0, None), (None, 90.0, None)]
    df = create_df_from_rows(spark, rows, "a double, b double, c double")
    filled_df = fill_missing(df, {"a": "mean", "b": "median", "c": "mean"})
    assert collect_sorted_rows(filled_df) == [
        (1, 10, None),
        (2, 20, None),
        (3, 90, None),
        (6, 20, None),
    ]


def test_all_null_group_falls_back_to_global_mean(spark):
    df = create_groups_df(
        spark, {"a": [1.0, 3.0, None], "b": [None], None: [11.0, None]}
    )
    expected = [(None, 5), (None, 11), ("a", 1), ("a", 2), ("a", 3), ("b", 5)]
    assert (
        collect_sorted_rows(fill_missing_by_group(df, {"x": "mean"}, "group"))
        == expected
    )
