import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from tallyloom.operators import ordering
from tallyloom.sources.literals import create_df_from_columns, create_df_from_rows
from tests.helpers import get_executed_plan, collect_sorted_rows


@pytest.fixture
def letters(spark):
    return create_df_from_rows(
        spark, [(30, "c"), (-5, "a"), (2**40, "d"), (7, "b")], "id bigint, x string"
    )


def test_number_rows_matches_stable_sort_and_balances_skewed_values(spark):
    rng = random.Random(1)
    rows = [(n, rng.choice(["hot", "hot", f"{rng.random()}"])) for n in range(5000)]
    df = create_df_from_rows(spark, rows, "id bigint, name string")
    numbered, count = ordering.number_rows(df, ["name", "id"], "place", start=10)

    expected = sorted(rows, key=lambda row: row[1])
    assert count == len(rows)
    assert collect_sorted_rows(numbered.select("place", "id", "name")) == [
        (index, *row) for index, row in enumerate(expected, 10)
    ]
    partition_sizes = numbered.groupBy(spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < len(rows) / 4


def test_row_index_uses_reliable_checkpoint(letters):
    lineage = ordering.with_row_index(letters, ["id"]).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage and "Shuffled" not in lineage


def test_number_rows_handles_empty_table(letters):
    numbered, count = ordering.number_rows(letters.limit(0), ["id"])
    assert (numbered.count(), count) == (0, 0)


def test_head_and_tail_return_global_row_indices(letters):
    assert collect_sorted_rows(ordering.head(letters, ["id"], 2).drop("id")) == [
        ("a", 0),
        ("b", 1),
    ]
    assert collect_sorted_rows(ordering.tail(letters, ["id"], 2).drop("id")) == [
        ("c", 2),
        ("d", 3),
    ]
    assert ordering.tail(letters, ["id"], 9).count() == 4


@pytest.mark.parametrize("count", [3, 20, 99])
def test_head_indices_are_contiguous_across_partitions(spark, count):
    result = ordering.head(spark.range(20, numPartitions=4), [desc("id")], count)
    assert collect_sorted_rows(result.select("row_index", "id")) == [
        (n, 19 - n) for n in range(min(count, 20))
    ]


def test_rows_at_supports_negative_indices_and_skips_out_of_range(letters):
    selected = ordering.rows_at(letters, ["id"], [0, 0, 3, -1, -4, 4, -5])
    assert collect_sorted_rows(selected.select("row_position", "x")) == [
        (-4, "a"),
        (-1, "d"),
        (0, "a"),
        (3, "d"),
    ]


def test_join_by_position_flags_unmatched_rows_on_either_side(spark, letters):
    values = create_df_from_columns(spark, {"pay": [10, None]}, index="n")
    columns = ["row_index", "x", "pay", "status"]
    assert collect_sorted_rows(
        ordering.join_by_position(letters, ["id"], values, ["n"]).select(columns)
    ) == [
        (0, "a", 10, "paired"),
        (1, "b", None, "paired"),
        (2, "c", None, "no_value"),
        (3, "d", None, "no_value"),
    ]
    swapped = ordering.join_by_position(values, ["n"], letters, ["id"])
    assert swapped.filter("status = 'no_row'").count() == 2


def test_concat_preserves_input_order_and_aligns_columns_by_name(spark, letters):
    other = create_df_from_rows(spark, [(True, -9)], "extra boolean, id bigint")
    combined = ordering.concat_with_index([letters.filter("id < 10"), other], ["id"])
    expected = [(0, "a", None), (1, "b", None), (2, None, True)]
    assert collect_sorted_rows(combined.select("row_index", "x", "extra")) == expected


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", expr("id % 2"))
    top = ordering.top_n_per_group(df, ["group"], [desc("id")], 2, "rank")
    assert collect_sorted_rows(top) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert "row_number(), 2, Partial" in get_executed_plan(top)
