import pytest

from tallyloom.operators.grouping import (
    best_per_group,
    deduplicate_keep_first,
    latest_per_key,
    aggregate_by_key,
)
from tallyloom.operators.profile import profile_columns, shape
from tallyloom.operators.records import rows_to_field_maps
from tallyloom.operators.unions import union_distinct
from tallyloom.sources.literals import create_df_from_rows
from tests.helpers import collect_sorted_rows


@pytest.fixture
def rows(spark):
    values = [
        (1, "a", None, 5),
        (2, "a", "x", 5),
        (3, "a", None, 5),
        (4, "b", "y", None),
    ]
    return create_df_from_rows(
        spark, [*values, (5, None, "z", 1)], "id int, key string, name string, n int"
    )


def test_deduplicate_keep_first_treats_nulls_as_equal(rows):
    deduped = deduplicate_keep_first(rows, "id").select("id", "copies")
    assert collect_sorted_rows(deduped) == [(1, 2), (2, 1), (4, 1), (5, 1)]


def test_latest_per_key_preserves_nulls_in_latest_row(rows):
    expected = [(None, "z", 1, 1), ("a", None, 5, 3), ("b", "y", None, 1)]
    assert collect_sorted_rows(latest_per_key(rows, ["key"], ["id"])) == expected


def test_best_per_group_breaks_ties_by_earliest_row_and_keeps_unscored_groups(rows):
    expected = [(None, 5, "z", 1), ("a", 1, None, 5), ("b", None, None, None)]
    assert collect_sorted_rows(best_per_group(rows, ["key"], "n", "id")) == expected


def test_aggregate_by_key_skips_null_keys_and_values(rows):
    summary = aggregate_by_key(
        rows, "key", {"id": "count", "n": "sum", "name": "first"}, order="id"
    )
    assert collect_sorted_rows(summary) == [("a", 3, 15, "x"), ("b", 1, 0, "y")]
    assert collect_sorted_rows(aggregate_by_key(rows, "key", {"n": "mean"}, "id")) == [
        ("a", 5.0),
        ("b", None),
    ]
    with pytest.raises(ValueError, match="unknown measure"):
        aggregate_by_key(rows, "key", {"n": "mode"}, "id")


def test_union_distinct_ignores_input_order_and_duplicates(rows):
    keys = rows.select("key")
    names = rows.select("name")
    expected = [(value,) for value in (None, *"abxyz")]
    assert (
        collect_sorted_rows(union_distinct([keys, names]))
        == collect_sorted_rows(union_distinct([names, keys, keys]))
        == expected
    )


def test_field_maps_contain_all_non_key_columns(rows):
    maps = rows_to_field_maps(rows.filter("id = 1"), "key")
    assert collect_sorted_rows(maps) == [("a", {"id": "1", "name": None, "n": "5"})]


def test_shape_and_profile(rows):
    assert shape(rows) == (5, 4)
    with_nan = rows.selectExpr("name", "IF(id = 1, double('NaN'), n) AS n")
    expected = [("n", 1, "double", 3, 5, 2), ("name", 0, "string", 3, 5, 2)]
    assert collect_sorted_rows(profile_columns(with_nan)) == expected
