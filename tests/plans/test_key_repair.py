"""Tests for catalog key repair, using synthetic subscribers."""

import pytest

from tallyloom.plans.catalog.repair import catalog_key_repair
from tests.helpers import (
    SimulatedCrash,
    collect_sorted_rows,
    stop_at_commit,
    read_stored_rows,
    write_tables,
)


def test_in_place_repair_is_idempotent_and_archives_removed_rows(spark, tmp_path):
    subscribers = [(5, "Ida", ""), (2, "Ida", ""), (3, "ida", ""), (9, "Ida", "")]
    subscriptions = [(1, 9, 7, "a"), (2, 2, 7, "b"), (3, 5, 7, "c"), (4, 5, None, "d")]
    subscriptions += [
        (5, 2, None, "e"),
        (6, None, 7, "f"),
        (7, 99, 8, "g"),
        (8, 99, 8, "h"),
    ]
    store_dir = write_tables(
        tmp_path, subscribers=subscribers, subscriptions=subscriptions
    )
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        catalog_key_repair(spark, store_dir, output_dir=store_dir)
    assert len(read_stored_rows(spark, store_dir, "subscribers")) == 4

    assert collect_sorted_rows(
        catalog_key_repair(spark, store_dir, output_dir=store_dir)
    ) == [
        ("subscribers", 5, "removed", 2, 2),
        ("subscribers", 9, "removed", 2, 2),
        ("subscriptions", 1, "moved", 1, 2),
        ("subscriptions", 2, "removed", 1, 2),
        ("subscriptions", 3, "removed", 1, 2),
        ("subscriptions", 4, "moved", 4, 2),
        ("subscriptions", 8, "removed", 7, 99),
    ]
    assert catalog_key_repair(spark, store_dir, output_dir=store_dir).collect() == []
    assert read_stored_rows(spark, store_dir, "subscribers") == [
        (2, "Ida", ""),
        (3, "ida", ""),
    ]
    expected_retained = [(1, 2, 7, "a"), (4, 2, None, "d"), *subscriptions[4:7]]
    assert read_stored_rows(spark, store_dir, "subscriptions") == expected_retained
    assert read_stored_rows(spark, store_dir, "removed_subscribers") == [
        (5, "Ida", "", 2),
        (9, "Ida", "", 2),
    ]
    expected_removed = [(2, 2, 7, "b", 1), (3, 5, 7, "c", 1), (8, 99, 8, "h", 7)]
    assert (
        read_stored_rows(spark, store_dir, "removed_subscriptions") == expected_removed
    )
