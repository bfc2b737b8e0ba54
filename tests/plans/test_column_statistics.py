"""Check incrementally merged column statistics against a full recomputation."""

import random
from unittest import mock

import pytest

from tallyloom.plans.quality.statistics import (
    append_deliveries,
    append_with_statistics,
    statistics_history,
)
from tallyloom.schemas import ORDER_HEADERS
from tallyloom.sources.literals import create_df_from_rows
from tallyloom.sources.store import Store
from tests.brute_force import assert_column_statistics
from tests.helpers import (
    SimulatedCrash,
    collect_sorted_rows,
    stop_at_commit,
    read_stored_rows,
    write_tables,
)


def orders(seed, count):
    rng = random.Random(seed)
    dates = ["", "2024-01-05", "\N{FULLWIDTH TILDE}", "😀", None][: seed + 1]
    ids = rng.choices(range(-(10**5), 10**5), k=count)
    return [(order_id, rng.choice(dates), 9 + seed, None) for order_id in ids]


def test_statistics_are_cumulative_without_rescanning_table(spark, output_dir):
    store = Store(spark, output_dir)
    batches = [orders(*args) for args in enumerate([1, 0, 20_000, 20_000, 20_000])]

    def create_batch_tables(*batch_ids):
        rows = [(*row, batch_id) for batch_id in batch_ids for row in batches[batch_id]]
        return {
            "order_headers": create_df_from_rows(
                spark, rows, f"{ORDER_HEADERS.ddl}, delivery int"
            )
        }

    append_deliveries(store, create_batch_tables(1))
    assert statistics_history(store, ["order_headers"]).collect() == []
    append_deliveries(store, create_batch_tables(0))
    with mock.patch.object(
        Store, "read", autospec=True, side_effect=Store.read
    ) as read_spy:
        append_deliveries(store, create_batch_tables(3, 0, 2))
        append_deliveries(store, create_batch_tables(4, 2))
    assert {call.args[1] for call in read_spy.call_args_list} == {
        "order_headers_statistics"
    }

    history = statistics_history(store, ["order_headers"]).collect()
    assert len(history) == 16 and store.read("order_headers").count() == 60_001
    for batch_id in (0, 2, 3, 4):
        cumulative_rows = [row for rows in batches[: batch_id + 1] for row in rows]
        actual_stats = [row for row in history if row.delivery == batch_id]
        assert_column_statistics(
            actual_stats, list(ORDER_HEADERS.columns), cumulative_rows
        )


@pytest.mark.parametrize("after_publishing", [False, True])
def test_retried_append_applies_once_and_statistics_include_existing_rows(
    spark, tmp_path, after_publishing
):
    existing_rows = orders(3, 50)
    new_rows = orders(4, 70) * 2
    store_dir = write_tables(tmp_path / "shop", order_headers=existing_rows)
    batch_dir = write_tables(
        tmp_path / "new", order_headers=new_rows, line_items=[(1, 2, 3, 4)]
    )
    with stop_at_commit(1, after_publishing), pytest.raises(SimulatedCrash):
        append_with_statistics(spark, batch_dir, store_dir, 2024)

    stats_df = append_with_statistics(spark, batch_dir, store_dir, 2024)
    order_stats = stats_df.filter("table_name = 'order_headers'").collect()
    assert_column_statistics(
        order_stats, list(ORDER_HEADERS.columns), existing_rows + new_rows
    )
    assert (
        len(collect_sorted_rows(stats_df)) == 8
        and len(read_stored_rows(spark, store_dir, "order_headers")) == 190
    )
    assert read_stored_rows(spark, store_dir, "line_items") == [(1, 2, 3, 4)]
