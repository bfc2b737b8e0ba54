import shutil
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from tallyloom.schemas import MAGAZINES, PUBLISHERS
from tallyloom.sources.literals import create_df_from_rows
from tallyloom.sources.store import Append, Replace, OverwritePartitions, Store
from tests.helpers import (
    SimulatedCrash,
    collect_sorted_rows,
    stop_at_commit,
    read_stored_rows,
    write_table,
)


@pytest.fixture
def store(spark, output_dir):
    return Store(spark, output_dir)


@pytest.fixture
def named(spark):
    return lambda *rows: create_df_from_rows(spark, rows, "id bigint, name string")


def test_append_overwrite_and_reopen(spark, store, output_dir, named):
    for row_id in range(5):
        store.commit(Append("people", named((row_id, "a"))), notes={"last": row_id})
    snapshot_df = store.read("people")
    store.commit(Replace("people", named((9, "z"))))

    reopened = Store(spark, output_dir)
    assert (collect_sorted_rows(reopened.read("people")), reopened.notes) == (
        [(9, "z")],
        {"last": 4},
    )
    assert snapshot_df.count() == 5


def test_append_matches_columns_by_name_and_casts_to_schema(spark, store):
    store.declare(MAGAZINES)
    df = create_df_from_rows(
        spark, [("Kiln", "x", 7)], "name string, extra string, magazine_id int"
    )
    store.commit(Append("magazines", df))
    store.declare(MAGAZINES)
    assert collect_sorted_rows(store.read("magazines")) == [(7, "Kiln", None)]


def test_appending_to_copy_does_not_modify_source(spark, store, tmp_path):
    write_table(tmp_path / "source" / "publishers.parquet", "publishers", [(1, "Old")])
    source = Store(spark, str(tmp_path / "source"))
    with pytest.raises(FileNotFoundError, match="has no table magazines"):
        store.copy_from(source, PUBLISHERS, MAGAZINES)
    store.copy_from(source, PUBLISHERS)
    store.commit(
        Append("publishers", create_df_from_rows(spark, [(2, "New")], PUBLISHERS.ddl))
    )
    store.copy_from(source, PUBLISHERS)

    assert collect_sorted_rows(store.read("publishers")) == [(1, "Old"), (2, "New")]
    assert read_stored_rows(spark, source.folder.path, "publishers") == [(1, "Old")]


def test_append_routes_valid_and_rejected_rows_even_if_either_is_empty(spark, store):
    for rows in ([(1, None)], [(2, "bad")], [(3, None), (4, "worse")], []):
        store.commit(
            Append(
                "good",
                create_df_from_rows(spark, rows, "id int, reason string"),
                "refused",
            )
        )
    assert collect_sorted_rows(store.read("good")) == [(1,), (3,)]
    assert collect_sorted_rows(store.read("refused")) == [(2, "bad"), (4, "worse")]


def test_copy_is_isolated_from_source_changes(spark, store, tmp_path):
    dataset_dir = tmp_path / "source" / "publishers.parquet"
    write_table(dataset_dir / "a.parquet", "publishers", [(1, "Old")])
    store.copy_from(Store(spark, str(dataset_dir.parent)), PUBLISHERS)
    store.commit(
        Append("publishers", create_df_from_rows(spark, [(2, "New")], PUBLISHERS.ddl))
    )
    write_table(dataset_dir / "a.parquet", "publishers", [(1, "Renamed")])
    write_table(dataset_dir / "b.parquet", "publishers", [(2, "Rival")])
    assert read_stored_rows(spark, store.folder.path, "publishers") == [
        (1, "Old"),
        (2, "New"),
    ]


def test_partition_overwrite_replaces_only_affected_partitions(store, named):
    partition_expr = expr("id DIV 10")
    store.commit(
        OverwritePartitions(
            "people", named((1, "a"), (11, "b"), (12, "c"), (-11, "d")), partition_expr
        )
    )
    store.commit(
        OverwritePartitions("people", named((13, "e"), (111, "f")), partition_expr)
    )
    assert collect_sorted_rows(store.read("people")) == [
        (-11, "d"),
        (1, "a"),
        (13, "e"),
        (111, "f"),
    ]
    assert collect_sorted_rows(store.read_parts("people", [1, 7])) == [(13, "e")]


def test_rejects_changes_that_would_duplicate_rows(store, named):
    df = named((1, "a"))
    store.commit(Append("plain", df))
    for changes in (
        [OverwritePartitions("plain", df, col("id"))],
        [Append("plain", df)] * 2,
    ):
        with pytest.raises(ValueError):
            store.commit(*changes)


def test_commit_is_atomic_on_crash_or_write_failure(spark, store, output_dir, named):
    store.commit(Append("orders", named((1, "a"))))
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        store.commit(
            Replace("orders", named((2, "b"))), Append("lines", named((2, "b")))
        )
    failing_df = spark.range(1).selectExpr(
        "CAST(raise_error('disk full') AS int) AS id"
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.commit(Append("orders", named((3, "c"))), Append("lines", failing_df))

    for table_store in (store, Store(spark, output_dir)):
        assert (
            table_store.names(),
            collect_sorted_rows(table_store.read("orders")),
        ) == (["orders"], [(1, "a")])


def test_stale_writer_cannot_commit(spark, store, output_dir, named):
    stale_store = Store(spark, output_dir)
    store.commit(Append("people", named((1, "first"))))
    with pytest.raises(FileExistsError):
        stale_store.commit(Append("people", named((1, "second"))))
    assert read_stored_rows(spark, output_dir, "people") == [(1, "first")]


def test_highest_id_reflects_appends_and_overwrites(store, named):
    changes = [
        (Append("people", named()), 0),
        (Append("people", named((-7, "a"))), -7),
        (Append("people", named((40, "b"))), 40),
        (Append("people", named((3, "c"))), 40),
        (Replace("people", named((5, "d"))), 5),
    ]
    for change, expected_id in changes:
        store.commit(change)
        assert store.highest_id("people") == expected_id


def test_highest_id_does_not_rescan_folders(store, named):
    store.commit(Append("people", named((5, "a"))))
    (first_folder,) = store.locate("people").folders
    assert store.highest_id("people") == 5

    with mock.patch.object(store, "_scan", wraps=store._scan) as scan_spy:
        for row_id in (7, 6):
            store.commit(Append("people", named((row_id, "a"))))
            assert store.highest_id("people") == 7
    assert [first_folder in call.args[1] for call in scan_spy.call_args_list] == [
        False
    ] * 2


def test_appends_to_partitioned_dataset(spark, store, output_dir):
    existing_df, new_df = (
        create_df_from_rows(spark, [(n, f"Title {n}", 7)], MAGAZINES.ddl)
        for n in (1, 2)
    )
    writer = existing_df.selectExpr("*", "2024 AS year").write.partitionBy(
        "year", "publisher_id"
    )
    writer.parquet(f"{output_dir}/magazines.parquet")
    store.commit(Append("magazines", new_df))
    assert collect_sorted_rows(store.read("magazines")) == [
        (1, "Title 1", 7),
        (2, "Title 2", 7),
    ]


def test_copied_store_reads_files_from_new_location(spark, store, output_dir, named):
    store.commit(Append("people", named((1, "a"))))
    copied_store = Store(spark, shutil.copytree(output_dir, f"{output_dir} moved"))
    assert all("moved" in path for path in copied_store.read("people").inputFiles())
    assert collect_sorted_rows(copied_store.read("people")) == [(1, "a")]


def test_overwrite_does_not_delete_files(store, output_dir, named):
    store.commit(Append("people", named((1, "a"))))
    files = set(Path(output_dir).rglob("*"))
    store.commit(Replace("people", named((2, "b"))))
    assert files < set(Path(output_dir).rglob("*"))
