import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from tallyloom.jobs import discover_jobs
from tallyloom.plans.catalog.intake import subscribers_insert_if_absent
from tallyloom.plans.sales.intake import order_intake
from tallyloom.schemas import LINE_ITEMS, TABLES
from tallyloom.sources.literals import create_df_from_rows
from tallyloom.sources.store import Append, Store
from tallyloom.sql_specs import get_sql_spec
from tallyloom.streaming import sink
from tallyloom.streaming.inputs import read_table_stream
from tallyloom.streaming.lines import stream_line_validation, stream_order_totals
from tallyloom.streaming.minutes import stream_minutes_merge
from tallyloom.streaming.requests import (
    stream_order_intake,
    stream_request_counts,
    stream_subscriber_inserts,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    get_executed_plan,
    collect_sorted_rows,
    settings,
    stop_at_commit,
    read_stored_rows,
    write_table,
    write_tables,
)

# Maps each job to its source table and a factory for a synthetic row that adds one output row.
STREAMS = {
    stream_order_totals: ("line_items", lambda n: (n, n, 1, 1)),
    stream_line_validation: ("line_items", lambda n: (n, n, 1, None)),
    stream_minutes_merge: (
        "inbound_files",
        lambda n: (n, "minutes", "m.csv", None, f'Name,Date\nJo,"May {n}, 2020"'),
    ),
    stream_request_counts: (
        "intake_requests",
        lambda n: (n, datetime(2025, 1, n), "order"),
    ),
    stream_subscriber_inserts: (
        "intake_requests",
        lambda n: (n, None, "subscriber", "Jo", f"{n}"),
    ),
    stream_order_intake: (
        "intake_requests",
        lambda n: (n, None, "order", "Fenn", *[None] * 6, "Ida", "Moss"),
    ),
}


@pytest.fixture(autouse=True, scope="module")
def little_state(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def run_with_stops(spark, awkward_dir, output_dir, tmp_path):
    """Return a runner that crashes a stream before and just after a batch commit, then completes it."""

    def run(job):
        table = STREAMS[job][0]
        incoming_dir = tmp_path / "incoming"
        for part in range(3):
            write_table(
                incoming_dir / f"{part}.parquet",
                table,
                generate_edge_case_tables(seed=1)[table][part::3],
            )
        options = {
            "output_dir": output_dir,
            "incoming_dir": str(incoming_dir),
            "files_per_batch": 1,
        }
        for commit_number, published in ((3, False), (1, True)):
            with stop_at_commit(commit_number, published), pytest.raises(
                StreamingQueryException
            ):
                job(spark, awkward_dir, **options)
        result_df = job(spark, awkward_dir, **options)
        assert list(Store(spark, output_dir).notes.values()) == [2]
        return result_df

    return run


@pytest.fixture(scope="module")
def sizes_while_growing(spark, tmp_path_factory):
    """Map each job to a future of its output row counts after each new file and a final append."""

    def collect_row_counts(job, data_dir):
        table, make_row = STREAMS[job]
        static_tables = {
            "customers": [(1, "Fenn")],
            "employees": [(1, "Ida", "Moss")],
            "products": [(1, "Nail", 2.0)],
            "order_headers": [(n,) for n in range(9)],
        }
        for name in set(TABLES) - {table}:
            write_table(data_dir / f"{name}.parquet", name, static_tables.get(name, []))
        row_counts = []
        for n in range(1, 5):
            path = data_dir / (f"{table}.parquet/{n}.parquet" if n < 4 else "more")
            write_table(path, table, [make_row(n), make_row(1)])
            os.utime(path, (10**8 // n,) * 2)
            if n == 4:
                Store(spark, str(data_dir)).commit(
                    Append(table, spark.read.parquet(str(path)))
                )
            row_counts.append(
                job(spark, str(data_dir), output_dir=str(data_dir / "output")).count()
            )
        return row_counts

    data_dirs = {job: tmp_path_factory.mktemp("growing") for job in STREAMS}
    with ThreadPoolExecutor(3) as pool:
        return {
            job: pool.submit(collect_row_counts, job, data_dir)
            for job, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("job", STREAMS)
def test_resumed_stream_processes_new_rows_exactly_once(sizes_while_growing, job):
    assert sizes_while_growing[job].result() == [1, 2, 3, 4]


def test_each_line_item_is_routed_to_exactly_one_output(
    spark, awkward_dir, output_dir, run_with_stops
):
    rejected_df = run_with_stops(stream_line_validation)
    assert_matches_sql(rejected_df, awkward_dir, get_sql_spec(stream_line_validation))
    accepted_df = Store(spark, output_dir).read("accepted_lines")
    all_ids_df = accepted_df.select("line_item_id").union(
        rejected_df.select("line_item_id")
    )
    assert_matches_sql(
        all_ids_df, awkward_dir, "SELECT DISTINCT line_item_id FROM line_items"
    )


def test_new_subscribers_get_sequential_ids(
    spark, awkward_dir, output_dir, run_with_stops
):
    inserted_df = run_with_stops(stream_subscriber_inserts)
    batch_sql = (
        f"({get_sql_spec(subscribers_insert_if_absent)}) WHERE request_id IS NOT NULL"
    )
    for columns in (["name", "address"], ["subscriber_id"]):
        expected_sql = f"SELECT {', '.join(columns)} FROM {batch_sql}"
        assert_matches_sql(inserted_df.select(columns), awkward_dir, expected_sql)
    new_rows = collect_sorted_rows(
        inserted_df.select("subscriber_id", "name", "address")
    )
    existing_rows = read_stored_rows(spark, awkward_dir, "subscribers")
    assert (
        read_stored_rows(spark, output_dir, "subscribers") == existing_rows + new_rows
    )


def test_each_request_creates_one_complete_order(
    spark, awkward_dir, output_dir, run_with_stops
):
    orders_df = run_with_stops(stream_order_intake)
    lines_sql = f"({get_sql_spec(order_intake)})"
    assert_matches_sql(
        orders_df.drop("order_id"),
        awkward_dir,
        f"""SELECT request_id, customer_id, employee_id, count(*) AS line_count,
                   sum(price * quantity) AS total_price
            FROM {lines_sql} JOIN products USING (product_id) GROUP BY ALL""",
    )
    store = Store(spark, output_dir)
    for table, key in (("order_headers", "order_id"), ("line_items", "line_item_id")):
        ids_sql = f"SELECT {key} FROM {table} UNION ALL SELECT DISTINCT {key} FROM {lines_sql}"
        assert_matches_sql(store.read(table).select(key), awkward_dir, ids_sql)


@pytest.mark.parametrize("job", [stream_order_intake, stream_subscriber_inserts])
def test_empty_input_produces_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name.startswith("stream_")]
)
def test_job_with_trigger_interval_keeps_running(
    spark, empty_dir, tmp_path, monkeypatch, name
):
    still_running = []

    def process_available_and_stop(query):
        query.processAllAvailable()
        still_running.append(not query._jsq.awaitTermination(300))
        query.stop()

    monkeypatch.setattr(StreamingQuery, "awaitTermination", process_available_and_stop)
    discover_jobs()[name](
        spark, empty_dir, incoming_dir=str(tmp_path), every="50 milliseconds"
    )
    assert still_running == [True]


def test_order_totals_update_incrementally_as_files_arrive(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr("tallyloom.streaming.lines.IDS_PER_PARTITION", 2)
    data_dir = write_tables(
        tmp_path / "in", order_headers=[(1,), (2,)], products=[(1, "", 2.0)]
    )
    batches = [
        ([(63, 1, 1, 1), (-1, 2, 1, None)], [(1, 1, 2.0), (2, 1, None)]),
        (
            [(63, 1, 1, 1), (64, 1, 1, 4), (127, 1, 1, None)],
            [(1, 3, 10.0), (2, 1, None)],
        ),
        ([(-1, 2, 1, None), (-65, 2, 1, -3)], [(1, 3, 10.0), (2, 2, -6.0)]),
    ]
    incoming_dir = tmp_path / "incoming"
    options = {"output_dir": output_dir, "incoming_dir": str(incoming_dir)}
    for batch_id, (lines, expected) in enumerate(batches):
        write_table(incoming_dir / f"{batch_id}.parquet", "line_items", lines)
        assert (
            collect_sorted_rows(stream_order_totals(spark, data_dir, **options))
            == expected
        )


def test_late_line_items_rewrite_only_affected_partitions(spark, tmp_path, output_dir):
    ids = range(0, 2_000_000, 1000)
    incoming_dir = tmp_path / "incoming"
    data_dir = write_tables(
        tmp_path / "in", order_headers=list(zip(ids)), products=[(1, "", 2.0)]
    )
    options = {"output_dir": output_dir, "incoming_dir": str(incoming_dir)}
    files_by_run = []
    for lines in ([(n, n, 1, 1) for n in ids], [(1, 5000, 1, 1), (2, 900_000, 1, 1)]):
        write_table(incoming_dir / f"{len(lines)}.parquet", "line_items", lines)
        totals_df = stream_order_totals(spark, data_dir, **options)
        files_by_run.append(set(totals_df.inputFiles()))
    assert (
        len(files_by_run[1]) == len(files_by_run[0]) > 30
        and len(files_by_run[1] - files_by_run[0]) == 2
    )
    assert collect_sorted_rows(totals_df.filter("line_count > 1")) == [
        (5000, 2, 4.0),
        (900_000, 2, 4.0),
    ]


def test_merge_keeps_lowest_file_id_when_files_arrive_out_of_order(
    spark, empty_dir, tmp_path, output_dir
):
    # Synthetic file with one valid line and one malformed line.
    content = 'Name,Date\nJo,"May 1, 2020"\nJo,"May'
    incoming_dir = tmp_path / "incoming"
    options = {"output_dir": output_dir, "incoming_dir": str(incoming_dir)}
    for batch_id, file_id in enumerate((5, 2, 9, 5)):
        file_row = (file_id, "minutes", "m.csv", None, content)
        write_table(incoming_dir / f"{batch_id}.parquet", "inbound_files", [file_row])
        merged_df = stream_minutes_merge(spark, empty_dir, **options)
    assert collect_sorted_rows(merged_df) == [
        ("Jo", "May 1, 2020", date(2020, 5, 1), 2)
    ]
    assert read_stored_rows(spark, output_dir, "rejected_minutes_lines", "file_id") == [
        (2,),
        (5,),
        (9,),
    ]


def test_multi_file_table_is_streamed_in_place(spark, tmp_path, output_dir):
    for n in range(6):
        write_table(
            tmp_path / "line_items.parquet" / f"{n}.parquet", "line_items", [(n,)]
        )
    store, batch_sizes = Store(spark, output_dir), []

    def count_rows(batch_df):
        batch_sizes.append(batch_df.agg(count("*")).first()[0])
        return []

    lines_df = read_table_stream(
        Store(spark, str(tmp_path)), LINE_ITEMS, files_per_batch=2
    )
    sink.start_stream(lines_df, store, "counting", count_rows).awaitTermination()
    assert batch_sizes == [2, 2, 2]
    assert all(spark.conf.get(key, None) is None for key in sink.STATE_STORE_DEFAULTS)


def test_upsert_reads_only_affected_partitions_without_shuffle(spark, output_dir):
    store = Store(spark, output_dir)
    partition_expr = expr("line_item_id DIV 10")

    def upsert(*ids):
        updates_df = create_df_from_rows(
            spark, [(n, len(ids), 0, 0) for n in ids], LINE_ITEMS.ddl
        )
        return sink.upsert(
            store, "line_items", updates_df, ["line_item_id"], partition_expr
        )

    store.declare(LINE_ITEMS)
    store.commit(upsert(1, 11, 12))
    with settings(spark, LARGE_TABLE_CONF):
        rewritten_df = upsert(12, 13).rows
        assert "hashpartitioning" not in get_executed_plan(rewritten_df)
    assert [row[:2] for row in collect_sorted_rows(rewritten_df)] == [
        (11, 3),
        (12, 2),
        (13, 2),
    ]
