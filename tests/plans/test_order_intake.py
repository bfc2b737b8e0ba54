"""Tests for order intake and report runs, using synthetic sales data."""

import pytest

from tallyloom.plans.sales.intake import order_intake
from tallyloom.plans.sales.loading import reset_narrow_sales
from tallyloom.plans.sales.report_run import sales_report_run
from tallyloom.plans.sales.reports import order_line_listing
from tallyloom.sources.store import Store
from tests.helpers import (
    SimulatedCrash,
    collect_sorted_rows,
    stop_at_commit,
    read_stored_rows,
    write_table,
    write_tables,
)

CUSTOMERS = [(1, "Fenn & Co"), (2, "Orla Ltd"), (3, "Orla Ltd")]
EMPLOYEES = [(1, "Ida", "Moss"), (2, "Ida", "Pike")]
PRODUCTS = [
    (n, f"Product {n}", price)
    for n, price in enumerate([9.0, 2.0, 2.0, 1.0, 5.0, 3.0], 1)
]
LINES = [(1, 1, 1, 2), (7, 2, 4, 3)]


def make_order_request(request_id, customer_name, last_name="Moss"):
    name_fields = {"name": customer_name, "first_name": "Ida", "last_name": last_name}
    return {"request_id": request_id, "kind": "order", **name_fields}


REQUESTS = [
    make_order_request(10, "Orla Ltd"),
    make_order_request(10, "Orla Ltd"),
    make_order_request(11, "Nobody"),
    make_order_request(12, "Fenn & Co", last_name=None),
]


@pytest.fixture
def shop(tmp_path):
    return write_tables(
        tmp_path / "shop",
        customers=CUSTOMERS,
        employees=EMPLOYEES,
        products=PRODUCTS,
        order_headers=[(order_id, "2024-01-01", 1, 1) for order_id in range(1, 6)],
        # The last line item references order 6, which does not exist yet.
        line_items=[*LINES, (3, 6, 1, 1)],
        intake_requests=REQUESTS,
    )


def test_request_creates_one_complete_order_or_is_rejected(spark, shop, output_dir):
    line_items_df = order_intake(spark, shop, output_dir=output_dir)
    assert collect_sorted_rows(line_items_df.drop("product_name")) == [
        (line_id, 6, 10, 2, 1, product_id, 10)
        for line_id, product_id in enumerate([4, 2, 3, 6, 5], 8)
    ]
    assert read_stored_rows(spark, output_dir, "order_headers")[5:] == [(6, None, 2, 1)]
    assert read_stored_rows(
        spark, output_dir, "rejected_order_requests", "request_id", "reason"
    ) == [
        (11, "unknown customer"),
        (12, "unknown employee"),
    ]
    assert len(read_stored_rows(spark, shop, "order_headers")) == 5


@pytest.mark.parametrize("published", [False, True])
def test_intake_is_atomic_on_crash_and_idempotent_on_restart(
    spark, shop, output_dir, published
):
    def get_row_counts():
        return [
            len(read_stored_rows(spark, output_dir, t))
            for t in ("order_headers", "line_items")
        ]

    with stop_at_commit(2, published), pytest.raises(SimulatedCrash):
        order_intake(spark, shop, output_dir=output_dir)
    assert get_row_counts() == ([6, 8] if published else [5, 3])
    assert order_intake(spark, shop, output_dir=output_dir).count() == 5
    assert get_row_counts() == [6, 8]
    assert len(read_stored_rows(spark, output_dir, "rejected_order_requests")) == 2


def test_rerun_processes_only_new_requests(spark, shop, tmp_path, output_dir):
    order_intake(spark, shop, output_dir=output_dir)
    all_requests = [*REQUESTS, make_order_request(3, "Fenn & Co", "Pike")]
    write_table(
        tmp_path / "shop" / "intake_requests.parquet", "intake_requests", all_requests
    )
    lines_by_order = order_intake(spark, shop, output_dir=output_dir).groupBy(
        "order_id", "request_id"
    )
    assert collect_sorted_rows(lines_by_order.max("line_item_id")) == [
        (6, 10, 12),
        (7, 3, 17),
    ]


@pytest.mark.parametrize("commit", [2, 3, 4])
def test_report_run_resumes_after_crash_at_any_step(spark, shop, output_dir, commit):
    with stop_at_commit(commit), pytest.raises(SimulatedCrash):
        sales_report_run(spark, shop, output_dir=output_dir)
    busy_employees_df = sales_report_run(spark, shop, output_dir=output_dir)

    assert collect_sorted_rows(busy_employees_df) == [(1, "Ida", "Moss", 1, 6)]
    assert read_stored_rows(spark, output_dir, "first_order_totals") == [
        (1, 18.0),
        (2, 3.0),
    ]
    averages = read_stored_rows(spark, output_dir, "customer_average_order_value")
    assert averages == [
        (1, "Fenn & Co", 10.5),
        (2, "Orla Ltd", None),
        (3, "Orla Ltd", None),
    ]


def test_reports_and_new_orders_are_scoped_to_run_id(spark, shop, output_dir):
    def run_reports(run_id):
        busy_employees = collect_sorted_rows(
            sales_report_run(spark, shop, output_dir=output_dir, run_id=run_id)
        )
        return (
            busy_employees,
            read_stored_rows(spark, output_dir, "customer_average_order_value")[1][2],
        )

    assert (
        run_reports("monday")
        == run_reports("monday")
        == ([(1, "Ida", "Moss", 1, 6)], None)
    )
    busy_employees, average = run_reports("tuesday")
    assert busy_employees == [(1, "Ida", "Moss", 0, 6)] and average is not None


def test_intake_runs_in_place_on_store_seeded_with_narrow_schema(spark, tmp_path):
    store_dir = str(tmp_path)
    write_table(tmp_path / "intake_requests.parquet", "intake_requests", REQUESTS)
    seed_data = {
        "customers": CUSTOMERS,
        "employees": EMPLOYEES,
        "products": PRODUCTS,
        "order_headers": [(order_id, 1, 1) for order_id in range(1, 6)],
        "line_items": LINES,
    }
    reset_narrow_sales(Store(spark, store_dir), seed_data)
    assert collect_sorted_rows(
        sales_report_run(spark, store_dir, output_dir=store_dir)
    ) == [(1, "Ida", "Moss", 1, 6)]
    assert collect_sorted_rows(order_line_listing(spark, store_dir, order_id=6))[0] == (
        8,
        10,
        "Product 4",
    )

    reset_narrow_sales(Store(spark, store_dir), seed_data)
    assert order_line_listing(spark, store_dir, order_id=6).isEmpty()
    assert order_intake(spark, store_dir, output_dir=store_dir).count() == 5
