"""Tests for loading sales tables, using synthetic CSV exports."""

import pytest

from tallyloom.plans.sales.loading import (
    append_sales_csv,
    load_sales_csv,
    reset_narrow_sales,
)
from tallyloom.sources.store import Store
from tests.helpers import (
    SimulatedCrash,
    collect_sorted_rows,
    stop_at_commit,
    read_stored_rows,
    write_tables,
)

EXPORTS = {
    "customers.csv": "customer_id,customer_name,contact,street,city,postal_code,country,phone\n"
    '1,"Fenn, ""the"" firm",,"two\nlines",,00501,,\n',
    "employees.csv": "phone,last_name,first_name,employee_id\r\n,Moss, Ida,1\r\n",
    "products.csv": "product_id,product_name,price\n1,Nail,0.25\n2,,NaN\n",
    "orders.csv": "order_id,date,customer_id,employee_id\n1,2024-01-01,1,1\n2,,9,9\n3,,,\n",
    "line_items.csv": "line_item_id,order_id,product_id,quantity\n1,1,1,4\n1,1,1,4\n2,1,60,1\n",
}
EXPECTED_REPORT = [
    ("customers", 1, 1, 4, 30, 0),
    ("employees", 1, 1, 1, 8, 0),
    ("line_items", 3, 2, 0, 0, 1),
    ("order_headers", 3, 3, 4, 10, 1),
    ("products", 2, 2, 2, 4, 0),
]


@pytest.fixture
def csv_dir(tmp_path):
    for name, text in EXPORTS.items():
        (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path)


def test_load_matches_columns_by_name_and_preserves_values(spark, csv_dir, output_dir):
    assert (
        collect_sorted_rows(load_sales_csv(spark, csv_dir, output_dir))
        == EXPECTED_REPORT
    )
    customers = read_stored_rows(
        spark, output_dir, "customers", "customer_name", "street", "postal_code"
    )
    assert customers == [('Fenn, "the" firm', "two\nlines", "00501")]
    assert read_stored_rows(spark, output_dir, "employees") == [
        (1, " Ida", "Moss", None)
    ]


def test_load_is_atomic_and_overwrites_only_with_replace(spark, csv_dir, output_dir):
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        load_sales_csv(spark, csv_dir, output_dir)
    assert Store(spark, output_dir).names() == []

    load_sales_csv(spark, csv_dir, output_dir)
    with pytest.raises(FileExistsError):
        load_sales_csv(spark, csv_dir, output_dir)
    assert (
        collect_sorted_rows(load_sales_csv(spark, csv_dir, output_dir, replace=True))
        == EXPECTED_REPORT
    )


def test_append_inserts_only_new_rows(spark, csv_dir, output_dir, tmp_path):
    load_sales_csv(spark, csv_dir, output_dir, append=True)
    (tmp_path / "products.csv").write_text(
        "price,product_id,product_name\n9,1,Other\n3,60,Saw\n"
    )
    report = collect_sorted_rows(
        load_sales_csv(spark, csv_dir, output_dir, append=True)
    )
    assert report[:4] == [
        *EXPECTED_REPORT[:2],
        ("line_items", 3, 2, 0, 0, 0),
        EXPECTED_REPORT[3],
    ]
    products = read_stored_rows(spark, output_dir, "products")
    assert products == [(1, "Nail", 0.25), (2, None, None), (60, "Saw", 3.0)]


@pytest.mark.parametrize("after_publishing", [False, True])
def test_retried_append_inserts_first_row_per_new_key_once(
    spark, csv_dir, tmp_path, after_publishing
):
    store_dir = write_tables(tmp_path / "shop", products=[(1, "", 1.0)])
    products_csv = (
        "price,product_name,product_id\r\n9,Other,1\n3,Saw,60\r\n1,Axe,60\n2,Peg,\n"
    )
    (tmp_path / "products.csv").write_bytes(products_csv.encode())
    with stop_at_commit(1, after_publishing), pytest.raises(SimulatedCrash):
        append_sales_csv(spark, csv_dir, store_dir)
    assert len(read_stored_rows(spark, store_dir, "line_items")) == 2 * after_publishing

    report = collect_sorted_rows(append_sales_csv(spark, csv_dir, store_dir))
    inserted = 1 - after_publishing
    assert report[2] == (
        "line_items",
        2 - 2 * inserted,
        3,
        2 * inserted,
        3 - 2 * inserted,
        2,
        0,
        0,
    )
    assert report[4] == ("products", 2 - inserted, 4, inserted, 4 - inserted, 2, 0, 3)
    assert read_stored_rows(spark, store_dir, "products") == [
        (1, "", 1.0),
        (60, "Saw", 3.0),
    ]
    rejection_reasons = dict(
        read_stored_rows(spark, store_dir, "refused_products", "product_name", "reason")
    )
    assert after_publishing or rejection_reasons == {
        "Other": "product_id is already stored",
        "Axe": "product_id repeats an earlier row",
        "Peg": "product_id is missing",
    }


def test_append_requires_existing_tables(spark, csv_dir, output_dir):
    with pytest.raises(FileNotFoundError, match="has no table customers"):
        append_sales_csv(spark, csv_dir, output_dir)


def test_load_error_names_missing_export(spark, tmp_path, output_dir):
    with pytest.raises(FileNotFoundError, match="customers"):
        load_sales_csv(spark, str(tmp_path), output_dir)


def test_reset_replaces_all_existing_data(spark, output_dir):
    store = Store(spark, output_dir)
    reset_narrow_sales(store, {"customers": [(9, "Old")], "line_items": [(9, 9, 9, 9)]})
    products = [(1, "", 0.0), (1, "", 0.0), (2, "Nail", float("nan")), (3, None, 1.0)]
    report_df = reset_narrow_sales(
        store, {"customers": [(1, "New")], "products": products}
    )

    assert collect_sorted_rows(report_df) == [
        ("customers", 1, 0, 1),
        ("employees", 0, 0, None),
        ("line_items", 0, 0, None),
        ("order_headers", 0, 0, None),
        ("products", 1, 2, 1),
    ]
    rejected_rows = read_stored_rows(
        spark, output_dir, "rejected_products", "product_id", "reason"
    )
    assert rejected_rows == [(2, "price is missing"), (3, "name is missing")]
