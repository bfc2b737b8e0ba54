"""Tests against hand-computed results on a small synthetic dataset with nulls, ties and duplicates."""

from datetime import date

import pytest

from tallyloom.jobs import discover_jobs
from tallyloom.plans.quality.audits import duplicate_key_audit, not_null_audit
from tallyloom.plans.rules.values import convert_line_amounts, convert_numeric_columns
from tallyloom.plans.staff.pay import staff_mean_and_median
from tallyloom.plans.staff.scores import department_mean_score, letter_grades
from tests.helpers import assert_same_rows, collect_sorted_rows, write_tables

INVALID_DATA_MESSAGE = "Invalid data was provided."
DELIVERY_CSV = 'a,b\r\n007,1\n\n 8,\n1\n"x'


def make_request(request_id, kind, name=None, first_name=None, last_name=None):
    names = {"name": name, "first_name": first_name, "last_name": last_name}
    return {"request_id": request_id, "kind": kind, **names}


INPUT_TABLES = {
    "customers": [
        {"customer_id": 1, "customer_name": "Fenn", "country": "\N{NO-BREAK SPACE}de "},
        {"customer_id": 2, "customer_name": "Fenn", "country": "DE"},
        {"customer_id": 3, "country": " "},
        {"customer_id": 4, "customer_name": "Orla"},
    ],
    "employees": [
        (1, "Ida", "Moss"),
        (2, "Ida", "Moss"),
        (3, "Al", None),
        (4, "Bo", "Pike"),
    ],
    "products": [(1, "Nail", 2.0), (2, None, float("nan")), (3, "", 0.5)],
    # The totals of these orders are 6, 2, -2, 1 and null.
    "order_headers": [
        (1, "2024-01-05", 1, 1),
        (2, "2024-01-31", 2, 1),
        (3, "2024-02-30", 9, 1),
        (4, "2024-1-5", 3, None),
        (5, None, None, 2),
    ],
    "line_items": [
        *[
            (1, 1, 1, 3),
            (1, 1, 1, 3),
            (2, 1, 2, 4),
            (3, 2, 3, 4),
            (4, 2, 1, None),
            (5, 3, 1, -1),
        ],
        *[
            (6, 4, 3, 2),
            (7, 5, 2, 1),
            (8, None, 1, 5),
            (9, 9, None, 1),
            (10, 1, None, 2),
        ],
        (11, 1, 9, 7),
    ],
    "intake_requests": [
        *[make_request(1, "order", "Fenn", "Bo", "Pike")] * 2,
        make_request(2, "order", "fenn", "Ida", "Moss"),
        make_request(3, "order", None, "Al", None),
        make_request(4, "order", "Orla", "Bo", "Pike"),
        *[
            make_request(5, " Order "),
            make_request(5, " Order "),
            make_request(6, None),
            make_request(7, "refund"),
        ],
    ],
    "publishers": [(1, "A"), (2, "B")],
    "magazines": [(1, "M1", 1), (2, "M2", 1), (3, "M3", None)],
    "subscribers": [(1, "Jo", "x"), (2, "Jo", "x"), (3, "", "x")],
    "subscriptions": [
        *[(1, 1, 1, "2025-01-01"), (2, 1, 1, "2026-01-01"), (3, None, 2, "2025-06-01")],
        *[(4, 2, 2, "2024-12-31"), (5, 2, 1, "2025-02-30"), (6, 3, 3, "2026-01-01")],
    ],
    # Missing salaries are imputed as 35, the median of 10, 40, 100 and 30.
    "staff_records": [
        (1, "a", "1", "10", None, " straße ", None, ["90", "x", None]),
        (2, "a", "1", "10", None, " straße ", "elsewhere", ["100", "80"]),
        (3, "b", None, "52k", None, "STRASSE", None, None),
        (4, "c", None, "40", None, "", None, []),
        (5, "d", None, "100", None, None, None, ["5"]),
        (6, "e", None, " 3e1 ", None, "Ops", None, ["-1"]),
    ],
    "inbound_files": [
        (1, "f", "a.csv", None, DELIVERY_CSV),
        (2, "f", "b.csv", None, DELIVERY_CSV),
        (3, "g", "c.csv", None, "a\n01\nx"),
        (4, "f", "d.csv", None, None),
        (5, "f", "e.json", None, "a"),
    ],
}

EXPECTED = {
    "order_line_facts": [
        (1, 1, date(2024, 1, 5), 1, "Fenn", 1, "Moss", "Nail", 3, 6.0),
        (2, 1, date(2024, 1, 5), 1, "Fenn", 1, "Moss", None, 4, None),
        (3, 2, date(2024, 1, 31), 2, "Fenn", 1, "Moss", "", 4, 2.0),
        (4, 2, date(2024, 1, 31), 2, "Fenn", 1, "Moss", "Nail", None, None),
        (5, 3, None, 9, None, 1, "Moss", "Nail", -1, -2.0),
        (6, 4, None, 3, None, None, None, "", 2, 1.0),
        (7, 5, None, None, None, 2, "Moss", None, 1, None),
    ],
    "monthly_revenue_by_country": [
        ("2024-01", "DE", 2, 8.0, 4.0),
        ("unknown", "UNKNOWN", 2, -1.0, -0.5),
    ],
    "employee_sales_summary": [
        (1, 3, 3, 6.0, 2.0),
        (2, 1, 0, 0.0, None),
        (3, 0, 0, 0.0, None),
        (4, 0, 0, 0.0, None),
    ],
    "top_products_by_country": [
        ("DE", 1, 2, None, 4),
        ("DE", 2, 3, "", 4),
        ("DE", 3, 1, "Nail", 3),
    ],
    "join_loss_reconciliation": [
        ("null_order", 1, 5, 10.0),
        ("unknown_order", 1, 1, 0.0),
        ("null_product", 1, 2, 0.0),
        ("unknown_product", 1, 7, 0.0),
        ("no_price", 2, 5, 0.0),
        ("no_quantity", 1, 0, 0.0),
        ("counted", 4, 8, 7.0),
    ],
    "request_key_lookup": [
        (1, 1, 2, 4, 1, "ambiguous"),
        (2, None, 0, 1, 2, "unresolved"),
        (3, None, 0, None, 0, "unresolved"),
        (4, 4, 1, 4, 1, "resolved"),
    ],
    "unhandled_requests": [
        (5, " Order ", "order"),
        (6, None, None),
        (7, "refund", None),
    ],
    "publisher_subscription_summary": [
        (1, "A", 2, 3, 1, 1, 1),
        (2, "B", 0, 0, 0, 0, 0),
    ],
    "department_payroll": [
        ("STRASSE", 2, 1, 45.0, 22.5),
        ("", 1, 0, 40.0, 40.0),
        ("OPS", 1, 0, 30.0, 30.0),
    ],
    "department_mean_score": [("STRASSE", 3, 90.0), ("", 0, 0.0), ("OPS", 1, -1.0)],
    "department_grade_counts": [
        ("STRASSE", "A", 1),
        ("STRASSE", INVALID_DATA_MESSAGE, 2),
        ("", INVALID_DATA_MESSAGE, 1),
        ("OPS", "F", 1),
    ],
    "csv_file_manifest": [
        (1, "f", "a,b", 2, 2, 2, 1),
        (2, "f", "a,b", 2, 2, 2, 1),
        (3, "g", "a", 1, 2, 0, 3),
        (4, "f", None, 0, 0, 0, 4),
    ],
    "csv_type_inference": [
        *[(file_id, 0, "a", "bigint", 1) for file_id in (1, 2)],
        *[(file_id, 1, "b", "double", 0) for file_id in (1, 2)],
        (3, 0, "a", "string", 0),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(spark, shop, name):
    assert_same_rows(discover_jobs()[name](spark, shop), EXPECTED[name])


def test_duplicate_key_audit_counts_duplicates_and_nulls_separately(spark, shop):
    audit = collect_sorted_rows(duplicate_key_audit(spark, shop))
    assert len(audit) == 15 and ("publishers", "name", 0, 2, 0, 0, 1) in audit
    assert [row for row in audit if row[-1] > 1] == [
        ("customers", "customer_name", 1, 2, 1, 1, 2),
        ("employees", "first_name,last_name", 1, 2, 1, 1, 2),
        ("line_items", "line_item_id", 0, 11, 1, 1, 2),
        ("subscribers", "name,address", 0, 2, 1, 1, 2),
        ("subscriptions", "subscriber_id,magazine_id", 1, 4, 1, 1, 2),
    ]


def test_not_null_audit_flags_nan_but_not_empty_strings(spark, shop):
    audit = collect_sorted_rows(not_null_audit(spark, shop))
    assert len(audit) == 11 and ("subscribers", "name", 3, 0, None) in audit
    assert [row for row in audit if row[3]] == [
        ("customers", "customer_name", 4, 1, 3),
        ("employees", "last_name", 4, 1, 3),
        ("line_items", "quantity", 12, 1, 4),
        ("products", "price", 3, 1, 2),
        ("products", "product_name", 3, 1, 2),
    ]


def test_amount_to_int_truncates_towards_zero_and_rejects_overflow(spark, tmp_path):
    lines = [(1, 1, 1, -3), (1, 1, 1, -3), (2, 1, 2, 1), (3, 1, 1, None), (4, 1, 9, 1)]
    data_dir = write_tables(
        tmp_path, products=[(1, "", 0.5), (2, "", 1e30)], line_items=lines
    )
    assert collect_sorted_rows(
        convert_line_amounts(spark, data_dir, type_names=["int", "float"])
    ) == [
        (1, "float", None, -1.5, None, None),
        (1, "int", -1, None, None, None),
        (2, "float", None, 1e30, None, None),
        (2, "int", None, None, None, "You can't convert 1e+30 into a int."),
        (3, "float", None, None, None, None),
        (3, "int", None, None, None, None),
    ]


def test_numeric_columns_convert_by_type_name_within_int64_bounds(spark, tmp_path):
    products = [(1, "", 2.0**63), (2, "", -(2.0**63)), (3, "", None)]
    data_dir = write_tables(
        tmp_path, products=products, line_items=[(4, 1, 1, 2**63 - 1)] * 2
    )
    converted_df = convert_numeric_columns(
        spark, data_dir, type_names=["int", "str", "bool"]
    )
    unsupported = ("bool", None, None, "Unsupported conversion type: bool")
    assert collect_sorted_rows(converted_df.drop("source_column", "float_value")) == [
        (1, *unsupported),
        (1, "int", None, None, "You can't convert 9.223372036854776e+18 into a int."),
        (1, "str", None, "9.223372036854776e+18", None),
        (2, *unsupported),
        (2, "int", -(2**63), None, None),
        (2, "str", None, "-9.223372036854776e+18", None),
        (3, *unsupported),
        (3, "int", None, None, None),
        (3, "str", None, None, None),
        (4, *unsupported),
        (4, "int", 2**63 - 1, None, None),
        (4, "str", None, "9223372036854775807", None),
    ]


def test_mean_of_large_values_does_not_overflow(spark, tmp_path):
    large_values = {"salary": "1e308", "scores": ["1e308"] * 2, "department": "IT"}
    data_dir = write_tables(
        tmp_path, staff_records=[{"record_id": n, **large_values} for n in (1, 2)]
    )
    assert 1e308 == collect_sorted_rows(staff_mean_and_median(spark, data_dir))[1][-2]
    assert (
        collect_sorted_rows(letter_grades(spark, data_dir).select("mean_score"))
        == [(1e308,)] * 2
    )
    assert department_mean_score(spark, data_dir).first().mean_score == 1e308
