"""Check that approximate results stay within their error bounds."""

import pytest

from tallyloom.plans.quality.audits import JOIN_KEYS, approx_hot_keys
from tallyloom.plans.sales.estimates import (
    PERCENTILES,
    approx_customers_per_product,
    approx_order_total_quantiles,
)
from tallyloom.plans.staff.cleaning import numeric_coercion
from tallyloom.plans.staff.pay import approx_median_fill
from tallyloom.sql_specs import get_sql_spec
from tallyloom.streaming.lines import stream_order_totals
from tests.helpers import query_tables, collect_sorted_rows


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, values, quantile):
    if not values:
        assert estimate is None
        return
    assert (
        sum(value < estimate - 1e-6 for value in values)
        <= (quantile + 0.001) * len(values) + 1
    )
    assert (
        sum(value > estimate + 1e-6 for value in values)
        <= (1.001 - quantile) * len(values) + 1
    )


def test_order_total_quantiles(spark, data_dir):
    orders = query_tables(data_dir, get_sql_spec(stream_order_totals)).fetchall()
    totals = [total for _, _, total in orders if total is not None]
    estimates = collect_sorted_rows(approx_order_total_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (percentile, len(totals)) for percentile in PERCENTILES
    ]
    for percentile, _, estimate in estimates:
        assert_near_rank(estimate, totals, percentile / 100)


def test_median_fill(spark, data_dir):
    reference_rows = query_tables(data_dir, get_sql_spec(numeric_coercion)).fetchall()
    non_null_salaries = {
        record_id: salary
        for record_id, *_, salary, _ in reference_rows
        if salary is not None
    }
    filled_rows = approx_median_fill(spark, data_dir).collect()
    assert len(filled_rows) == len(reference_rows)
    assert {
        row.record_id: row.salary for row in filled_rows if not row.was_missing
    } == non_null_salaries
    fill_values = {row.salary for row in filled_rows if row.was_missing} or {None}
    assert len(fill_values) == 1
    assert_near_rank(*fill_values, list(non_null_salaries.values()), 0.5)


def test_customers_per_product(spark, data_dir):
    exact_counts = query_tables(
        data_dir,
        """SELECT product_id, count(DISTINCT customer_id)
           FROM line_items JOIN products USING (product_id) JOIN order_headers USING (order_id)
           WHERE customer_id IS NOT NULL GROUP BY product_id""",
    ).fetchall()
    estimates = dict(collect_sorted_rows(approx_customers_per_product(spark, data_dir)))
    assert set(estimates) == {product_id for product_id, _ in exact_counts}
    errors = [
        (abs(estimates[product_id] - count), count)
        for product_id, count in exact_counts
    ]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_hot_keys(spark, data_dir):
    estimates = {
        (key, value): n for key, value, n in approx_hot_keys(spark, data_dir).collect()
    }
    for table, column in (
        (table, column) for table in JOIN_KEYS for column in JOIN_KEYS[table]
    ):
        count_sql = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1"
        counts = dict(query_tables(data_dir, count_sql).fetchall())
        row_count = sum(counts.values())
        for value, count in counts.items():
            estimate = estimates.pop((f"{table}.{column}", value), None)
            if estimate is None:
                assert count <= 0.01 * row_count
            else:
                assert count >= 0.005 * row_count >= abs(estimate - count)
    assert not estimates
