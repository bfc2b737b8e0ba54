import numpy as np
import pytest

from tallyloom.models.segments import customer_segments
from tests.helpers import assert_matches_sql, collect_sorted_rows, write_tables

CUSTOMER_FEATURES_SQL = """
    SELECT customer_id, count(*) AS order_count, DATE '2025-01-01' - max(day) AS idle_days,
           max(day) - min(day) AS active_days
    FROM (SELECT *, try_cast(order_date AS DATE) AS day FROM order_headers)
    JOIN customers USING (customer_id)
    WHERE CAST(day AS VARCHAR) = order_date AND day < DATE '2025-01-01'
    GROUP BY customer_id
"""


def test_five_segments_explain_most_of_the_variance(spark, medium_dir):
    segments = customer_segments(spark, medium_dir)
    assert_matches_sql(segments.drop("segment"), medium_dir, CUSTOMER_FEATURES_SQL)

    _, order_counts, idle_days, active_days, labels = np.array(
        collect_sorted_rows(segments)
    ).T
    features = np.column_stack([np.log(order_counts), idle_days, active_days])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    clusters = [features[labels == label] for label in range(5)]
    assert (
        sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)
        <= 0.33 * features.size
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_includes_only_known_customers_with_valid_order_dates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        customer_segments(spark, data_dir).drop("segment"),
        data_dir,
        CUSTOMER_FEATURES_SQL,
    )


def test_identical_customers_share_one_segment(spark, tmp_path):
    orders = [(n, "2024-12-30", n) for n in range(3)]
    data_dir = write_tables(
        tmp_path, customers=[(n,) for n in range(3)], order_headers=orders
    )
    assert collect_sorted_rows(customer_segments(spark, data_dir)) == [
        (n, 1, 2, 0, 0) for n in range(3)
    ]
