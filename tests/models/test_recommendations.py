from collections import Counter, defaultdict

import pytest

from tallyloom import execution
from tallyloom.models import recommendations
from tallyloom.models.recommendations import product_recommendations
from tallyloom.sources.literals import create_df_from_rows
from tests.helpers import (
    LARGE_TABLE_CONF,
    SimulatedCrash,
    get_executed_plan,
    query_tables,
    collect_sorted_rows,
    settings,
    read_stored_rows,
    write_tables,
)

PURCHASES_SQL = """
    SELECT DISTINCT customer_id, product_id, order_date < '2024-07-01'
    FROM line_items
    JOIN order_headers USING (order_id)
    JOIN customers USING (customer_id)
    JOIN products USING (product_id)
    WHERE CAST(try_cast(order_date AS DATE) AS VARCHAR) = order_date
"""


def split_purchases_by_cutoff(data_dir):
    """Split each customer's products into train (before the cutoff) and test (on or after)."""
    train, test = defaultdict(set), defaultdict(set)
    for customer, product, before_cutoff in query_tables(
        data_dir, PURCHASES_SQL
    ).fetchall():
        (train if before_cutoff else test)[customer].add(product)
    return train, test


def validate_recommendations(result, train):
    """Validate and return the recommendations for each customer.

    Each customer must get five unpurchased products, or all of them if fewer remain.
    """
    recs = defaultdict(list)
    sold = set().union(*train.values())
    for customer, rank, product in collect_sorted_rows(result):
        recs[customer].append(product)
        assert rank == len(recs[customer])
    assert set(recs) <= set(train)
    for customer, purchased in train.items():
        assert set(recs[customer]) <= sold - purchased
        assert (
            len(set(recs[customer]))
            == len(recs[customer])
            == min(5, len(sold - purchased))
        )
    return recs


def test_recommendations_outperform_popularity_baseline(spark, medium_dir, output_dir):
    train, test = split_purchases_by_cutoff(medium_dir)
    result = product_recommendations(spark, medium_dir, output_dir=output_dir)
    recs = validate_recommendations(result, train)

    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = {"model": 0, "most_bought": 0}
    for customer, purchased in train.items():
        best_sellers = [product for product in ranking if product not in purchased][:5]
        hits["model"] += len(test[customer].intersection(recs[customer]))
        hits["most_bought"] += len(test[customer].intersection(best_sellers))
    assert hits["model"] >= 2.5 * hits["most_bought"]
    assert (
        dict(
            read_stored_rows(spark, output_dir, "recommendation_hits", "method", "hits")
        )
        == hits
    )


def write_purchase_tables(data_dir, purchases):
    """Write tables in which each customer has one pre-cutoff order of the given products."""
    pairs = [
        (customer, product) for customer in purchases for product in purchases[customer]
    ]
    return write_tables(
        data_dir,
        customers=[(customer,) for customer in purchases],
        products=[(product,) for product in range(200)],
        order_headers=[(customer, "2024-01-01", customer) for customer in purchases],
        line_items=[(line_id, *pair) for line_id, pair in enumerate(pairs)],
    )


def test_recommendations_are_complete_on_edge_case_tables(spark, awkward_dir):
    assert validate_recommendations(
        product_recommendations(spark, awkward_dir),
        split_purchases_by_cutoff(awkward_dir)[0],
    )


def test_rarest_product_is_recommended_to_similar_customers(spark, tmp_path):
    mainstream = {n: [p for p in range(20) if (p + n) % 3] for n in range(60)}
    niche = {
        100: [101, 102, 103, 104],
        **dict.fromkeys(range(101, 110), [101, 102, 103]),
    }
    data_dir = write_purchase_tables(tmp_path, mainstream | niche)
    result = product_recommendations(spark, data_dir, taste_groups=4)
    assert (
        validate_recommendations(result, split_purchases_by_cutoff(data_dir)[0])[105][0]
        == 104
    )


def test_recommends_remaining_products_when_most_are_purchased(spark, tmp_path):
    data_dir = write_purchase_tables(tmp_path, {1: [1, 2, 3, 4], 2: [1, 2, 4], 3: [1]})
    result = product_recommendations(spark, data_dir)
    assert validate_recommendations(result, split_purchases_by_cutoff(data_dir)[0])[
        2
    ] == [3]


def test_partition_count_scales_with_line_items(spark, tmp_path, monkeypatch):
    min_partitions = 4 * spark.sparkContext.defaultParallelism
    partition_counts = []

    def record_partitions_and_abort(purchases, *args):
        partition_counts.append(purchases.rdd.getNumPartitions())
        raise SimulatedCrash

    monkeypatch.setattr(execution, "NARROW_ROWS_PER_TASK", 10)
    monkeypatch.setattr(recommendations, "_offers", record_partitions_and_abort)
    data_dir = write_purchase_tables(
        tmp_path, dict.fromkeys(range(min_partitions), range(10))
    )
    with settings(spark, LARGE_TABLE_CONF), pytest.raises(SimulatedCrash):
        product_recommendations(spark, data_dir)
    assert partition_counts[0] >= min_partitions


def test_top_unpurchased_ranks_uses_one_shuffle(spark):
    purchased = {
        customer: [rank for rank in range(8) if customer >> rank & 1]
        for customer in range(256)
    }
    rows = [
        (customer, 0, rank, len(ranks))
        for customer, ranks in purchased.items()
        for rank in ranks
    ]
    unpurchased = recommendations._top_unpurchased_ranks(
        create_df_from_rows(
            spark, rows, "person bigint, taste int, rank bigint, basket_size bigint"
        ),
        create_df_from_rows(
            spark, [(customer, 0) for customer in purchased], "person bigint, taste int"
        ),
        3,
    )
    assert get_executed_plan(unpurchased).count("Exchange hashpartitioning") == 1
    assert collect_sorted_rows(unpurchased.select("person", "offer_rank", "rank")) == [
        (customer, *rec)
        for customer, ranks in purchased.items()
        for rec in enumerate(sorted(set(range(11)).difference(ranks))[:3], 1)
    ]


def test_no_purchases_returns_no_recommendations(spark, empty_dir):
    assert product_recommendations(spark, empty_dir).isEmpty()
