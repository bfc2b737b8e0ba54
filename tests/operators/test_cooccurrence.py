import random
from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql.functions import expr, spark_partition_id

from tallyloom.operators.cooccurrence import (
    build_baskets,
    count_item_pairs,
    tiles,
    top_cooccurring_items,
)
from tallyloom.sources.literals import create_df_from_rows
from tests.helpers import assert_same_rows


def brute_force_cooccurrence(rows, top_n):
    baskets = defaultdict(set)
    for basket, item in (row for row in rows if None not in row):
        baskets[basket].add(item)
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in permutations(items, 2)
    )
    for item, item_count in item_counts.items():
        ranked = sorted(
            (-pair_counts[item, other], other)
            for other in item_counts
            if pair_counts[item, other]
        )
        for rank, (_, other) in enumerate(ranked[:top_n], 1):
            confidence = pair_counts[item, other] / item_count
            lift = confidence / (item_counts[other] / len(baskets))
            yield item, rank, other, pair_counts[item, other], confidence, lift


def test_top_cooccurring_items_match_brute_force_with_split_baskets(spark):
    rng = random.Random(1)
    sizes = [1, 2, 3, 4, 5, 9] * 20 + [40, 300]
    rows = [
        (n, f"item {rng.randrange(60)}")
        for n, size in enumerate(sizes)
        for _ in range(size)
    ]
    rows += [(0, "item 1")] * 500
    rows += [(None, "item 2"), (None, "item 3"), (900, None), (901, "alone")]
    baskets = build_baskets(
        create_df_from_rows(spark, rows, "item int, basket string"), "item", "basket", 4
    )
    assert_same_rows(
        top_cooccurring_items(baskets, 3), list(brute_force_cooccurrence(rows, 3))
    )


def test_large_basket_is_fully_counted_and_spread_across_partitions(spark):
    df = spark.range(2000).selectExpr("7 AS order_id", "id")
    baskets = build_baskets(df, "order_id", "id")
    by_partition = tiles(baskets).groupBy(spark_partition_id())
    pairs_per_partition = by_partition.agg(expr("sum(size(items) * size(others))"))
    pair_counts = [count for _, count in pairs_per_partition.collect()]
    assert len(pair_counts) >= 6 and max(pair_counts) < 0.35 * sum(pair_counts)
    totals = count_item_pairs(baskets).selectExpr("count(*)", "max(shared)").first()
    assert tuple(totals) == (2000 * 1999 // 2, 1)
