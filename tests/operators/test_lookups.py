import re

import pytest
from pyspark.sql.functions import expr

from tallyloom.operators import bloom, lookups
from tallyloom.operators.integrity import (
    find_unreferenced_parents,
    flag_orphans,
    find_orphans,
)
from tallyloom.sources.literals import create_df_from_rows
from tests.helpers import get_executed_plan, collect_sorted_rows, settings

# Lower the AQE thresholds so a partition of a few kilobytes counts as skewed.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def people(spark):
    rows = [
        (4, "Jo", "Elm"),
        (2, "Jo", "Oak"),
        (3, "' OR 1=1 --", "Elm"),
        (1, None, "Elm"),
    ]
    return create_df_from_rows(spark, rows, "id bigint, name string, street string")


def test_where_equal_matches_exactly_and_prevents_sql_injection(people):
    def get_ids(**filters):
        return sorted(row.id for row in lookups.where_equal(people, filters).collect())

    assert get_ids(name="Jo") == [2, 4]
    assert get_ids(name="Jo", street="Elm") == [4]
    assert get_ids(name="' OR 1=1 --") == [3]
    assert get_ids(name="jo") == get_ids(name=None) == []


def test_resolve_id_picks_smallest_id_and_never_matches_null(spark, people):
    names = create_df_from_rows(spark, [("Jo",), ("Al",), (None,)], "who string")
    resolved = lookups.resolve_id(names, people, {"who": "name"}, "id", "matches")
    assert collect_sorted_rows(resolved) == [
        (None, None, 0),
        ("Al", None, 0),
        ("Jo", 2, 2),
    ]


def test_skew_join_applies_when_lookup_is_aggregated_by_join_key(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "uuid()"
    )
    lookup = spark.range(60_000).groupBy(expr("id % 50000 AS key")).count()
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" not in get_executed_plan(df.join(lookup, "key", "left"))
        assert "skew=true" in get_executed_plan(
            lookups.join_aggregated(df, lookup, ["key"])
        )


def test_prefilter_applies_only_within_key_limit(spark, people):
    keys = create_df_from_rows(spark, [("Jo",)], "name string")
    assert collect_sorted_rows(
        lookups.prefilter_by_keys(people, keys, 1, ["name"]).select("id")
    ) == [(2,), (4,)]
    count_over_limit = bloom.MAX_KEYS + 1
    assert lookups.prefilter_by_keys(people, keys, count_over_limit, ["name"]) is people


def test_prefilter_avoids_table_shuffle_above_broadcast_limit(spark):
    count = lookups.MAX_BROADCAST_HASHES + 1
    df = spark.range(3 * count).selectExpr("id", "'x' AS name")
    filtered = lookups.prefilter_by_keys(
        df, df.filter("id % 3 = 0"), count, ["id", "name"]
    )
    match_counts = filtered.selectExpr("count_if(id % 3 = 0)", "count_if(id % 3 != 0)")
    assert re.findall(r"hashpartitioning\((\w+)", get_executed_plan(match_counts)) == [
        "_groupingexpression"
    ]
    ((true_positives, false_positives),) = match_counts.collect()
    assert (
        filtered.columns == df.columns
        and true_positives == count
        and false_positives < 0.003 * 2 * count
    )


def test_prefilter_by_ids_skips_gaps_between_id_ranges(spark, output_dir):
    spark.range(0, 10**9, 10**5).write.parquet(output_dir)
    ids = [10**5, 4 * 10**8, *range(99 * 10**7, 10**9, 10**5)]
    keys = create_df_from_rows(spark, [(None,), *zip(ids)], "id bigint")
    filtered = lookups.prefilter_by_ids(spark.read.parquet(output_dir), keys, "id")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "9000"}):
        assert "LessThanOrEqual(id,400000000)" in get_executed_plan(filtered)
    assert collect_sorted_rows(filtered) == list(zip(ids))


def test_integrity_checks_ignore_null_foreign_keys(spark, people):
    children = create_df_from_rows(spark, [(2,), (2,), (9,), (None,)], "id bigint")
    assert collect_sorted_rows(find_orphans(children, people, "id")) == [(9,)]
    flagged = flag_orphans(children, people, "id", "orphan")
    assert collect_sorted_rows(flagged) == [
        (None, False),
        (2, False),
        (2, False),
        (9, True),
    ]
    assert collect_sorted_rows(
        find_unreferenced_parents(people, children, "id").select("id")
    ) == [(1,), (3,), (4,)]


def test_bloom_filter_build_task_count_is_capped(spark):
    keys = spark.range(0, 1000, 2, numPartitions=64)
    filtered = bloom.bloom_prefilter(spark.range(1000), keys, 500, ["id"])
    assert f"Coalesce {bloom.MAX_BUILD_TASKS}" in get_executed_plan(filtered)
    assert set(collect_sorted_rows(keys)) <= set(collect_sorted_rows(filtered))
