"""Item co-occurrence counts, confidence and lift for market basket analysis.

The number of pairs is quadratic in basket size. Large baskets are therefore split into parts of a
few hundred items, and each pair of parts (a tile) can be counted by a different task. Pair counts
are aggregated map-side, so only their totals are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    pmod,
)

from tallyloom.execution import checkpoint, checkpoint_and_count, shuffles_released
from tallyloom.operators.lookups import join_aggregated
from tallyloom.operators.ordering import top_n_per_group
from tallyloom.operators.skew import broadcast_or_salted_join

MAX_ITEMS_PER_PART = 256


def build_baskets(
    df: DataFrame,
    basket_column: str,
    item_column: str,
    max_items_per_part: int = MAX_ITEMS_PER_PART,
) -> DataFrame:
    """Collect the distinct ``items`` of each ``basket``, splitting large baskets into ``parts``.

    Each ``part`` holds at most roughly ``max_items_per_part`` items. Rows with a null basket or
    item are dropped. ``df`` is read three times, so it should be a plain scan.
    """
    items_df = df.select(
        col(basket_column).alias("basket"), col(item_column).alias("item")
    )
    items_df = items_df.filter("basket IS NOT NULL AND item IS NOT NULL")
    # Prefilter with a cheap row count so that only a few baskets need a distinct count.
    large_baskets_df = (
        items_df.groupBy("basket")
        .count()
        .filter(col("count") > max_items_per_part)
        .drop("count")
    )
    part_counts_df = (
        broadcast_or_salted_join(
            items_df, large_baskets_df, ["basket"], ["item"], "left_semi"
        )
        .groupBy("basket")
        .agg(
            ceil(count_distinct("item") / max_items_per_part).cast("int").alias("parts")
        )
    )
    return (
        broadcast_or_salted_join(items_df, part_counts_df, ["basket"], ["item"])
        .fillna(1, "parts")
        .groupBy("basket", "parts", pmod(F.hash("item"), "parts").alias("part"))
        .agg(collect_set("item").alias("items"))
    )


def count_item_pairs(baskets_df: DataFrame) -> DataFrame:
    """Count the baskets containing each pair as ``shared``, where ``item`` < ``companion``."""
    within_part_df = (
        baskets_df.selectExpr("items", "explode(items) AS item")
        .selectExpr("item", "explode(items) AS companion")
        .filter("item < companion")
    )
    cross_part_df = (
        tiles(baskets_df)
        .selectExpr("others", "explode(items) AS one")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr("least(one, other) AS item", "greatest(one, other) AS companion")
    )
    return (
        within_part_df.union(cross_part_df)
        .groupBy("item", "companion")
        .agg(count("*").alias("shared"))
    )


def tiles(baskets_df: DataFrame) -> DataFrame:
    """Pair each part's ``items`` with those of every later part of its basket, as ``others``."""
    tile_key = ["basket", "low", "high"]
    # Tiles are small but compute-heavy. An explicit partition count prevents AQE coalescing.
    num_partitions = int(
        baskets_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left_df = baskets_df.filter("part < parts - 1").selectExpr(
        "basket",
        "part AS low",
        "explode(sequence(part + 1, parts - 1)) AS high",
        "items",
    )
    right_df = baskets_df.filter("part > 0").selectExpr(
        "basket",
        "explode(sequence(0, part - 1)) AS low",
        "part AS high",
        "items AS others",
    )
    left_df, right_df = (
        df.repartition(num_partitions, *tile_key) for df in (left_df, right_df)
    )
    return left_df.join(right_df.hint("merge"), tile_key)


def top_cooccurring_items(baskets_df: DataFrame, top_n: int) -> DataFrame:
    """Return each item's ``top_n`` most frequent companions, breaking ties by companion value.

    The output has ``item``, ``rank`` (1-based), ``companion``, ``shared``, ``confidence`` and
    ``lift``. Confidence is the fraction of the item's baskets that contain the companion. Lift is
    confidence divided by the fraction of all baskets that contain the companion.
    """
    with shuffles_released(baskets_df.sparkSession):
        baskets_df, unsplit_count = checkpoint_and_count(baskets_df, col("parts") == 1)
    basket_count = (
        unsplit_count
        + baskets_df.filter("parts > 1").select(count_distinct("basket")).scalar()
    )
    item_counts_df = checkpoint(
        baskets_df.select(explode("items").alias("item")).groupBy("item").count()
    )
    symmetric_pairs_df = count_item_pairs(baskets_df).selectExpr(
        "stack(2, item, companion, companion, item) AS (item, companion)", "shared"
    )
    top_df = top_n_per_group(
        symmetric_pairs_df, ["item"], [desc("shared"), "companion"], top_n, "rank"
    )
    top_df = top_df.join(item_counts_df.toDF("item", "own"), "item")
    # Multiply the counts first and divide once, so rounding cannot make lift asymmetric.
    lift = (
        col("shared").cast("double")
        * basket_count
        / (col("own").cast("double") * col("theirs"))
    )
    return join_aggregated(
        top_df, item_counts_df.toDF("companion", "theirs"), ["companion"]
    ).select(
        *("item", "rank", "companion", "shared"),
        expr("shared / own AS confidence"),
        lift.alias("lift"),
    )
