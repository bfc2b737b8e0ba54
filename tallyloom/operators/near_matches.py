"""Fuzzy-match each text to the closest earlier text in its group without comparing all pairs.

1. Identical texts are deduplicated, keeping the smallest id.
2. When a text is split into ``max_edits + 1`` segments, at least one is unchanged after
   ``max_edits`` edits. Texts are compared only within *blocks* that share a segment
   (Li et al., "Pass-Join", 2011).
3. Oversized blocks skip pairwise comparison. Two texts are within d edits if and only if they
   produce the same *pattern* when d positions in each (a character or a gap between two) are
   replaced by wildcards. So each text only needs the smallest id that shares one of its patterns.

Both strategies are exact, and the work per text is bounded by its length, not by its group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tallyloom.execution import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_count,
    repartition_if_small,
)
from tallyloom.operators.lookups import join_aggregated
from tallyloom.operators.unions import union_by_name

TEXTS_PER_TILE = 500


def closest_earlier_match(
    df: DataFrame,
    id_column: str,
    text_column: str,
    group_column: str,
    max_edits: int = 2,
    max_block_size: int | None = None,
) -> DataFrame:
    """Match each row to the closest text with a smaller id in its group, within ``max_edits``.

    Returns ``id_column``, ``match_id`` and ``edit_distance`` (in code points). Ties go to the
    smallest id. Blocks of more than ``max_block_size`` texts use wildcard patterns. The default is
    the size at which patterns become cheaper: 400 texts for 16 characters and two edits.
    """
    entries = checkpoint(
        df.select(id_column, group_column, text_column).toDF("id", "within", "text")
    ).dropna()
    distinct_texts = entries.groupBy("within", "text").agg(
        F.min("id").alias("match_id"), F.max("id").alias("last_id")
    )
    duplicates = join_aggregated(
        entries,
        distinct_texts.filter("match_id < last_id"),
        ["within", "text"],
        "inner",
    )
    candidates = [
        duplicates.filter("match_id < id").selectExpr(
            "id", "match_id", "0 AS edit_distance"
        )
    ]

    texts = _distinct_candidate_texts(distinct_texts)
    segments, probes = _index_segments(texts, max_edits), _probe_segments(
        texts, max_edits
    )
    limit = (
        f"pow(max(length(text)) + 4, {max_edits:d})"
        if max_block_size is None
        else f"{max_block_size:d}"
    )
    large_blocks, large_block_count = checkpoint_and_count(
        segments.groupBy("block")
        .agg(
            expr(f"count(*) > {limit} AS crowded"),
            expr(f"ceil(count(*) / {TEXTS_PER_TILE}) AS tiles"),
        )
        .filter("crowded OR tiles > 1")
    )
    large_blocks = broadcast_if_small(large_blocks, large_block_count)
    defaults = {"crowded": False, "tiles": 1}
    segments, probes = (
        side.join(large_blocks, "block", "left").fillna(defaults)
        for side in (segments, probes)
    )
    if large_block_count:
        pattern_texts = probes.filter("crowded").select(*texts.columns).distinct()
        candidates.append(
            _match_by_patterns(
                repartition_if_small(checkpoint(pattern_texts), "id"), max_edits
            )
        )
    segments, probes = segments.filter("NOT crowded"), probes.filter("NOT crowded")
    candidates.append(_match_by_comparison(probes, segments, max_edits))

    # Use one small aggregate per distance so that Spark can use hash aggregation.
    distances = range(max_edits + 1)
    min_id_exprs = [
        f"min(match_id) FILTER (WHERE edit_distance = {edits})" for edits in distances
    ]
    return (
        union_by_name(candidates)
        .groupBy(col("id").alias(id_column))
        .agg(
            expr(f"coalesce({', '.join(min_id_exprs)}) AS match_id"),
            expr("min(edit_distance) AS edit_distance"),
        )
    )


def _distinct_candidate_texts(distinct_texts: DataFrame) -> DataFrame:
    """Return ``group_id``, ``id`` and ``text`` for groups with more than one distinct text."""
    groups = (
        distinct_texts.groupBy("within")
        .agg(F.min("match_id").alias("group_id"), count("*").alias("texts"))
        .filter("texts > 1")
    )
    candidates = join_aggregated(distinct_texts, groups, ["within"], "inner")
    return repartition_if_small(
        checkpoint(candidates.selectExpr("group_id", "match_id AS id", "text")), "id"
    )


def _index_segments(texts: DataFrame, max_edits: int) -> DataFrame:
    """Emit each text once per segment, with that segment's blocking key."""
    return _with_blocking_keys(
        texts, max_edits, [(0, segment, 0) for segment in range(max_edits + 1)]
    )


def _probe_segments(texts: DataFrame, max_edits: int) -> DataFrame:
    """Emit each text once per block that could contain a match of equal or shorter length.

    At least one unchanged segment is preceded by no more edits than segments, and likewise for
    what follows it. This bounds how far the segment can have shifted from either end.
    """
    edit_range = range(max_edits + 1)
    alignments = [
        (length_diff, segment, shift)
        for length_diff in edit_range
        for segment in edit_range
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return _with_blocking_keys(texts, max_edits, alignments)


def _with_blocking_keys(
    texts: DataFrame, max_edits: int, alignments: list[tuple[int, int, int]]
) -> DataFrame:
    structs_sql = ", ".join(f"struct{alignment}" for alignment in alignments)
    return (
        texts.selectExpr(
            "*", f"inline(array({structs_sql})) AS (shorter_by, piece, shift)"
        )
        .selectExpr("*", "length(text) - shorter_by AS size")
        .filter("size >= 0")
        .selectExpr(
            "*",
            f"CAST(piece * size DIV {max_edits + 1} AS int) AS start",
            f"CAST((piece + 1) * size DIV {max_edits + 1} AS int) AS stop",
        )
        .selectExpr("*", "substr(text, start + shift + 1, stop - start) AS letters")
        .selectExpr("xxhash64(group_id, size, piece, letters) AS block", *texts.columns)
    )


def _match_by_comparison(
    probes: DataFrame, segments: DataFrame, max_edits: int
) -> DataFrame:
    """Compare texts pairwise per block, salting segments across ``tiles`` and replicating probes."""
    probes = probes.selectExpr("*", "explode(sequence(0, tiles - 1)) AS tile")
    segments = segments.selectExpr("*", "pmod(xxhash64(id), tiles) AS tile")
    # Force a sort-merge join: Spark cannot estimate the segment count and might broadcast too early.
    pairs = probes.alias("a").join(
        segments.hint("merge").alias("b"), ["block", "group_id", "tile"]
    )
    return (
        pairs.filter("length(a.text) > length(b.text) OR a.id > b.id")
        .selectExpr(
            "greatest(a.id, b.id) AS id",
            "least(a.id, b.id) AS match_id",
            f"levenshtein(a.text, b.text, {max_edits:d}) AS edit_distance",
        )
        .filter("edit_distance > 0")
    )


def _match_by_patterns(texts: DataFrame, max_edits: int) -> DataFrame:
    """Find candidate matches in oversized blocks using wildcard patterns.

    A pattern is the text with its wildcarded characters removed, plus the wildcard positions.
    Texts sharing a pattern differ only at those positions, so the alphabet bounds their number.
    """
    patterns = texts.selectExpr("group_id", "id", "text", "array(0) AS spots")
    remaining_positions_sql = "sequence(element_at(spots, -1), length(text))"
    patterns_by_distance = []
    for _ in range(max_edits):
        patterns = (
            patterns.selectExpr("*", f"explode({remaining_positions_sql}) AS spot")
            .selectExpr(
                "*", "explode(IF(spot < length(text), array(0, 1), array(0))) AS width"
            )
            .selectExpr(
                "group_id",
                "id",
                "overlay(text, '', spot + 1, width) AS text",
                "concat(spots, array(spot)) AS spots",
            )
        )
        patterns_by_distance.append(patterns)
    pattern_window = Window.partitionBy("text", "group_id", "spots")
    return (
        union_by_name(patterns_by_distance)
        .withColumn("match_id", F.min("id").over(pattern_window))
        .filter("match_id < id")
        .selectExpr("id", "match_id", "size(spots) - 1 AS edit_distance")
    )
