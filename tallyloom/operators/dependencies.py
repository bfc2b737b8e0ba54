"""Discovery of exact and approximate candidate keys and functional dependencies.

The search traverses the column-set lattice level by level from the empty set, as in Huhtala et al.,
"TANE" (1999). A dependency's error is the minimum number of rows to remove for it to hold. Sets
that are unique, or in which one column is determined by the others, are pruned because no superset
could be minimal.

Spark counts the groups for a whole level together and collects only two numbers per candidate. Each
group of X can retain the rows with its most frequent value of A, so X -> A retains one row per
group of X, and more only where a group of X and A together has several rows.

A row in a singleton group is also a singleton under every superset and adds nothing to those
numbers. As with TANE's stripped partitions, such rows are filtered out before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when, xxhash64

from tallyloom.execution import checkpoint_to_parquet
from tallyloom.operators.lookups import prefilter_by_keys
from tallyloom.operators.unions import union_by_name
from tallyloom.sources.literals import create_df_from_rows

WHOLE_ROW = "*"
# Shuffle budget per pass, in cells. The table's own cell count is used if it is larger.
MAX_CELLS_PER_PASS = 20_000_000

DEPENDENCY_SCHEMA = (
    "allowed_percent int, determinant string, dependent string, "
    "violating_rows bigint, row_count bigint"
)

# Column sets are bitmasks with one bit per column. An empty dependent mask means the whole row.
_WHOLE_ROW_MASK = 0
_MAX_COLUMNS = 62

Violations = Mapping[tuple[int, int], int]


class _DuplicateGroups(NamedTuple):
    """Multi-row groups for the ``columns`` bitmask, stored in ``saved`` with other sets' groups."""

    columns: int
    saved: DataFrame
    group_count: int
    row_count: int


def discover_dependencies(
    df: DataFrame, allowed_percents: Sequence[int] = (0, 1)
) -> DataFrame:
    """Find all minimal dependencies for each allowed percentage of violating rows.

    The result follows ``DEPENDENCY_SCHEMA``. ``determinant`` is a comma-separated list of columns
    in table order and may be empty. A ``dependent`` of ``*`` means the determinant is unique.
    Duplicate rows count once, null equals only null and NaN equals NaN. An empty table gives an
    empty result. The cost can double with each independent column, so select only the relevant
    columns of a wide table.
    """
    column_names = df.columns
    if len(column_names) > _MAX_COLUMNS:
        raise ValueError(f"at most {_MAX_COLUMNS} columns can be examined together")
    distinct_df = checkpoint_to_parquet(
        df.toDF(*(f"_{index}" for index in range(len(column_names)))).distinct()
    )
    row_count = distinct_df.count()
    violations = _search_lattice(distinct_df, row_count) if row_count else {}

    def format_columns(mask: int) -> str:
        return ",".join(
            column_names[bit.bit_length() - 1] for bit in _split_bitmask(mask)
        )

    dependencies = [
        (
            percent,
            format_columns(determinant),
            format_columns(dependent) or WHOLE_ROW,
            violation_count,
            row_count,
        )
        for percent in dict.fromkeys(allowed_percents)
        for determinant, dependent, violation_count in _minimal_dependencies(
            violations, percent * row_count // 100
        )
    ]
    return create_df_from_rows(df.sparkSession, dependencies, DEPENDENCY_SCHEMA)


def _search_lattice(df: DataFrame, row_count: int) -> Violations:
    """Count the violating rows of every (determinant, dependent) pair that could be minimal."""
    full_mask = 2 ** len(df.columns) - 1
    violations: dict[tuple[int, int], int] = {}
    level, keys, duplicates = {0: 1}, [], {}

    def is_violated(determinant: int, dependent: int) -> bool:
        return violations.get((determinant, dependent), 0) > 0

    while level:
        keys += [
            mask for mask, group_count in level.items() if group_count == row_count
        ]
        candidates = [
            (mask, dependent)
            for mask in level
            for dependent in _split_bitmask(full_mask - mask)
            if all(is_violated(mask - bit, dependent) for bit in _split_bitmask(mask))
        ]
        supersets = {mask | dependent for mask, dependent in candidates}
        supersets = [
            mask for mask in supersets if not any(mask & key == key for key in keys)
        ]
        counts, duplicates = _count_groups(df, row_count, supersets, duplicates)
        for mask, dependent in candidates:
            extra_retained_count = counts.get((mask | dependent, dependent), 0)
            violations[mask, dependent] = row_count - level[mask] - extra_retained_count
        violations |= {
            (mask, _WHOLE_ROW_MASK): row_count - group_count
            for mask, group_count in level.items()
        }
        level = {
            mask: counts[mask, _WHOLE_ROW_MASK]
            for mask in supersets
            if all(is_violated(mask - bit, bit) for bit in _split_bitmask(mask))
        }
    return violations


def _count_groups(
    df: DataFrame,
    row_count: int,
    masks: Sequence[int],
    subset_duplicates: Mapping[int, _DuplicateGroups],
) -> tuple[Violations, dict[int, _DuplicateGroups]]:
    """Compute group statistics for column sets of the same size.

    ``(mask, _WHOLE_ROW_MASK)`` maps to the set's group count. ``(mask, column)`` maps to the number
    of rows beyond the first that each group of the other columns can retain, summed over groups.

    Also returns the duplicate groups selective enough to be the next level's ``subset_duplicates``.
    """
    dependent_masks = lit(
        [_WHOLE_ROW_MASK, *(1 << index for index in range(len(df.columns)))]
    )
    prefilters = {}
    for mask in masks:
        subsets = (mask - bit for bit in _split_bitmask(mask))
        if available := [
            subset_duplicates[subset]
            for subset in subsets
            if subset in subset_duplicates
        ]:
            prefilters[mask] = min(available, key=lambda groups: groups.row_count)
    row_counts = dict.fromkeys(masks, row_count) | {
        mask: groups.row_count for mask, groups in prefilters.items()
    }

    # Singleton groups contribute only to the group count.
    counts = {(mask, _WHOLE_ROW_MASK): row_count for mask in masks}
    duplicates = {}
    for batch in _batch_column_sets(
        row_counts, max(len(df.columns) * row_count, MAX_CELLS_PER_PASS)
    ):
        duplicates_df = checkpoint_to_parquet(
            _expand_by_column_set(df, batch, prefilters)
            .groupBy("set", *_mask_columns(df, col("set")))
            .agg(expr("count(*) - 1 AS surplus"))
            .filter("surplus > 0")
        )
        determinant = expr("IF(dependent = 0, 0, set - dependent)")
        totals_df = (
            duplicates_df.withColumn("dependent", explode(dependent_masks))
            .filter("set & dependent = dependent")
            .groupBy("set", "dependent", *_mask_columns(df, determinant))
            .agg(
                expr("IF(dependent = 0, -sum(surplus), max(surplus)) AS surplus"),
                expr("count_if(dependent = 0) AS groups"),
            )
            .groupBy("set", "dependent")
            .sum("surplus", "groups")
        )
        for mask, dependent, surplus, group_count in totals_df.collect():
            counts[mask, dependent] = counts.get((mask, dependent), 0) + surplus
            if (
                dependent == _WHOLE_ROW_MASK
                and 4 * (group_count - surplus) <= 3 * row_count
            ):
                duplicates[mask] = _DuplicateGroups(
                    mask, duplicates_df, group_count, group_count - surplus
                )
    return counts, duplicates


def _batch_column_sets(
    row_counts: Mapping[int, int], max_cells: int
) -> Iterator[list[int]]:
    """Yield batches of column sets that shuffle at most ``max_cells``, given their row counts."""
    batch, batch_cells = [], 0
    for mask, row_count in row_counts.items():
        cell_count = row_count * mask.bit_count()
        if batch_cells + cell_count > max_cells:
            yield batch
            batch, batch_cells = [], 0
        batch.append(mask)
        batch_cells += cell_count
    if batch:
        yield batch


def _expand_by_column_set(
    df: DataFrame, masks: Sequence[int], prefilters: Mapping[int, _DuplicateGroups]
) -> DataFrame:
    """Pair each column ``set`` with all rows, or at least those in its prefilter's duplicate groups.

    Hashes are used only to drop definite singletons. The remaining rows are still grouped by value.
    """
    dfs = []
    if unfiltered_masks := [mask for mask in masks if mask not in prefilters]:
        dfs.append(
            df.withColumn("set", explode(lit(unfiltered_masks).cast("array<bigint>")))
        )
    if batch_prefilters := {
        mask: prefilters[mask] for mask in masks if mask in prefilters
    }:
        pairs_sql = ", ".join(
            f"struct({mask}L, {groups.columns}L)"
            for mask, groups in batch_prefilters.items()
        )
        expanded_df = df.selectExpr("*", f"inline(array({pairs_sql})) AS (set, sieve)")
        expanded_df = expanded_df.withColumn(
            "group", xxhash64("sieve", *_mask_columns(df, col("sieve")))
        )
        group_counts = {
            groups.columns: groups.group_count for groups in batch_prefilters.values()
        }
        group_hashes_df = (
            union_by_name({groups.saved for groups in batch_prefilters.values()})
            .filter(col("set").isin(list(group_counts)))
            .select(xxhash64("set", *df.columns).alias("group"))
        )
        expanded_df = prefilter_by_keys(
            expanded_df, group_hashes_df, sum(group_counts.values()), ["group"]
        )
        dfs.append(expanded_df.drop("sieve", "group"))
    return union_by_name(dfs)


def _mask_columns(df: DataFrame, mask: Column) -> Iterator[Column]:
    for index, name in enumerate(df.columns):
        yield when(mask.bitwiseAND(1 << index) != 0, col(name)).alias(name)


def _minimal_dependencies(
    violations: Violations, max_violations: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the minimal dependencies with at most ``max_violations`` violating rows.

    Removing a column never reduces violations, so only immediate subsets need to be checked.
    """
    for (mask, dependent), violation_count in violations.items():
        subset_violations = (
            violations[mask - bit, dependent] for bit in _split_bitmask(mask)
        )
        if violation_count <= max_violations and all(
            count > max_violations for count in subset_violations
        ):
            yield mask, dependent, violation_count


def _split_bitmask(mask: int) -> list[int]:
    return [1 << index for index in range(mask.bit_length()) if mask >> index & 1]
