"""Brute-force reference implementations used to verify the distributed algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import chain, combinations


class SequentialTable:
    """An in-memory table of natural keys by ID that applies insert-if-absent requests in order."""

    def __init__(self, keys: Mapping[int, tuple]) -> None:
        self.keys = dict(keys)

    def find(self, *key: object) -> int | None:
        """Return the smallest ID whose key has the given prefix. Nulls never match."""
        matching_ids = [
            row_id
            for row_id, row_key in self.keys.items()
            if row_key[: len(key)] == key
        ]
        return None if None in key else min(matching_ids, default=None)

    def add(self, key: tuple, is_valid: bool) -> tuple[str, int | None]:
        """Insert the key if it is new and valid, and return the request status and row ID."""
        if (existing_id := self.find(*key)) is not None:
            return "exists", existing_id
        if not is_valid:
            return "rejected", None
        row_id = max(self.keys, default=0) + 1
        self.keys[row_id] = key
        return "inserted", row_id


def reference_sigma_trim(values: Sequence[float]) -> tuple[int, int, int, float]:
    """Run exact three-sigma clipping and return (passes, retained count, removed count, mean)."""
    retained, passes = [Fraction(value) for value in values], 0
    while True:
        mean = sum(retained) / len(retained)
        variance = sum((value - mean) ** 2 for value in retained) / len(retained)
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(retained):
            return passes, len(retained), len(values) - len(retained), float(mean)
        retained, passes = inliers, passes + 1


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between ``a`` and ``b`` in code points."""
    current_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, current_row = current_row, [i]
        for j, char_b in enumerate(b):
            current_row.append(
                min(
                    prev_row[j] + (char_a != char_b),
                    prev_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
    return current_row[-1]


def find_minimal_dependencies(
    columns: Sequence[str], rows: Iterable[tuple], tolerance_pct: int
) -> Iterator:
    """Yield minimal functional dependencies within the tolerance by testing every column subset."""
    distinct = [
        dict(zip(columns, row), **{"*": row})
        for row in {tuple(map(repr, r)) for r in rows}
    ]
    for dependent in [*columns, "*"]:
        candidates, minimal_determinants = [
            name for name in columns if name != dependent
        ], []
        for determinant in chain(
            *(combinations(candidates, size) for size in range(len(candidates) + 1))
        ):
            groups = defaultdict(Counter)
            for row in distinct:
                groups[tuple(row[name] for name in determinant)][row[dependent]] += 1
            violations = len(distinct) - sum(
                max(group.values()) for group in groups.values()
            )
            is_minimal = not any(map(set(determinant).issuperset, minimal_determinants))
            if is_minimal and 100 * violations <= tolerance_pct * len(distinct):
                minimal_determinants.append(determinant)
                yield tolerance_pct, ",".join(determinant), dependent, violations, len(
                    distinct
                )


def assert_column_statistics(
    actual: Sequence, columns: Sequence[str], rows: Sequence[tuple]
) -> None:
    """Assert that column statistics are exact, allowing distinct counts to be off by 5% or 2."""
    assert sorted(stats.column_name for stats in actual) == sorted(columns)
    for stats in actual:
        index = columns.index(stats.column_name)
        values = [row[index] for row in rows if row[index] is not None]
        expected_min_max = [str(agg(values)) if values else None for agg in (min, max)]
        assert [stats.row_count, stats.non_null] == [len(rows), len(values)]
        assert [stats.min_value, stats.max_value] == expected_min_max
        tolerance = max(0.05 * len(set(values)), 2) if values else 0
        assert abs(stats.distinct_estimate - len(set(values))) <= tolerance
