import random

import pytest

from tallyloom.operators.near_matches import closest_earlier_match
from tallyloom.sources.literals import create_df_from_rows
from tests.brute_force import edit_distance
from tests.helpers import collect_sorted_rows

LETTERS = "abcé😀"


@pytest.fixture(scope="module")
def entries():
    """Generate names of base length 0-13 with up to three typos, about a third in one group."""
    rng = random.Random(8)

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos] + rng.choice(["", *LETTERS]) + name[pos + rng.randrange(2) :]
            )
        return name

    rows = []
    for name_index in range(150):
        name = "".join(rng.choices(LETTERS, k=name_index % 14))
        group = "crowded" if name_index % 3 == 0 else f"group {name_index}"
        rows += [(add_typos(name), group) for _ in range(rng.randint(1, 5))]
    rng.shuffle(rows)
    return [(row_id, *row) for row_id, row in enumerate(rows)]


@pytest.fixture(autouse=True)
def tiny_tiles(monkeypatch):
    monkeypatch.setattr("tallyloom.operators.near_matches.TEXTS_PER_TILE", 2)


@pytest.mark.parametrize(
    ("max_edits", "max_block"), [(2, None), (2, 2), (2, 0), (1, 1), (3, 3)]
)
def test_block_and_pattern_strategies_match_brute_force(
    spark, entries, max_edits, max_block
):
    expected = []
    for row_id, name, group in entries:
        candidates = [
            (edit_distance(name, other_name), other_id)
            for other_id, other_name, other_group in entries[:row_id]
            if other_group == group
        ]
        distance, match_id = min(candidates, default=(max_edits + 1, None))
        if distance <= max_edits:
            expected.append((row_id, match_id, distance))

    null_rows = [
        (-1, None, "crowded"),
        (-2, None, "crowded"),
        (-3, "a", None),
        (-4, "a", None),
    ]
    df = create_df_from_rows(
        spark, entries + null_rows, "n bigint, name string, place string"
    )
    matches = closest_earlier_match(df, "n", "name", "place", max_edits, max_block)
    assert collect_sorted_rows(matches) == expected
