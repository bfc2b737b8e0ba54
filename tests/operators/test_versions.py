import random
from itertools import groupby
from unittest import mock

import pytest

from tallyloom.operators import versions
from tallyloom.sources.literals import create_df_from_rows
from tests.helpers import LARGE_TABLE_CONF, assert_same_rows, settings


def reference_versions(rows):
    for key in {key for key, *_ in rows}:
        key_rows = sorted(
            (row for row in rows if row[0] == key), key=lambda row: row[1]
        )
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row[2:])]
        end_positions = [run[0][1] for run in runs[1:]] + [None]
        for version, (run, valid_to) in enumerate(zip(runs, end_positions), 1):
            yield key, version, *run[0][2:], len(run), run[0][1], valid_to


@pytest.mark.parametrize("stretch_rows", [1, 16])
def test_versions_are_merged_across_hot_key_chunks(spark, monkeypatch, stretch_rows):
    runs_spy = mock.Mock(wraps=versions._runs_within_stretches)
    monkeypatch.setattr(versions, "_runs_within_stretches", runs_spy)
    rng = random.Random(stretch_rows)
    values = [("a", None), ("a", ""), (None, None), ("b", "x")]
    runs = [[value] * rng.choice([1, 2, 50]) for value in rng.choices(values, k=80)]
    keyed_values = [(7, value) for run in runs for value in run]
    keyed_values += [
        (rng.choice([None, *range(40)]), rng.choice(values[:2])) for _ in range(400)
    ]
    rows = [
        (key, position, *value) for position, (key, value) in enumerate(keyed_values)
    ]
    rng.shuffle(rows)

    records_df = create_df_from_rows(
        spark, rows, "key int, place int, value string, run string"
    )
    with settings(spark, LARGE_TABLE_CONF):
        history_df = versions.build_version_history(
            records_df, ["key"], ["value", "run"], ["place"], stretch_rows
        ).selectExpr(
            "* EXCEPT (valid_from, valid_to)", "valid_from.place", "valid_to.place"
        )
        assert_same_rows(history_df, list(reference_versions(rows)))
    (window_input_df,) = runs_spy.call_args.args
    assert (
        window_input_df.groupBy("key", "stretch")
        .count()
        .filter(f"count > {stretch_rows}")
        .isEmpty()
    )
