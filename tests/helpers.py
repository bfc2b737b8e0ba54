"""Helpers to write test tables, run reference SQL, compare results and simulate crashes."""

from __future__ import annotations

import csv
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.schemas import TABLES
from tallyloom.sources.folders import HadoopFolder
from tallyloom.sources.literals import create_df_from_columns
from tallyloom.sources.store import Store

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_table(path: Path, name: str, rows: Sequence[tuple | Mapping]) -> None:
    """Write rows to Parquet with the table's declared schema. Missing values become null."""
    columns = TABLES[name].columns
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns.items()
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Sequence[tuple | Mapping]) -> str:
    """Write every declared table to ``folder``. Omitted tables are written with no rows."""
    for name in TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def query_tables(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        # Parquet statistics exclude NaN, so DuckDB would otherwise assume there are no NaNs.
        source_sql = f"read_parquet('{path}', can_have_nan = true)"
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM {source_sql}")
    return connection.sql(sql)


def evaluate_column_function(
    spark: SparkSession, function: Callable[..., Column], *arguments: Sequence
) -> list:
    """Apply a column function to parallel argument lists and return results in input order."""
    columns = {f"argument_{index}": values for index, values in enumerate(arguments)}
    df = create_df_from_columns(spark, columns, index="row").repartition(1)
    results = df.select("row", function(*map(col, columns))).collect()
    return [result for _, result in sorted(results, key=lambda row: row[0])]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return _sort_rows(tuple(row) for row in df.collect())


def read_stored_rows(
    spark: SparkSession, folder: str, table_name: str, *columns: str
) -> list[tuple]:
    """Read a stored table as sorted tuples, optionally selecting only ``columns``."""
    return collect_sorted_rows(
        Store(spark, folder).read(table_name).select(*columns or "*")
    )


def assert_same_rows(actual: DataFrame, expected: Sequence[tuple]) -> None:
    """Assert that the rows match in any order, with a 1e-9 tolerance for floats."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert rows_match, f"{row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names and rows match the result of ``sql`` in DuckDB."""
    expected = query_tables(data_dir, sql)
    assert (
        actual.columns == expected.columns
    ), f"{actual.columns} instead of {expected.columns}"
    assert_same_rows(actual, expected.fetchall())


def list_exported_files(path: str, pattern: str) -> list[Path]:
    """List the exported files that match a glob pattern, sorted by name."""
    return sorted(Path(urlparse(path).path).glob(pattern))


def read_csv_parts(path: str) -> tuple[list[str], list[list[str]]]:
    """Read part files in name order with ``csv.reader``; return the shared header and all rows."""
    headers, rows = set(), []
    for part_path in list_exported_files(path, "part-*.csv"):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file, strict=True)
        headers.add(tuple(header))
        rows += records
    (header,) = headers
    return list(header), rows


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Simulate large tables by disabling partition coalescing and automatic broadcast joins.
LARGE_TABLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(number: int, after_publishing: bool = False) -> Iterator[None]:
    """Simulate a crash at a job's ``number``-th commit, after its rows are written.

    That commit is published before the crash only if ``after_publishing`` is true.
    """
    original_publish = HadoopFolder.publish_text
    attempted_commits = []

    def publish_or_crash(folder: HadoopFolder, name: str, text: str) -> None:
        attempted_commits.append(name)
        if len(attempted_commits) != number or after_publishing:
            original_publish(folder, name, text)
        if len(attempted_commits) == number:
            raise SimulatedCrash(name)

    with mock.patch.object(HadoopFolder, "publish_text", publish_or_crash):
        yield


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        both_nan = math.isnan(value) and math.isnan(wanted)
        return both_nan or math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(value) is type(wanted) and value == wanted


def _sort_rows(rows) -> list[tuple]:
    def value_sort_key(value: object) -> tuple:
        return (
            value is not None,
            repr(value) if isinstance(value, (list, dict)) else value,
        )

    # Compare floats last so that rounding differences cannot reorder the rows.
    def row_sort_key(row: tuple) -> list:
        exact_keys = [
            value_sort_key(None if isinstance(value, float) else value) for value in row
        ]
        return [*exact_keys, [value for value in row if isinstance(value, float)]]

    return sorted(rows, key=row_sort_key)
