"""Ingest inbound customer CSV files with columns in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, struct, when

from tallyloom.execution import broadcast_if_small, checkpoint_and_count
from tallyloom.functions.numbers import parse_integer
from tallyloom.operators.grouping import latest_per_key
from tallyloom.schemas import CUSTOMERS
from tallyloom.sources.delivered_csv import (
    HeaderSpec,
    get_rejected_lines,
    parse_csv_records,
    get_valid_records,
    checkpoint_records,
    reject_records,
)
from tallyloom.sources.landing import read_feed
from tallyloom.sources.store import Replace, Store

QUARANTINE_TABLE = "rejected_customer_lines"
_ID, *_TEXTS = CUSTOMERS.columns


def customer_csv_read(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Read all inbound customer files with the declared schema, matching columns by name.

    Only the id is numeric, so postal codes keep their leading zeros. Malformed lines and files
    with an unexpected header are quarantined in ``rejected_customer_lines``.
    """
    records = checkpoint_records(
        customer_records(read_feed(spark, data_dir, "customers"))
    )
    Store(spark, output_dir).commit(
        Replace(QUARANTINE_TABLE, get_rejected_lines(records))
    )
    return get_valid_records(records)


def customer_csv_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest inbound record for each id into the output copy of ``customers``.

    Returns the merged table with this run's ``outcome`` for each row: inserted, updated or
    unchanged. The table, ``customer_changes`` and the quarantine table are written in one commit.
    """
    store = Store(spark, output_dir)
    store.copy_from(Store(spark, data_dir), CUSTOMERS)
    existing = store.read("customers")
    records = checkpoint_records(
        customer_records(read_feed(spark, data_dir, "customers"))
    )

    values = struct(*_TEXTS)
    outcome = when(isnull("before"), "inserted").when(
        values != col("before"), "updated"
    )
    changed, changed_count = checkpoint_and_count(
        latest_per_key(get_valid_records(records), [_ID], ["file_id", "line_no"])
        .join(existing.select(_ID, values.alias("before")), _ID, "left")
        .select(*CUSTOMERS.columns, outcome.alias("outcome"))
        .filter("outcome IS NOT NULL")
    )
    unchanged = existing.join(
        broadcast_if_small(changed.select(_ID), changed_count), _ID, "left_anti"
    )
    store.commit(
        Replace("customers", unchanged.unionByName(changed.drop("outcome"))),
        Replace("customer_changes", changed.select(_ID, "outcome")),
        Replace(QUARANTINE_TABLE, get_rejected_lines(records)),
    )
    merged = store.read("customers").join(store.read("customer_changes"), _ID, "left")
    return merged.fillna("unchanged", "outcome")


def customer_records(files: DataFrame) -> DataFrame:
    """Parse customer CSV files into records, converting ids to integers and empty cells to null."""
    records = parse_csv_records(
        files, list(CUSTOMERS.columns), HeaderSpec.ANY_ORDER
    ).withColumns(
        {
            _ID: parse_integer(_ID),
            **{column: expr(f"nullif({column}, '')") for column in _TEXTS},
        }
    )
    return reject_records(records, isnull(_ID), f"{_ID} is not a whole number")
