"""Run user-supplied SQL queries against stored tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.store import Store


def run_sql(
    spark: SparkSession,
    data_dir: str,
    query: str,
    *,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SELECT statement that references the tables in ``data_dir`` by name.

    Values for ``:name`` markers are bound, never parsed as SQL. Table names are scoped to this
    statement, so they neither shadow nor replace views in the caller's session.
    """
    store = Store(spark, data_dir)
    referenced_tables = [
        name for name in store.names() if name.lower() in query.lower()
    ]
    views = {name: f"table_{uuid.uuid4().hex}" for name in referenced_tables}
    for name, view in views.items():
        store.read(name).createTempView(view)
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {view})" for name, view in views.items()
    )
    # Only queries are valid inside parentheses, so DDL and DML statements are rejected.
    subquery = f"({query.strip().removesuffix(';')}\n)"
    try:
        return spark.sql(
            f"WITH {ctes} {subquery}" if ctes else subquery, dict(parameters or {})
        )
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
