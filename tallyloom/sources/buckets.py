"""Bucketed tables registered in the session catalog.

Spark can join and aggregate on the bucket key without a shuffle, but only if the table has a
catalog entry, and the in-memory catalog does not persist across sessions. The bucket spec is
therefore saved in a store's metadata, so any session can re-register the tables without a
metastore.
"""

from __future__ import annotations

import uuid
from typing import TypedDict

from pyspark.sql import DataFrame

from tallyloom.schemas import to_ddl
from tallyloom.sources.store import Store


class BucketSpec(TypedDict):
    """JSON-serialisable metadata for registering a bucketed table, saved in a store's ``notes``."""

    name: str
    columns: dict[str, str]
    key: str
    buckets: int


def write_bucketed(
    store: Store, table: str, rows: DataFrame, key: str, buckets: int
) -> BucketSpec:
    """Write a new version of a table, bucketed by ``key`` with one sorted file per bucket."""
    name = f"{table}_{uuid.uuid4().hex}"
    spec = BucketSpec(name=name, columns=dict(rows.dtypes), key=key, buckets=buckets)
    register_bucketed_table(store, spec)
    rows.repartition(buckets, key).write.insertInto(f"`{name}`")
    return spec


def register_bucketed_table(store: Store, spec: BucketSpec) -> DataFrame:
    """Register a table version in the catalog if it is not already there, and read it.

    The table is external, so dropping it does not delete its data files.
    """
    name, key = spec["name"], spec["key"]
    location = (
        store.folder.child(f"buckets/{name}").replace("\\", "\\\\").replace("'", "\\'")
    )
    store.spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{name}` ({to_ddl(spec['columns'])}) USING parquet "
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {spec['buckets']} BUCKETS "
        f"LOCATION '{location}'"
    )
    return store.spark.table(f"`{name}`")
