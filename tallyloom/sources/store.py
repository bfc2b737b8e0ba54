"""A directory of named Parquet tables with atomic multi-table commits.

Any directory of ``NAME.parquet`` datasets is a valid store. Spark commits each write separately,
but an order and its lines must become visible together. A job therefore stages its rows in new
directories, then publishes a small commit marker that lists the directories of each table. A table
consists of exactly the rows in those directories. A job that fails before publishing has no visible
effect, and files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnotnull, lit

from tallyloom.execution import run_concurrently
from tallyloom.operators.unions import union_by_name
from tallyloom.schemas import TABLES, TableSpec, to_ddl
from tallyloom.session import new_scratch_path
from tallyloom.sources.folders import HadoopFolder
from tallyloom.sources.literals import create_empty_df

REASON_COLUMN = "reason"

_PARTITION_COLUMN = "_part"
_COMMIT_MARKER_PATH = "_versions/{:08d}.json"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Append:
    """Append rows to a table, matching columns by name.

    If ``rejects`` is set, rows with a non-null ``reason`` go to that table in the same write.
    """

    table: str
    rows: DataFrame
    rejects: str | None = None


@dataclass(frozen=True)
class Replace:
    """Overwrite a table and, if set, its ``rejects`` table (see ``Append``)."""

    table: str
    rows: DataFrame
    rejects: str | None = None


@dataclass(frozen=True)
class OverwritePartitions:
    """Overwrite only the partitions present in ``rows``. ``part`` gives the partition number."""

    table: str
    rows: DataFrame
    part: Column


TableChange = Append | Replace | OverwritePartitions


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and data directories."""

    columns: Mapping[str, str]
    folders: Sequence[str] = ()


class Store:
    """A snapshot of a directory's tables at open time, plus this instance's own commits.

    Supports any number of concurrent readers and a single writer. A commit raises
    ``FileExistsError`` if another writer has committed since the store was opened.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        """Open ``folder``, or a new empty store in the shared scratch directory if it is None."""
        self.spark = spark
        self.folder = HadoopFolder(spark, folder or new_scratch_path(spark))
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, StoredTable] = {}
        self._highest_ids: dict[str, tuple[set[str], int | None]] = {}
        self._version = self.folder.count_numbered(_COMMIT_MARKER_PATH)
        if self._version:
            marker = json.loads(
                self.folder.read_text(_COMMIT_MARKER_PATH.format(self._version))
            )
            self.notes = marker["notes"]
            for name, table in marker["tables"].items():
                folders = [self.folder.absolute(path) for path in table["folders"]]
                self._tables[name] = StoredTable(table["columns"], folders)

    def __contains__(self, name: str) -> bool:
        return name in self._tables or self.folder.has(f"{name}.parquet")

    def names(self) -> list[str]:
        """Return all table names, sorted."""
        datasets = [name for name in self.folder.names() if name.endswith(".parquet")]
        return sorted(
            {*self._tables, *(name.removesuffix(".parquet") for name in datasets)}
        )

    def locate(self, name: str) -> StoredTable:
        """Return a table's schema and paths. A plain dataset uses its declared schema, if any."""
        if name in self._tables:
            return self._tables[name]
        if name not in self:
            raise FileNotFoundError(f"{self.folder.path} has no table {name}")
        path = self.folder.child(f"{name}.parquet")
        if name in TABLES:
            return StoredTable(TABLES[name].columns, [path])
        return StoredTable(dict(self.spark.read.parquet(path).dtypes), [path])

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot. Later commits do not affect the returned DataFrame."""
        table = self.locate(name)
        return self._scan(table.columns, table.folders)

    def read_parts(self, name: str, partitions: Sequence[int]) -> DataFrame:
        """Read the given partitions of a table written with ``OverwritePartitions``."""
        table = self.locate(name)
        suffixes = tuple(f"/{_PARTITION_COLUMN}={value}" for value in partitions)
        return self._scan(
            table.columns, [path for path in table.folders if path.endswith(suffixes)]
        )

    def highest_id(self, name: str) -> int:
        """Return the maximum of a table's first column, or 0 if the table is empty.

        Later calls scan only newly appended data, so a stream does not rescan the table.
        """
        table = self.locate(name)
        scanned, max_id = self._highest_ids.get(name, (set(), None))
        if not scanned <= set(table.folders):
            scanned, max_id = set(), None
        if unscanned := [folder for folder in table.folders if folder not in scanned]:
            max_id_expr = greatest(F.max(next(iter(table.columns))), lit(max_id))
            (max_id,) = self._scan(table.columns, unscanned).agg(max_id_expr).first()
        self._highest_ids[name] = (set(table.folders), max_id)
        return max_id or 0

    def declare(self, *specs: TableSpec) -> None:
        """Create an empty table for each spec if it does not exist."""
        if missing := [spec for spec in specs if spec.name not in self]:
            self._publish({spec.name: StoredTable(spec.columns) for spec in missing})

    def copy_from(self, source: Store, *specs: TableSpec) -> None:
        """Copy missing tables from ``source``. The copies are independent of the originals."""
        missing = [spec for spec in specs if spec.name not in self]
        observations = {spec.name: Observation() for spec in missing}

        def build_overwrite(spec: TableSpec) -> Replace:
            max_id = F.max(spec.id_column).alias("id")
            return Replace(
                spec.name,
                source.read(spec.name).observe(observations[spec.name], max_id),
            )

        if missing:
            self.commit(*map(build_overwrite, missing))
        for name, observation in observations.items():
            self._highest_ids[name] = (
                set(self.locate(name).folders),
                observation.get["id"],
            )

    def commit(
        self, *changes: TableChange, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically apply changes to distinct tables and record ``notes``.

        Notes are small JSON metadata values that jobs use to track their progress.
        """
        self.commit_in_order(changes, notes=notes)

    def commit_in_order(
        self, *steps: Sequence[TableChange], notes: Mapping[str, Any] | None = None
    ) -> None:
        """Like ``commit``, but write the steps sequentially before publishing them together.

        An error in a small, early table then fails the job before the large tables are written.
        """
        results = []
        for changes in steps:
            results += run_concurrently(
                self.spark, *(partial(self._write, change) for change in changes)
            )
        tables = {name: table for result in results for name, table in result.items()}
        if len(tables) < sum(map(len, results)):
            raise ValueError("a commit can change each table only once")
        self._publish(tables, notes)

    def _write(self, change: TableChange) -> dict[str, StoredTable]:
        """Stage one change's rows and return the table metadata to publish."""
        path = f"tables/{change.table}/{uuid.uuid4().hex}"
        if isinstance(change, OverwritePartitions):
            return self._write_parts(change, path)
        if change.rejects:
            return self._write_apart(change, path)
        table = self._basis(change, change.table, change.rows)
        align_to_schema(change.rows, table.columns).write.parquet(
            self.folder.child(path)
        )
        return {change.table: self._extended(table, path)}

    def _write_parts(
        self, change: OverwritePartitions, path: str
    ) -> dict[str, StoredTable]:
        table = self._basis(change, change.table, change.rows)
        partitions = {folder.rpartition("/")[2]: folder for folder in table.folders}
        if not all(name.startswith(_PARTITION_COLUMN) for name in partitions):
            raise ValueError(f"{change.table} holds rows that lie in no partition")
        df = align_to_schema(change.rows, table.columns).withColumn(
            _PARTITION_COLUMN, change.part
        )
        df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(self.folder.child(path))
        written = [
            name
            for name in self.folder.names(path)
            if name.startswith(_PARTITION_COLUMN)
        ]
        partitions |= {name: self.folder.child(f"{path}/{name}") for name in written}
        return {change.table: StoredTable(table.columns, list(partitions.values()))}

    def _write_apart(
        self, change: Append | Replace, path: str
    ) -> dict[str, StoredTable]:
        accepted = self._basis(change, change.table, change.rows.drop(REASON_COLUMN))
        rejected = self._basis(change, change.rejects, change.rows)
        df = align_to_schema(change.rows, {**rejected.columns, **accepted.columns})
        df = df.withColumn("_rejected", isnotnull(REASON_COLUMN))
        df.write.partitionBy("_rejected").parquet(self.folder.child(path))
        return {
            change.table: self._extended(accepted, f"{path}/_rejected=false"),
            change.rejects: self._extended(rejected, f"{path}/_rejected=true"),
        }

    def _basis(self, change: TableChange, name: str, df: DataFrame) -> StoredTable:
        """Return a change's base table: empty with the schema of ``df`` if new or overwritten."""
        is_new = isinstance(change, Replace) or name not in self
        return StoredTable(dict(df.dtypes)) if is_new else self.locate(name)

    def _extended(self, table: StoredTable, path: str) -> StoredTable:
        new_folders = [self.folder.child(path)] if self.folder.has(path) else []
        return StoredTable(table.columns, [*table.folders, *new_folders])

    def _scan(self, columns: Mapping[str, str], folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, to_ddl(columns))
        # A plain dataset may have its own partition layout, so it needs a separate scan.
        scans = [[folder] for folder in folders if folder.endswith(".parquet")]
        scans.append([folder for folder in folders if not folder.endswith(".parquet")])
        reader = self.spark.read.schema(to_ddl(columns))
        return union_by_name(reader.parquet(*paths) for paths in scans if paths).select(
            *columns
        )

    def _publish(
        self, updates: Mapping[str, StoredTable], notes: Mapping[str, Any] | None = None
    ) -> None:
        tables = {**self._tables, **updates}
        notes = {**self.notes, **(notes or {})}
        manifest = {
            name: {
                "columns": table.columns,
                "folders": [*map(self.folder.relative, table.folders)],
            }
            for name, table in tables.items()
        }
        marker = json.dumps({"tables": manifest, "notes": notes}, indent=1)
        self.folder.publish_text(_COMMIT_MARKER_PATH.format(self._version + 1), marker)
        self._version, self._tables, self.notes = self._version + 1, tables, notes
        logger.info(
            "%s: version %d changes %s",
            self.folder.path,
            self._version,
            sorted(updates),
        )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the store in ``folder``."""
    return Store(spark, folder).read(name)


def align_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and cast the given columns, filling any missing from ``df`` with nulls."""
    dtypes = dict(df.dtypes)
    if list(dtypes.items()) == list(columns.items()):
        return df
    source_exprs = {name: f"`{name}`" if name in dtypes else "NULL" for name in columns}
    return df.selectExpr(
        *(
            f"CAST({expr} AS {columns[name]}) AS `{name}`"
            for name, expr in source_exprs.items()
        )
    )
