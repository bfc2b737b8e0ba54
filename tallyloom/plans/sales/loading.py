"""Load the sales tables from CSV exports, or reload them with the narrow schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tallyloom.execution import checkpoint_and_observe, run_concurrently
from tallyloom.functions.numbers import nan_to_null
from tallyloom.operators.inserts import reject_conflicting_ids
from tallyloom.operators.integrity import missing_required_reason, flag_orphans
from tallyloom.operators.unions import union_by_name
from tallyloom.plans.sales.intake import ORDER_LOG
from tallyloom.schemas import (
    FULL_NAME_COLUMNS,
    NARROW_SALES_TABLES,
    SALES_TABLES,
    TableSpec,
)
from tallyloom.sources.csv_files import read_csv
from tallyloom.sources.folders import HadoopFolder
from tallyloom.sources.literals import create_df_from_rows
from tallyloom.sources.store import Append, TableChange, Replace, Store, align_to_schema

# Alternative table and column names that an export may use.
ALIASES = {"order_headers": "orders", "order_date": "date"}

TableOrRows = DataFrame | Sequence[Sequence[Any]]


class _AppendPlan(NamedTuple):
    """The changes that append one table's files, with the counts of rows read and appended."""

    changes: list[TableChange]
    rows_read: int
    rows_appended: int


def load_sales_csv(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    *,
    replace: bool = False,
    append: bool = False,
) -> DataFrame:
    """Recreate the five sales tables from CSV files with headers, and return a load report.

    A table's source is ``NAME.csv`` or a folder ``NAME`` in ``csv_dir``. Columns are matched by
    name, rows are deduplicated, and foreign key violations are counted but not rejected. Parent
    tables are written before child tables, and all five are committed atomically. Existing tables
    are overwritten only with ``replace``, which also truncates the order request log.
    With ``append``, rows are appended as in ``append_sales_csv`` and missing tables are created.
    """
    if replace and append:
        raise ValueError("tables are either replaced or appended to")
    store = Store(spark, output_dir)
    source_dir = HadoopFolder(spark, csv_dir)
    existing = [table.name for table in SALES_TABLES if table.name in store]
    if existing and not (replace or append):
        raise FileExistsError(f"{output_dir} already holds {', '.join(existing)}")
    if append:
        store.declare(*SALES_TABLES)
        rows_read = [plan.rows_read for plan in _append_tables(store, source_dir)]
    else:
        rows_read = _replace_tables(
            store, source_dir, ORDER_LOG.forget(store) if replace else []
        )
    return union_by_name(
        map(partial(_build_load_report, store), SALES_TABLES, rows_read)
    )


def append_sales_csv(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Append CSV files with headers to a store's five sales tables, and return a load report.

    Files are located and read as in ``load_sales_csv``. Existing rows are never modified. A row
    whose id is null, already stored, or seen earlier in the files goes with that reason to
    ``refused_NAME``, which each run overwrites. Foreign keys are not enforced. Parent tables are
    written first and the commit is atomic, so a retry after a failure adds no duplicates.
    """
    store = Store(spark, output_dir)
    if missing := [table.name for table in SALES_TABLES if table.name not in store]:
        raise FileNotFoundError(f"{output_dir} has no table {', '.join(missing)}")
    plans = _append_tables(store, HadoopFolder(spark, csv_dir))
    return union_by_name(
        store.read(table.name).selectExpr(
            f"'{table.name}' AS table_name",
            f"count(*) - {rows_appended} AS rows_before",
            f"{rows_read}L AS rows_read",
            f"{rows_appended}L AS rows_appended",
            f"{rows_read - rows_appended}L AS rows_refused",
            "count(*) AS rows_after",
            *_cell_count_exprs(table),
        )
        for table, (_, rows_read, rows_appended) in zip(SALES_TABLES, plans)
    )


def sales_reset_and_reload(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Truncate the narrow sales tables and reload them from the full ones. Safe to rerun."""
    source = Store(spark, data_dir)
    tables = {table.name: source.read(table.name) for table in NARROW_SALES_TABLES}
    for table_name, name_column in FULL_NAME_COLUMNS.items():
        tables[table_name] = tables[table_name].withColumnRenamed(name_column, "name")
    return reset_narrow_sales(Store(spark, output_dir), tables)


def reset_narrow_sales(store: Store, sources: Mapping[str, TableOrRows]) -> DataFrame:
    """Overwrite the five narrow tables, in one commit, with DataFrames or literal rows.

    A table without a source is left empty. Rows are deduplicated, and those missing a required
    value go to ``rejected_NAME``. The order request log is truncated in the same commit.
    Returns each table's row counts and maximum id.
    """
    store.declare(*NARROW_SALES_TABLES)
    overwrites = []
    for table in NARROW_SALES_TABLES:
        rows = sources.get(table.name, [])
        if not isinstance(rows, DataFrame):
            rows = create_df_from_rows(store.spark, rows, table.ddl)
        rows = align_to_schema(rows.select(*table.columns), table.columns).distinct()
        validated = rows.withColumn(
            "reason", missing_required_reason(rows, table.required)
        )
        overwrites.append(
            Replace(table.name, validated, rejects=f"rejected_{table.name}")
        )
    store.commit(*overwrites, *ORDER_LOG.forget(store))
    return union_by_name(
        store.read(table.name).select(
            lit(table.name).alias("table_name"),
            count("*").alias("rows_stored"),
            _count_subquery(store.read(f"rejected_{table.name}")).alias(
                "rows_rejected"
            ),
            F.max(table.id_column).alias("max_id"),
        )
        for table in NARROW_SALES_TABLES
    )


def _replace_tables(
    store: Store, source_dir: HadoopFolder, extra_changes: Sequence[TableChange]
) -> list[int]:
    """Overwrite each table with its deduplicated rows, and return the source row counts."""
    observations = [Observation() for _ in SALES_TABLES]

    def plan_overwrite(table: TableSpec, observation: Observation) -> TableChange:
        return Replace(
            table.name,
            _deduplicate_and_count(
                _read_source_table(store, source_dir, table), observation
            ),
        )

    tasks = (partial(plan_overwrite, *args) for args in zip(SALES_TABLES, observations))
    *parents, orders, lines = run_concurrently(store.spark, *tasks)
    store.commit_in_order(parents, [orders], [lines], extra_changes)
    return [observation.get["rows"] for observation in observations]


def _append_tables(store: Store, source_dir: HadoopFolder) -> list[_AppendPlan]:
    """Append each table's new rows and overwrite its quarantine table."""

    def plan_append(table: TableSpec) -> _AppendPlan:
        df = _read_source_table(store, source_dir, table, place="place")
        validated = reject_conflicting_ids(
            df, store.read(table.name), table.id_column, "place"
        )
        validated, (rows_read, rows_rejected) = checkpoint_and_observe(
            validated.drop("place"), count(lit(1)), count("reason")
        )
        changes = [
            Append(table.name, validated.filter("reason IS NULL").drop("reason")),
            Replace(f"refused_{table.name}", validated.filter("reason IS NOT NULL")),
        ]
        return _AppendPlan(changes, rows_read, rows_read - rows_rejected)

    plans = run_concurrently(
        store.spark, *(partial(plan_append, table) for table in SALES_TABLES)
    )
    *parents, orders, lines = (plan.changes for plan in plans)
    store.commit_in_order([*chain(*parents)], orders, lines)
    return plans


def _read_source_table(
    store: Store, source_dir: HadoopFolder, table: TableSpec, place: str | None = None
) -> DataFrame:
    """Read a table's CSV source with its declared schema, converting NaN to null."""
    df = read_csv(
        store.spark, _find_source(source_dir, table), table.columns, ALIASES, place
    )
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns({name: nan_to_null(name) for name in double_columns})


def _find_source(source_dir: HadoopFolder, table: TableSpec) -> str:
    names = [table.name, ALIASES.get(table.name, table.name)]
    for entry in (f"{name}{suffix}" for name in names for suffix in (".csv", "")):
        if source_dir.has(entry):
            return source_dir.child(entry)
    raise FileNotFoundError(f"{source_dir.path} has no CSV for {table.name}")


def _deduplicate_and_count(df: DataFrame, rows_read: Observation) -> DataFrame:
    """Deduplicate rows, recording the input row count in ``rows_read`` to avoid a second scan."""
    counts = df.groupBy(*df.columns).count()
    return counts.observe(rows_read, expr("coalesce(sum(count), 0) AS rows")).drop(
        "count"
    )


def _build_load_report(store: Store, table: TableSpec, rows_read: int) -> DataFrame:
    df = store.read(table.name)
    for key, parent in table.foreign_keys.items():
        df = flag_orphans(df, store.read(parent), key, f"unknown_{key}")
    is_orphan = " OR ".join(
        ["false", *(f"unknown_{key}" for key in table.foreign_keys)]
    )
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"{rows_read}L AS rows_read",
        "count(*) AS rows_loaded",
        *_cell_count_exprs(table),
        f"count_if({is_orphan}) AS orphan_rows",
    )


def _cell_count_exprs(table: TableSpec) -> list[str]:
    """Build SQL for ``null_cells`` over all columns and ``text_chars`` over string columns."""
    null_count = " + ".join(f"count_if({name} IS NULL)" for name in table.columns)
    string_columns = [
        name for name, data_type in table.columns.items() if data_type == "string"
    ]
    char_count = " + ".join(
        ["0L", *(f"coalesce(sum(length({name})), 0)" for name in string_columns)]
    )
    return [f"{null_count} AS null_cells", f"{char_count} AS text_chars"]


def _count_subquery(df: DataFrame) -> Column:
    return df.selectExpr("count(*)").scalar()
