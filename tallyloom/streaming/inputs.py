"""Stream a declared table in place using Spark's file source."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyloom.schemas import TableSpec
from tallyloom.sources.folders import escape_glob
from tallyloom.sources.store import Store

# Limits the micro-batch size, and therefore how much is reprocessed after a failure.
FILES_PER_BATCH = 1_000

# By default, Spark ignores files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


def read_table_stream(
    source: Store,
    table: TableSpec,
    incoming_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files from ``incoming_dir``, or from the table if unset.

    Spark's checkpoint tracks processed files, so a resumed stream reads only the new ones. Rows
    that a job commits to the table are picked up the next time the stream starts.
    """
    reader = source.spark.readStream.schema(table.ddl)
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    if incoming_dir:
        return reader.parquet(incoming_dir)
    return reader.parquet(_build_table_glob(source, table), recursiveFileLookup=True)


def _build_table_glob(source: Store, table: TableSpec) -> str:
    for file in source.read(table.name).inputFiles():
        if any(
            f"/{column}=" in file.rpartition(table.name)[2] for column in table.columns
        ):
            raise ValueError(
                f"{table.name} has columns in its paths; give it as incoming_dir"
            )
    folders = [
        source.folder.relative(path) for path in source.locate(table.name).folders
    ]
    alternatives = ",".join(folders or [f"{table.name}.parquet"])
    return f"{escape_glob(source.folder.path)}/{{{alternatives}}}"
