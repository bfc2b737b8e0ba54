"""Load inbound files as rows, directly from a folder or through the ``inbound_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.operators.ordering import with_row_index
from tallyloom.schemas import INBOUND_FILES
from tallyloom.sources.store import Append, Store, read_table


def collect_deliveries(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Ingest files from a landing folder, with one subfolder per feed, into ``inbound_files``.

    File IDs are assigned in arrival order. Files already ingested with the same feed, name and
    modification time are skipped. Returns the newly ingested files.
    """
    store = Store(spark, output_dir)
    store.declare(INBOUND_FILES)
    landed_files = read_whole_files(spark, landing_dir).selectExpr(
        "element_at(split(file_id, '/'), -2) AS feed",
        "element_at(split(file_id, '/'), -1) AS file_name",
        "modified_at",
        "content",
    )
    key_cols = ["modified_at", "feed", "file_name"]
    new_files = landed_files.join(
        store.read("inbound_files").select(*key_cols), key_cols, "left_anti"
    )
    indexed_files = with_row_index(
        new_files, key_cols, "file_id", store.highest_id("inbound_files") + 1
    )
    store.commit(Append("inbound_files", indexed_files))
    return indexed_files.select("file_id", "feed", "file_name", "modified_at")


def read_whole_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read each UTF-8 file under ``paths`` as ``file_id`` (path), ``modified_at`` and ``content``."""
    return spark.read.load(paths, "binaryFile", recursiveFileLookup=True).selectExpr(
        "path AS file_id",
        # Use UTC so that a session in another time zone does not re-ingest the same file.
        "TIMESTAMP_NTZ '1970-01-01' + unix_micros(modificationTime) * INTERVAL 1 MICROSECOND "
        "AS modified_at",
        "CAST(content AS string) AS content",
    )


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Return the ``file_id`` and ``content`` of each file in ``feed``."""
    files = read_table(spark, data_dir, "inbound_files").filter(col("feed") == feed)
    return files.select("file_id", "content")
