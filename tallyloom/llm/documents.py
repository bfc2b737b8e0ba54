"""Word tokenization and row key helpers shared by all corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    isnull,
    lit,
    nullif,
    split,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column as a string, replacing null with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def text_bytes(col_name: str = "text") -> Column:
    """Return the column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(col_name).cast("binary")


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    # In Java, \s matches exactly the characters WORD_PATTERN excludes, and is the fastest option.
    return array_remove(split(text, r"\s"), "")


def id_nulls_last(col_name: str) -> Column:
    """Cast an id column to bigint, replacing null with a sentinel that sorts last."""
    return coalesce(col(col_name).cast("bigint"), lit(_NULL_ID_SENTINEL))


def restore_null_id(id_col: Column) -> Column:
    """Convert the sentinel from ``id_nulls_last`` back to null."""
    return nullif(id_col, lit(_NULL_ID_SENTINEL))


def row_key(*content_cols: str) -> Column:
    """Build a composite join key from ``doc_id`` and a hash of ``content_cols``.

    Operators compute results on narrow rows and join them back on this key. It is never null,
    sorts by id, and distinguishes rows by content even when their ids are duplicated or null.
    """
    hash_inputs = [expr for name in content_cols for expr in (col(name), isnull(name))]
    return struct(
        id_nulls_last("doc_id").alias("id"), xxhash64(*hash_inputs).alias("content")
    )


def with_row_key(documents: DataFrame, *content_cols: str) -> DataFrame:
    """Return each document as a ``key`` and a ``row`` struct, avoiding column name collisions."""
    return documents.select(
        row_key(*content_cols).alias("key"), struct("*").alias("row")
    )
