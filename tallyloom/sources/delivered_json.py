"""Parse inbound columnar JSON files, each containing a single object of parallel arrays."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    concat,
    expr,
    from_json,
    get,
    lit,
    posexplode,
    schema_of_variant,
    size,
    when,
    xxhash64,
)

from tallyloom.execution import prevent_inlining, repartition_if_small
from tallyloom.schemas import to_ddl

EMPTY_FILE = "empty file"
NOT_SINGLE_OBJECT = "not one JSON object"
ARRAY_LENGTH_MISMATCH = "arrays differ in length"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Expected schema_of_variant output for an array of only nulls and values of the declared type.
_ARRAY_TYPE_PATTERNS = {
    "string": r"\AARRAY<(?:VOID|STRING)>\z",
    "bigint": r"\AARRAY<(?:VOID|BIGINT)>\z",
    "double": r"\AARRAY<(?:VOID|BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))>\z",
}


def parse_columnar_documents(
    files: DataFrame, element_types: Mapping[str, str]
) -> DataFrame:
    """Parse each file's ``content`` using ``element_types`` (JSON key to array element type).

    Returns one row per file: ``file_id``, ``content``, a typed array per key, and ``reason``, which
    is null for valid files. Undeclared keys are ignored.
    """
    # from_json ignores anything after the first value. Wrapping the content in an array and checking
    # that a sentinel is the second element ensures that the content is exactly one value.
    sentinel = xxhash64("content").cast("string")
    wrapped = concat(lit("["), "content", lit(',{"_mark":"'), sentinel, lit('"}]'))
    # Parse values as variants first, because from_json would coerce the number 7 to "7".
    schema = f"array<struct<{to_ddl(dict.fromkeys(element_types, 'variant'))}, _mark string>>"
    parsed = repartition_if_small(files, "file_id").withColumn(
        "parsed", prevent_inlining(from_json(wrapped, schema, _STRICT_JSON_OPTIONS))
    )

    body = get("parsed", 0)
    trailer = get("parsed", 1)
    typed_arrays = {
        key: body[key].try_cast(f"array<{dtype}>")
        for key, dtype in element_types.items()
    }
    reason = when(expr("coalesce(content, '') = ''"), EMPTY_FILE).when(
        body.isNull() | ~sentinel.eqNullSafe(trailer["_mark"]), NOT_SINGLE_OBJECT
    )
    for key, dtype in element_types.items():
        type_matches = schema_of_variant(body[key]).rlike(_ARRAY_TYPE_PATTERNS[dtype])
        reason = reason.when(type_matches.isNull(), f"{key} is missing")
        reason = reason.when(~type_matches, f"{key} is not an array of {dtype}")
    lengths = array_distinct(F.array(*map(size, typed_arrays.values())))
    return parsed.select(
        "file_id",
        "content",
        *(array.alias(key) for key, array in typed_arrays.items()),
        reason.when(size(lengths) > 1, ARRAY_LENGTH_MISMATCH).alias("reason"),
    )


def explode_columnar_documents(documents: DataFrame) -> DataFrame:
    """Explode valid documents into rows of ``file_id``, ``row_index`` and one value per array."""
    keys = documents.drop("file_id", "content", "reason").columns
    return (
        documents.filter("reason IS NULL")
        .select("file_id", posexplode(arrays_zip(*keys)).alias("row_index", "values"))
        .select("file_id", "row_index", "values.*")
    )


def get_rejected_documents(documents: DataFrame) -> DataFrame:
    """Return the file ID, full content and reason of each document to quarantine."""
    return documents.filter("reason IS NOT NULL").select("file_id", "content", "reason")
