"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "key row node line size words tokens count score label group offset decoded".split()
)


def vocabulary(size: int, seed: int = 0, syllables: int = 3) -> list[str]:
    rng = random.Random(seed)
    syllable_pool = [
        consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiouä"
    ]
    return ["".join(rng.choices(syllable_pool, k=syllables)) for _ in range(size)]


WORDS = vocabulary(3000)


def generate_text(
    rng: random.Random, num_words: int, words: Sequence[str] = WORDS
) -> str:
    return " ".join(rng.choices(words, k=num_words))


LONG_TEXT = generate_text(random.Random(1), 40_000)
_REPEATED_TEXT = generate_text(random.Random(2), 30)

# Covers nulls in every column, blank and very long texts, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (9001, None, "en", "web"),
    (9002, "", "en", "web"),
    (9003, " \t\r\n\x0b\x0c\n", None, None),
    (9004, LONG_TEXT, "en", "web"),
    (9005, _REPEATED_TEXT, None, "web"),
    (9005, _REPEATED_TEXT, None, "web"),
    (9005, generate_text(random.Random(3), 30), "en", None),
    (None, generate_text(random.Random(4), 30), "en", "web"),
    (9006, "ÄB Ab cd  😀\x00 İ\x85ß", "xx", "web"),
    (-9007, "One", "en", "web"),
]


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, padding short rows with nulls.

    A string column is added for each name in ``CONFLICTING_COLUMN_NAMES`` not already in ``schema``.
    """
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    for name in CONFLICTING_COLUMN_NAMES:
        if name not in schema.names:
            arrow_table = arrow_table.append_column(
                name, pa.array([name] * len(rows), pa.string())
            )
    return spark.createDataFrame(arrow_table)


def create_labels_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return table(spark, rows, pa.schema({"doc_id": pa.int64(), "label": pa.int32()}))


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return (text or "").encode().lower().decode()


def get_component_ids(
    ids: Sequence[int | None], edges: Sequence[tuple[int, int]]
) -> list:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
