"""Type inference and casting for CSV cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, when

from tallyloom.functions.numbers import DECIMAL_PATTERN, parse_integer

# Ordered narrowest to widest. A column's type is the widest inferred for any of its cells.
CELL_TYPES = ("bigint", "double", "string")


def infer_cell_type_index(cell: Column) -> Column:
    """Return the ``CELL_TYPES`` index of the cell's narrowest type. Empty cells infer as double."""
    return (
        when(parse_integer(cell).isNotNull(), CELL_TYPES.index("bigint"))
        .when(
            cell.rlike(rf"\A(?: *+{DECIMAL_PATTERN} *+)?\z"), CELL_TYPES.index("double")
        )
        .otherwise(CELL_TYPES.index("string"))
    )


def cell_as(cell: Column, data_type: str) -> Column:
    """Cast a cell to ``data_type``, returning null if it is empty or the cast fails."""
    return nullif(cell, lit("")).try_cast(data_type)
