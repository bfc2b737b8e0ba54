"""Arithmetic operations selected by name, with errors returned as data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    rint,
    signum,
    struct,
    try_divide,
    try_mod,
    when,
)

from tallyloom.functions.columns import ColumnOrName, as_column
from tallyloom.functions.numbers import non_finite_to_null

# Supported operations and error messages.
OPERATIONS = ("add", "subtract", "multiply", "divide", "modulo", "int_divide", "power")
DEFAULT_OPERATION = "multiply"
UNKNOWN_OPERATION_ERROR = "Unknown operation"
INVALID_OPERANDS_ERROR = "You can't %s those values!"
DIVISION_BY_ZERO_ERROR = "You can't divide by 0!"


def floor_divmod(a: Column, b: Column) -> tuple[Column, Column]:
    """Return the floor-division quotient and the remainder, which has the divisor's sign.

    Spark's ``div`` and ``%`` truncate towards zero. Both results are null for a zero divisor.
    """
    trunc_mod = try_mod(a, b)
    signs_differ = signum(trunc_mod) * signum(b) < 0
    # Subtracting the remainder first keeps 1 // 0.1 at 9, whereas floor(1 / 0.1) is 10.
    trunc_quotient = try_divide(a - trunc_mod, b)
    quotient = rint(when(signs_differ, trunc_quotient - 1).otherwise(trunc_quotient))
    return quotient, when(signs_differ, trunc_mod + b).otherwise(trunc_mod)


def calculate(
    a: ColumnOrName, b: ColumnOrName, operation: Column | str = DEFAULT_OPERATION
) -> Column:
    """Apply ``operation`` to two numeric columns and return a struct of ``result`` and ``error``.

    ``operation`` is a literal name or a column of per-row names; null defaults to multiply. The
    result is null on error, or when it is not a finite real number.
    """
    a = as_column(a).cast("double")
    b = as_column(b).cast("double")
    operation = coalesce(lit(operation), lit(DEFAULT_OPERATION))
    quotient, remainder = floor_divmod(a, b)
    result = (
        when(operation == "add", a + b)
        .when(operation == "subtract", a - b)
        .when(operation == "multiply", a * b)
        .when(operation == "divide", try_divide(a, b))
        .when(operation == "modulo", remainder)
        .when(operation == "int_divide", quotient)
        .when(operation == "power", F.pow(a, b))
    )
    error = (
        when(~operation.isin(*OPERATIONS), UNKNOWN_OPERATION_ERROR)
        .when(a.isNull() | b.isNull(), format_string(INVALID_OPERANDS_ERROR, operation))
        .when(
            operation.isin("divide", "modulo", "int_divide") & (b == 0),
            DIVISION_BY_ZERO_ERROR,
        )
        .when((operation == "power") & (a == 0) & (b < 0), DIVISION_BY_ZERO_ERROR)
    )
    return struct(non_finite_to_null(result).alias("result"), error.alias("error"))
