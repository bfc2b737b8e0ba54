"""Arithmetic operations and type conversions, selected by name and applied to whole tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit
from pyspark.sql.types import NumericType

from tallyloom.execution import repartition_if_small
from tallyloom.functions.arithmetic import OPERATIONS, calculate
from tallyloom.functions.conversion import TYPE_NAMES, convert, convert_number
from tallyloom.functions.numbers import to_number
from tallyloom.operators.unions import union_by_name
from tallyloom.plans.sales.tables import Sales
from tallyloom.schemas import TABLES
from tallyloom.sources.store import Replace, Store, read_table


def arithmetic_by_name(
    spark: SparkSession,
    data_dir: str,
    *,
    operations: Sequence[str] = (*OPERATIONS, "root"),
) -> DataFrame:
    """Apply each named operation to the salary and age of every staff record.

    Unparseable operands, division by zero and unknown operations produce a row-level ``error``.
    The defaults include an unknown operation, so the result shows every kind of outcome.
    """
    operands = read_table(spark, data_dir, "staff_records").select(
        "record_id", to_number("salary").alias("a"), to_number("age").alias("b")
    )
    return (
        operands.withColumn("operation", explode(lit(list(operations))))
        .withColumn("outcome", calculate("a", "b", col("operation")))
        .select("record_id", "operation", "outcome.*")
    )


def convert_with_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    type_names: Sequence[str] = (*TYPE_NAMES, "bool"),
) -> DataFrame:
    """Convert every salary to each named type, with an error message for failed conversions.

    Valid rows are written to ``converted_salaries`` and failures to ``rejected_salaries``; their
    union is returned. The defaults include an unsupported type, so the result shows every kind
    of outcome.
    """
    salaries = read_table(spark, data_dir, "staff_records").select(
        "record_id", "salary"
    )
    converted = (
        repartition_if_small(salaries, "record_id")
        .withColumn("type_name", explode(lit(list(type_names))))
        .withColumn("outcome", convert("salary", col("type_name")))
        .select("record_id", "type_name", "outcome.*")
        .withColumnRenamed("error", "reason")
    )
    store = Store(spark, output_dir)
    store.commit(Replace("converted_salaries", converted, rejects="rejected_salaries"))
    combined = union_by_name(
        [store.read("converted_salaries"), store.read("rejected_salaries")]
    )
    return combined.withColumnRenamed("reason", "error")


def convert_numeric_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("products.price", "line_items.quantity"),
    type_names: Sequence[str] = TYPE_NAMES,
) -> DataFrame:
    """Convert numeric columns, each given as TABLE.COLUMN, to each named type.

    The table's first column is used as the row id, and duplicate rows are dropped. A value that
    does not fit a 64-bit integer, or a type other than int, float or str, produces an ``error``.
    """

    def convert_column(source_column: str) -> DataFrame:
        table, _, column = source_column.partition(".")
        df = read_table(spark, data_dir, table)
        if not isinstance(df.schema[column].dataType, NumericType):
            raise ValueError(f"{source_column} is not numeric")
        numbers = df.select(df[0].alias("row_id"), df[column].alias("number"))
        if table not in TABLES or TABLES[table].repeats_rows:
            numbers = numbers.distinct()
        return (
            numbers.withColumn("type_name", explode(lit(list(type_names))))
            .withColumn("outcome", convert_number("number", col("type_name")))
            .select(
                lit(source_column).alias("source_column"),
                "row_id",
                "type_name",
                "outcome.*",
            )
        )

    return union_by_name(map(convert_column, columns))


def convert_line_amounts(
    spark: SparkSession, data_dir: str, *, type_names: Sequence[str] = TYPE_NAMES
) -> DataFrame:
    """Convert every line item's amount to each named type; conversion to int truncates.

    Line items with unknown products are excluded. A null amount stays null, and one that does
    not fit a 64-bit integer produces an ``error``.
    """
    sales = Sales.open(spark, data_dir)
    return (
        sales.lines.join(sales.products, "product_id")
        .withColumn("type_name", explode(lit(list(type_names))))
        .withColumn(
            "outcome", convert_number(expr("price * quantity"), col("type_name"))
        )
        .select("line_item_id", "type_name", "outcome.*")
    )
