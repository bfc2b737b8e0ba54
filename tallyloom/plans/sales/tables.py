"""Accessors for a store's five sales tables, and the aggregations shared by the sales jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, inline, shiftright, struct

from tallyloom.functions.numbers import nan_to_null
from tallyloom.operators.ordering import head
from tallyloom.schemas import FULL_NAME_COLUMNS, SALES_TABLES, TableSpec
from tallyloom.sources.store import Store

_RUN_BITS = 14


class Sales:
    """The current state of a store's sales tables, in either the full or the narrow schema."""

    def __init__(self, store: Store) -> None:
        self.store = store

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Sales:
        """Open the sales tables in ``data_dir``."""
        return cls(Store(spark, data_dir))

    @classmethod
    def working_copy(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        tables: Sequence[TableSpec] = SALES_TABLES,
    ) -> Sales:
        """Open the tables in ``output_dir``, initialised as copies of those in ``data_dir``."""
        store = Store(spark, output_dir)
        store.copy_from(Store(spark, data_dir), *tables)
        return cls(store)

    @property
    def customers(self) -> DataFrame:
        return self._with_full_name("customers")

    @property
    def employees(self) -> DataFrame:
        return self.store.read("employees")

    @property
    def products(self) -> DataFrame:
        """Products, with NaN prices converted to null."""
        return self._with_full_name("products").withColumn(
            "price", nan_to_null("price")
        )

    @property
    def orders(self) -> DataFrame:
        return self.store.read("order_headers")

    @property
    def exported_lines(self) -> DataFrame:
        """Raw line items, including duplicates from repeated exports."""
        return self.store.read("line_items")

    @property
    def lines(self) -> DataFrame:
        """Deduplicated line items."""
        return self.exported_lines.distinct()

    def ordered_products(self) -> DataFrame:
        """Return the distinct (``order_id``, ``product_id``) pairs for known products.

        Line items are deduplicated before any join. Duplicates compress so well that adaptive query
        execution, which detects skew by size in bytes, would miss a partition full of them.
        """
        pairs = self.exported_lines.select("order_id", "product_id").distinct()
        return pairs.join(self.products, "product_id", "left_semi")

    def cheapest_products(self, count: int) -> DataFrame:
        """Return the ``count`` cheapest priced products with a 1-based ``price_rank``.

        Ties are broken by product id.
        """
        priced = self.products.filter("price IS NOT NULL")
        cheapest = head(priced, ["price", "product_id"], count, "price_rank")
        return cheapest.withColumn("price_rank", expr("CAST(price_rank + 1 AS int)"))

    def totals(self, lines: DataFrame) -> DataFrame:
        """Aggregate deduplicated ``lines`` into ``line_count`` and ``total_price`` per order.

        Lines with unknown products are excluded. Lines without a price or quantity are counted but
        do not contribute to the total, which is null if the order has only such lines.
        """
        return (
            lines.join(self.products.select("product_id", "price"), "product_id")
            .groupBy("order_id")
            .agg(
                expr("count(*) AS line_count"),
                expr("sum(price * quantity) AS total_price"),
            )
        )

    def orders_with_totals(self) -> DataFrame:
        """Return every order with its ``total_price``, which is null if it has no priced lines.

        Line items are grouped by order and deduplicated in one shuffle, then summed before the join
        to orders. Very large orders are collected in chunks of consecutive line item ids.
        """
        chunk_id = shiftright("line_item_id", _RUN_BITS)
        line_set = collect_set(struct("line_item_id", "product_id", "quantity"))
        by_order = self.exported_lines.groupBy("order_id", chunk_id).agg(
            line_set.alias("lines")
        )
        totals = self.totals(by_order.select("order_id", inline("lines")))
        return self.orders.join(totals.drop("line_count"), "order_id", "left")

    def _with_full_name(self, table: str) -> DataFrame:
        return self.store.read(table).withColumnRenamed(
            "name", FULL_NAME_COLUMNS[table]
        )
