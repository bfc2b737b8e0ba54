"""Orders and line items bucketed on the same key, so that reports can avoid shuffling them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, broadcast, xxhash64

from tallyloom.execution import run_concurrently
from tallyloom.operators.skew import hot_keys
from tallyloom.plans.sales.tables import Sales
from tallyloom.sources.buckets import register_bucketed_table, write_bucketed
from tallyloom.sources.store import Replace, Store

SKEWED_LINES_TABLE = "crowded_line_items"

_BUCKET_KEY = "order_id"
_METADATA_KEY = "bucketed_sales"


@dataclass(frozen=True)
class Warehouse:
    """``orders`` and deduplicated ``lines`` as catalog tables, co-bucketed by order id.

    Each bucket is read by a single task. To avoid skew, line items with hot order ids (including
    null, if it is hot) are stored separately in ``crowded_lines``.
    """

    orders: DataFrame
    lines: DataFrame
    crowded_lines: DataFrame

    @classmethod
    def declare(cls, store: Store) -> Warehouse:
        """Register the tables written by ``refresh``. Idempotent, and works in any session."""
        if _METADATA_KEY not in store.notes:
            raise FileNotFoundError(f"{store.folder.path} holds no bucketed sales")
        orders, lines = (
            register_bucketed_table(store, spec)
            for spec in store.notes[_METADATA_KEY]["layouts"]
        )
        return cls(orders, lines, store.read(SKEWED_LINES_TABLE))

    @classmethod
    def refresh(cls, sales: Sales, store: Store, buckets: int) -> Warehouse:
        """Bucket sales into ``store``, unless the source files and bucket count are unchanged."""
        signature = [
            buckets,
            _fingerprint(sales.store, ["order_headers", "line_items"]),
        ]
        if store.notes.get(_METADATA_KEY, {}).get("source") != signature:
            is_hot = F.hash(_BUCKET_KEY).isin(
                list(hot_keys(sales.exported_lines, [_BUCKET_KEY]))
            )
            write = partial(write_bucketed, store, key=_BUCKET_KEY, buckets=buckets)
            bucket_specs = run_concurrently(
                store.spark,
                partial(write, "order_headers", sales.orders),
                partial(write, "line_items", sales.lines.filter(~is_hot)),
            )
            metadata = {"source": signature, "layouts": bucket_specs}
            store.commit(
                Replace(SKEWED_LINES_TABLE, sales.lines.filter(is_hot)),
                notes={_METADATA_KEY: metadata},
            )
        return cls.declare(store)


def bucketed_order_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Return every order with its line count and total, using tables bucketed by order id.

    The first run shuffles the sales data into bucketed output tables, by default with one bucket
    per shuffle partition. Later runs do not reshuffle those rows until the input files change.
    Only lines with known products are counted, and an order with no priced lines has a null total.
    """
    sales = Sales.open(spark, data_dir)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    warehouse = Warehouse.refresh(sales, Store(spark, output_dir), buckets)
    # Small enough to broadcast: these orders come from at most 128 hot key hashes.
    skewed_totals = sales.totals(warehouse.crowded_lines).toDF(
        _BUCKET_KEY, "crowded_count", "crowded_total"
    )
    return (
        warehouse.orders.join(
            sales.totals(warehouse.lines).hint("merge"), _BUCKET_KEY, "left"
        )
        .join(broadcast(skewed_totals), _BUCKET_KEY, "left")
        .selectExpr(
            *warehouse.orders.columns,
            "coalesce(line_count, crowded_count, 0) AS line_count",
            "coalesce(total_price, crowded_total) AS total_price",
        )
    )


def _fingerprint(store: Store, tables: Sequence[str]) -> int | None:
    """Hash the paths, sizes and modification times of the tables' files without opening them."""
    paths = [path for table in tables for path in store.locate(table).folders]
    files = store.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
