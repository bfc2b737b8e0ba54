"""Streaming jobs for intake requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, year
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.inserts import INSERTED
from tallyloom.plans.catalog.intake import (
    SUBSCRIBER,
    insert_changes,
    open_catalog_store,
)
from tallyloom.plans.sales.intake import order_changes, read_intake_orders
from tallyloom.plans.sales.tables import Sales
from tallyloom.schemas import INTAKE_REQUESTS, TableSpec
from tallyloom.sources.store import TableChange, Store
from tallyloom.streaming.inputs import FILES_PER_BATCH, read_table_stream
from tallyloom.streaming.sink import start_stream, upsert

REQUEST_COUNTS = TableSpec(
    "request_counts",
    {"hour_start": "timestamp_ntz", "kind": "string", "request_count": "bigint"},
)

# date_trunc would convert through the session time zone and shift hours that fall in a DST gap.
_HOUR_START_EXPR = (
    "make_timestamp_ntz("
    "year(requested_at), month(requested_at), day(requested_at), hour(requested_at), 0, 0)"
)


def start_request_counts(
    requests: DataFrame,
    store: Store,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert the count for each hour and kind with new requests, however late they arrive."""
    hourly_requests = requests.filter("requested_at IS NOT NULL").selectExpr(
        "request_id",
        f"{_HOUR_START_EXPR} AS hour_start",
        "coalesce(kind, 'unknown') AS kind",
    )
    key = ["hour_start", "kind"]
    deduplicated = hourly_requests.dropDuplicates(["request_id"])
    counts = deduplicated.groupBy(*key).agg(count("*").alias("request_count"))

    def build_changes(batch_df: DataFrame) -> list[TableChange]:
        return [upsert(store, REQUEST_COUNTS.name, batch_df, key, year("hour_start"))]

    store.declare(REQUEST_COUNTS)
    return start_stream(
        counts, store, "request_counts", build_changes, every, state_partitions
    )


def stream_request_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    incoming_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain request counts by kind and event-time hour in ``request_counts``."""
    store = Store(spark, output_dir)
    requests = read_table_stream(
        Store(spark, data_dir), INTAKE_REQUESTS, incoming_dir, files_per_batch
    )
    start_request_counts(requests, store, every, state_partitions).awaitTermination()
    return store.read(REQUEST_COUNTS.name)


def start_subscriber_inserts(
    requests: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Insert a subscriber for each requested name and address that does not already exist."""
    build_changes = partial(insert_changes, store, SUBSCRIBER)
    return start_stream(requests, store, "subscriber_inserts", build_changes, every)


def stream_subscriber_inserts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    incoming_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Insert new subscribers into the output store as requests arrive; return the inserted rows."""
    store = open_catalog_store(spark, data_dir, output_dir)
    requests = read_table_stream(
        Store(spark, data_dir), INTAKE_REQUESTS, incoming_dir, files_per_batch
    )
    start_subscriber_inserts(requests, store, every).awaitTermination()
    inserted = SUBSCRIBER.log.accepted(store).filter(col("status") == INSERTED)
    return inserted.select("name", "address", "subscriber_id")


def start_order_intake(
    requests: DataFrame, sales: Sales, every: str | None = None
) -> StreamingQuery:
    """Append an order and its lines to ``sales`` for each order request whose lookups succeed."""
    return start_stream(
        requests, sales.store, "order_intake", partial(order_changes, sales), every
    )


def stream_order_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    incoming_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Create exactly one order per incoming request and return the stored orders with totals."""
    sales = Sales.working_copy(spark, data_dir, output_dir)
    requests = read_table_stream(
        Store(spark, data_dir), INTAKE_REQUESTS, incoming_dir, files_per_batch
    )
    start_order_intake(requests, sales, every).awaitTermination()
    orders, lines = read_intake_orders(sales)
    return orders.join(sales.totals(lines), "order_id", "left").selectExpr(
        "request_id",
        "order_id",
        "customer_id",
        "employee_id",
        "coalesce(line_count, 0) AS line_count",
        "total_price",
    )
