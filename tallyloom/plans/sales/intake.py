"""Order intake: create orders for the standard offer (the cheapest products) from requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    when,
)

from tallyloom.execution import run_concurrently
from tallyloom.operators.lookups import prefilter_by_keys, resolve_id
from tallyloom.operators.ordering import with_row_index
from tallyloom.plans.request_log import RequestLog
from tallyloom.plans.sales.tables import Sales
from tallyloom.sources.store import Append, TableChange, read_table

ORDER_LOG = RequestLog(
    "order",
    arguments=("name", "first_name", "last_name"),
    answer=dict.fromkeys(
        ["customer_id", "employee_id", "order_id", "first_line_id"], "bigint"
    ),
)

# The standard offer: OFFER_QUANTITY units of each of the OFFER_PRODUCTS cheapest products.
OFFER_QUANTITY = 10
OFFER_PRODUCTS = 5


def request_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the names in order requests to ids, flagging unresolved and ambiguous ones."""
    requests = ORDER_LOG.requests(read_table(spark, data_dir, "intake_requests"))
    status = (
        when(least("customer_matches", "employee_matches") == 0, "unresolved")
        .when(greatest("customer_matches", "employee_matches") > 1, "ambiguous")
        .otherwise("resolved")
    )
    sales = Sales.open(spark, data_dir)
    return _resolve_names(requests, sales.customers, sales.employees).select(
        "request_id",
        "customer_id",
        "customer_matches",
        "employee_id",
        "employee_matches",
        status.alias("status"),
    )


def order_intake(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Create a standard-offer order for each order request and return the stored line items.

    Orders and line items are appended to the output's copies of the sales tables. Requests whose
    customer or employee is unknown go to ``rejected_order_requests``. A rerun processes only
    new requests.
    """
    sales = Sales.working_copy(spark, data_dir, output_dir)
    sales.store.commit(
        *order_changes(sales, read_table(spark, data_dir, "intake_requests"))
    )
    orders, lines = read_intake_orders(sales)
    return (
        lines.join(orders, "order_id")
        .join(sales.products, "product_id")
        .select(
            "line_item_id",
            "order_id",
            "request_id",
            "customer_id",
            "employee_id",
            "product_id",
            "product_name",
            "quantity",
        )
    )


def order_changes(
    sales: Sales,
    requests: DataFrame,
    products: int = OFFER_PRODUCTS,
    quantity: int = OFFER_QUANTITY,
) -> list[TableChange]:
    """Build the table changes for new order requests. They must be committed together.

    Ambiguous names resolve to the smallest matching id. Order and line ids continue without gaps
    from the maximum stored id, in request order and cheapest product first.
    """
    reason = when(isnull("customer_id"), "unknown customer").when(
        isnull("employee_id"), "unknown employee"
    )
    lookup_keys = requests.selectExpr("name AS customer_name")
    customers = prefilter_by_keys(
        sales.customers, lookup_keys, requests.count(), ["customer_name"]
    )
    pending = ORDER_LOG.unanswered(sales.store, requests)
    resolved = _resolve_names(pending, customers, sales.employees)
    accepted_first = [isnotnull("reason"), "request_id"]
    indexed, offer, max_order_id, max_line_id = run_concurrently(
        sales.store.spark,
        partial(
            with_row_index,
            resolved.withColumn("reason", reason),
            accepted_first,
            "place",
        ),
        sales.cheapest_products(products).select("price_rank", "product_id").collect,
        partial(sales.store.highest_id, "order_headers"),
        partial(sales.store.highest_id, "line_items"),
    )
    # Every order has the same number of lines, so its row index also determines its line ids.
    results = indexed.selectExpr(
        "* EXCEPT (place)",
        f"IF(reason IS NULL, {max_order_id + 1} + place, NULL) AS order_id",
        f"IF(reason IS NULL, {max_line_id + 1} + place * {len(offer)}, NULL) AS first_line_id",
    )
    orders = results.filter("reason IS NULL")
    product_ids = lit([product_id for _, product_id in sorted(offer)]).cast(
        "array<bigint>"
    )
    lines = orders.select(
        "*", posexplode(product_ids).alias("line", "product_id")
    ).selectExpr(
        "first_line_id + line AS line_item_id",
        "order_id",
        "product_id",
        f"{quantity:d} AS quantity",
    )
    return [
        Append("order_headers", orders),
        Append("line_items", lines),
        ORDER_LOG.record(results),
    ]


def read_intake_orders(sales: Sales) -> tuple[DataFrame, DataFrame]:
    """Return intake orders with their ``request_id``, and the line items added since intake began.

    The id lower bounds let the scans skip all older files. They also exclude older orphan line
    items whose ``order_id`` happens to match a new order.
    """
    accepted = ORDER_LOG.accepted(sales.store)
    min_order_id, min_line_id = accepted.agg(
        F.min("order_id"), F.min("first_line_id")
    ).first()
    orders = sales.orders.filter(col("order_id") >= lit(min_order_id))
    lines = sales.exported_lines.filter(col("line_item_id") >= lit(min_line_id))
    return orders.join(accepted.select("request_id", "order_id"), "order_id"), lines


def _resolve_names(
    requests: DataFrame, customers: DataFrame, employees: DataFrame
) -> DataFrame:
    customer_keys = {"name": "customer_name"}
    employee_keys = {"first_name": "first_name", "last_name": "last_name"}
    requests = resolve_id(
        requests, customers, customer_keys, "customer_id", "customer_matches"
    )
    return resolve_id(
        requests, employees, employee_keys, "employee_id", "employee_matches"
    )
