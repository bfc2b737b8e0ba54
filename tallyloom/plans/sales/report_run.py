"""The daily sales run: two reports, order intake, and a report that includes the new orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyloom.plans.sales.intake import ORDER_LOG, order_changes
from tallyloom.plans.sales.reports import (
    busy_employees,
    customer_average_order_value,
    first_order_totals,
)
from tallyloom.plans.sales.tables import Sales
from tallyloom.sources.store import Replace, Store, read_table

LATEST_RUN = "sales_report_run"


def sales_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str = "first",
) -> DataFrame:
    """Report order totals and customer averages, run order intake, then report busy employees.

    All three reports are written as output tables, and the last is returned with each employee's
    count of new orders from this run. Reusing the ``run_id`` resumes an interrupted run and is a
    no-op for a finished one. A different id, such as the current date, starts a new run.
    """
    sales = Sales.working_copy(spark, data_dir, output_dir)
    store = sales.store
    store_path = sales.store.folder.path
    run = store.notes.get(LATEST_RUN) or {}
    if run.get("id") != run_id:
        run = {
            "id": run_id,
            "highest_order": store.highest_id("order_headers"),
            "finished": False,
        }
        store.commit(
            Replace("first_order_totals", first_order_totals(spark, store_path)),
            Replace(
                "customer_average_order_value",
                customer_average_order_value(spark, store_path),
            ),
            notes={LATEST_RUN: run},
        )
    if not run["finished"]:
        store.commit(
            *order_changes(sales, read_table(spark, data_dir, "intake_requests"))
        )
        overwrite = Replace(
            "busy_employees",
            _busy_employees_with_new_orders(store, run["highest_order"]),
        )
        store.commit(overwrite, notes={LATEST_RUN: run | {"finished": True}})
    return store.read("busy_employees")


def _busy_employees_with_new_orders(store: Store, previous_max_id: int) -> DataFrame:
    accepted = ORDER_LOG.accepted(store).filter(col("order_id") > previous_max_id)
    new_orders = accepted.groupBy("employee_id").agg(count("*").alias("new_orders"))
    return (
        busy_employees(store.spark, store.folder.path)
        .join(new_orders, "employee_id", "left")
        .fillna(0, "new_orders")
        .select("employee_id", "first_name", "last_name", "new_orders", "order_count")
    )
