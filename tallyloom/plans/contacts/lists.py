"""Contact lists combined from multiple tables, and the customer CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.operators.ordering import concat_with_index
from tallyloom.operators.unions import union_distinct
from tallyloom.schemas import CUSTOMERS, STAFF_RECORDS, SUBSCRIBERS
from tallyloom.sources.csv_files import export_csv, read_csv_export
from tallyloom.sources.store import Store, read_table

CONTACT_TABLES = (CUSTOMERS, SUBSCRIBERS, STAFF_RECORDS)
CONTACT_COLUMNS = ("name", "address", "city", "phone")


def contacts_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union customer contacts, subscribers and staff into one list with a new row index."""
    store = Store(spark, data_dir)
    contact_dfs = []
    for table in CONTACT_TABLES:
        contacts = store.read(table.name).withColumnRenamed("contact", "name")
        contact_dfs.append(
            contacts.select(
                lit(table.name).alias("source_table"),
                col(table.id_column).alias("source_id"),
                *(column for column in contacts.columns if column in CONTACT_COLUMNS),
            )
        )
    combined = concat_with_index(contact_dfs, ["source_id"])
    return combined.select("row_index", "source_table", "source_id", *CONTACT_COLUMNS)


def mailing_list_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct name and address pairs from subscribers and subscriber intake requests."""
    store = Store(spark, data_dir)
    subscriber_requests = store.read("intake_requests").filter("kind = 'subscriber'")
    return union_distinct(
        df.select("name", "address")
        for df in (store.read("subscribers"), subscriber_requests)
    )


def customer_csv_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export customers to ``customers`` as CSV with a header, and read the export back."""
    customers = read_table(spark, data_dir, "customers")
    path = export_csv(customers, Store(spark, output_dir).folder.child("customers"))
    return read_csv_export(spark, path, customers.schema)
