import pytest

from tallyloom.plans.sales.warehouse import Warehouse, bucketed_order_totals
from tallyloom.sources.store import Store
from tallyloom.sql_specs import get_sql_spec
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    get_executed_plan,
    settings,
    write_tables,
)


def write_skewed_sales_tables(data_dir, line_count):
    """Write sales tables where order_id is 1 for a third of the line items and null for another third."""
    line_items = [(n, [1, None, n % 500][n % 3], 1, 2) for n in range(line_count)]
    orders = [(n,) for n in range(510)]
    return write_tables(
        data_dir,
        products=[(1, "", 0.5)],
        order_headers=orders,
        line_items=line_items * 2,
    )


@pytest.fixture(autouse=True)
def catalogue_as_before(spark):
    """Drop tables created by each test, since bucketed tables stay registered in the shared session."""
    existing_tables = {table.name for table in spark.catalog.listTables()}
    yield
    for name in {table.name for table in spark.catalog.listTables()} - existing_tables:
        spark.sql(f"DROP TABLE `{name}`")


def test_reregistered_bucketed_tables_join_without_shuffle(spark, tmp_path):
    data_dir = write_skewed_sales_tables(tmp_path / "shop", 3000)
    output_dir = str(tmp_path / "Ida's buckets")
    totals_df = bucketed_order_totals(spark, data_dir, output_dir=output_dir, buckets=5)
    assert_matches_sql(totals_df, data_dir, get_sql_spec(bucketed_order_totals))
    # Only the partial sums for hot-key line items are shuffled.
    assert get_executed_plan(totals_df).count("Exchange hashpartitioning") == 1

    store = Store(spark, output_dir)
    for layout in store.notes["bucketed_sales"]["layouts"]:
        spark.sql(f"DROP TABLE {layout['name']}")
    Warehouse.declare(store)
    registered_tables = spark.sql("SHOW TABLES").collect()
    warehouse = Warehouse.declare(store)
    assert spark.sql("SHOW TABLES").collect() == registered_tables
    assert {row.order_id for row in warehouse.crowded_lines.collect()} == {1, None}
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = warehouse.orders.join(warehouse.lines, "order_id")
        assert (
            "Exchange" not in get_executed_plan(joined_df) and joined_df.count() == 998
        )


def test_buckets_are_rewritten_only_when_source_data_changes(
    spark, tmp_path, output_dir
):
    def run_job(data_dir):
        totals_df = bucketed_order_totals(
            spark, data_dir, output_dir=output_dir, buckets=2
        )
        version_dirs = Store(spark, output_dir).folder.names("buckets")
        return totals_df.groupBy().sum("line_count").first()[0], len(version_dirs)

    data_dir = write_skewed_sales_tables(tmp_path / "shop", 30)
    assert run_job(data_dir) == run_job(data_dir) == (20, 2)
    assert run_job(write_skewed_sales_tables(tmp_path / "shop", 60)) == (40, 4)
