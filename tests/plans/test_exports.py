from datetime import datetime

import pytest

from tallyloom.plans.catalog.reports import subscription_summary_export
from tallyloom.plans.inbound.minutes import minutes_merge
from tallyloom.plans.sales.summaries import product_summary_export
from tests.helpers import LARGE_TABLE_CONF, read_csv_parts, settings


@pytest.fixture
def exported_twice(spark, awkward_dir, output_dir):
    """Return a function that runs a job twice and reads its export's header and rows as plain CSV."""

    def run_export(job, export_name):
        with settings(spark, LARGE_TABLE_CONF):
            job(spark, awkward_dir, output_dir=output_dir)
            result_df = job(spark, awkward_dir, output_dir=output_dir)
        header, rows = read_csv_parts(f"{output_dir}/{export_name}")
        assert len(rows) == result_df.count() > 1
        return header, rows

    return run_export


def test_product_export_is_sorted_by_name_with_nulls_last(
    spark, awkward_dir, exported_twice
):
    header, rows = exported_twice(product_summary_export, "product_summary")
    assert header == ["product_id", "line_count", "total", "product_name"]
    products = spark.read.parquet(f"{awkward_dir}/products.parquet").collect()
    names_by_id = {
        str(product.product_id): product.product_name for product in products
    }
    exported_names = [names_by_id[row[0]] for row in rows]
    assert exported_names == sorted(
        exported_names, key=lambda name: (name is None, name)
    )


def test_subscription_export_is_sorted_by_magazine_name(exported_twice):
    header, rows = exported_twice(subscription_summary_export, "subscription_summary")
    assert header == ["magazine_id", "subscription_id", "total", "magazine_name"]
    assert rows == sorted(rows, key=lambda row: row[3])


def test_minutes_export_is_sorted_by_date(exported_twice):
    header, rows = exported_twice(minutes_merge, "minutes")
    assert header == ["Name", "Date"]
    assert rows == sorted(rows, key=lambda row: datetime.strptime(row[1], "%B %d, %Y"))
