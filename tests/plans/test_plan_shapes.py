"""Check physical plan properties that determine job performance on large tables."""

import re

import pytest

from tallyloom.plans.catalog.intake import catalog_upsert
from tallyloom.plans.catalog.reports import renewal_notices
from tallyloom.plans.inbound.customers import customer_csv_read
from tallyloom.plans.inbound.employees import employee_find_by_text_id
from tallyloom.plans.inbound.rosters import columnar_json_read
from tallyloom.plans.quality.audits import foreign_key_orphans
from tallyloom.plans.sales import reports
from tallyloom.plans.sales.intake import order_intake
from tallyloom.plans.sales.reports import (
    busy_employees,
    customer_average_order_value,
    first_order_totals,
)
from tallyloom.plans.staff.cleaning import numeric_coercion
from tallyloom.plans.staff.roster import staff_head_and_tail
from tests.helpers import (
    LARGE_TABLE_CONF,
    get_executed_plan,
    collect_sorted_rows,
    settings,
    write_tables,
)

FULL_PLAN_CONF = {**LARGE_TABLE_CONF, "spark.sql.maxMetadataStringLength": "1000"}


def get_job_plan(spark, job, data_dir):
    with settings(spark, FULL_PLAN_CONF):
        return get_executed_plan(job(spark, data_dir))


def test_orders_are_column_pruned_and_aggregated_before_join(spark, small_dir):
    plan = get_job_plan(spark, busy_employees, small_dir)
    assert "ReadSchema: struct<employee_id:bigint>" in plan
    assert plan.index("Join") < plan.index("partial_count")


def test_month_and_new_id_filters_are_pushed_down(spark, small_dir):
    notices_plan = get_job_plan(spark, renewal_notices, small_dir)
    assert "StringStartsWith(expiration_date,2025-01-)" in notices_plan
    assert "GreaterThanOrEqual(line_item_id," in get_job_plan(
        spark, order_intake, small_dir
    )


def test_head_and_tail_queries_avoid_global_sort(spark, small_dir):
    for job in (first_order_totals, staff_head_and_tail):
        plan = get_job_plan(spark, job, small_dir)
        assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    ("unsold", "limits"), [(0, [9]), (8, [9, 49]), (47, [9, 49, None])]
)
def test_first_order_totals_progressively_widens_scan_range(
    spark, tmp_path, monkeypatch, unsold, limits
):
    scan_limits = []
    original_totals_where = reports._totals_where

    def record_scan_limit(*args):
        with settings(spark, FULL_PLAN_CONF):
            plan = original_totals_where(*args)._jdf.queryExecution().toString()
        pushed_filter = re.search(
            r"line_items.parquet.*LessThanOrEqual\(order_id,(\d+)", plan
        )
        scan_limits.append(pushed_filter and int(pushed_filter[1]))
        return original_totals_where(*args)

    monkeypatch.setattr(reports, "ORDERS_TRIED", (10, 50))
    monkeypatch.setattr(reports, "_totals_where", record_scan_limit)
    orders = [(n,) for n in range(90)]
    line_items = [(n, n, 1, n) for n in range(unsold, 90)]
    data_dir = write_tables(
        tmp_path, order_headers=orders, line_items=line_items, products=[(1, "", 1.0)]
    )
    assert collect_sorted_rows(first_order_totals(spark, data_dir)) == [
        (n, n) for n in range(unsold, unsold + 5)
    ]
    assert scan_limits == limits


def test_numeric_coercion_runs_in_single_codegen_stage(spark, small_dir):
    plan = get_job_plan(spark, numeric_coercion, small_dir)
    assert (
        plan.startswith("*(1) Project")
        and "Exchange" not in plan
        and "Python" not in plan
    )


def test_order_totals_shuffle_line_items_once(spark, small_dir):
    plan = get_job_plan(spark, customer_average_order_value, small_dir)
    assert "partial_collect_set" in plan
    assert not re.search(r"hashpartitioning\([^)]*(line_item_id|quantity)", plan)


def test_only_orphan_line_items_are_shuffled(spark, small_dir):
    plan = get_job_plan(spark, foreign_key_orphans, small_dir)
    assert len(re.findall("BroadcastHashJoin .* LeftSemi", plan)) == 1
    assert plan.count("line_items.parquet") == 1


def test_inbound_files_are_not_reparsed_after_quarantine_write(spark, small_dir):
    for job in (columnar_json_read, customer_csv_read, employee_find_by_text_id):
        assert "inbound_files" not in get_job_plan(spark, job, small_dir)


def test_catalog_upsert_stays_within_spark_job_budget(spark, small_dir):
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    initial_job_count = scheduler.numTotalJobs()
    catalog_upsert(spark, small_dir).collect()
    assert scheduler.numTotalJobs() - initial_job_count <= 56
