import pytest

from tallyloom.plans.sales import summaries
from tallyloom.sources.store import Store
from tallyloom.sql_specs import get_sql_spec
from tests.helpers import SimulatedCrash, assert_matches_sql, stop_at_commit


def test_resumed_merge_does_not_double_count_batches(spark, awkward_dir, output_dir):
    job = summaries.product_summary_incremental
    with stop_at_commit(3, after_publishing=True), pytest.raises(SimulatedCrash):
        job(spark, awkward_dir, output_dir=output_dir)
    assert Store(spark, output_dir).notes[summaries.MERGED_DELIVERIES] == [0, 1]

    for _ in range(2):
        history_df = job(spark, awkward_dir, output_dir=output_dir)
        assert_matches_sql(history_df, awkward_dir, get_sql_spec(job))
    summary_df = Store(spark, output_dir).read("product_summary").drop("units")
    full_refresh_sql = f"SELECT * EXCLUDE product_name FROM ({get_sql_spec(summaries.product_summary_export)})"
    assert_matches_sql(summary_df, awkward_dir, full_refresh_sql)


def test_history_records_each_batch_in_shared_commit(spark, awkward_dir, output_dir):
    job = summaries.product_summary_incremental
    with stop_at_commit(2, after_publishing=True), pytest.raises(SimulatedCrash):
        job(spark, awkward_dir, output_dir=output_dir, max_commits=2)
    merged_before_crash = Store(spark, output_dir).notes[summaries.MERGED_DELIVERIES]

    history_df = job(spark, awkward_dir, output_dir=output_dir, max_commits=1)
    assert_matches_sql(history_df, awkward_dir, get_sql_spec(job))
    store = Store(spark, output_dir)
    assert 1 < len(merged_before_crash) < len(store.notes[summaries.MERGED_DELIVERIES])
    full_refresh_sql = f"SELECT * EXCLUDE product_name FROM ({get_sql_spec(summaries.product_summary_export)})"
    assert_matches_sql(
        store.read("product_summary").drop("units"), awkward_dir, full_refresh_sql
    )
