from tallyloom import execution
from tests.helpers import settings


def test_shuffle_partition_size_is_bounded_for_large_input(spark, monkeypatch):
    monkeypatch.setattr(execution, "NARROW_ROWS_PER_TASK", 1000)
    row_count = 4000 * spark.sparkContext.defaultParallelism
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        original_conf = spark.conf.getAll
        with execution.tasks_sized_for(spark, row_count):
            df = (
                spark.range(row_count)
                .selectExpr("xxhash64(id)", "xxhash64(-id)")
                .distinct()
            )
            df = execution.checkpoint(df)
        assert spark.conf.getAll == original_conf
    partition_sizes_df = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert partition_sizes_df.selectExpr("max(count)").first()[0] < 2000


def test_small_input_leaves_spark_conf_unchanged(spark):
    original_conf = spark.conf.getAll
    with execution.tasks_sized_for(spark, execution.NARROW_ROWS_PER_TASK):
        assert spark.conf.getAll == original_conf
