import pytest
from pyspark.errors import ParseException

from tallyloom.sources.sql import run_sql
from tests.helpers import collect_sorted_rows, write_tables


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path, publishers=[(1, "O'Hara {x}"), (2, "Other")])


def test_binds_parameters_and_preserves_existing_temp_views(spark, data_dir):
    spark.range(7).createTempView("publishers")
    try:
        query = "WITH p AS (SELECT * FROM Publishers WHERE name = :name) SELECT * FROM p -- last"
        result_df = run_sql(spark, data_dir, query, parameters={"name": "O'Hara {x}"})
        assert collect_sorted_rows(result_df.select("publisher_id")) == [(1,)]
        assert spark.table("publishers").count() == 7
        assert [view.name for view in spark.catalog.listTables()] == ["publishers"]
    finally:
        spark.catalog.dropTempView("publishers")


def test_accepts_query_with_no_table_and_trailing_semicolon(spark, data_dir):
    assert collect_sorted_rows(run_sql(spark, data_dir, "SELECT 1;\n")) == [(1,)]


@pytest.mark.parametrize(
    "statement", ["DROP TABLE publishers", "INSERT INTO publishers SELECT 3"]
)
def test_only_queries_are_accepted(spark, data_dir, statement):
    with pytest.raises(ParseException):
        run_sql(spark, data_dir, statement)
