"""Tests for ingesting delivered CSV and JSON files. The malformed files are synthetic."""

from pyspark.sql.functions import spark_partition_id

from tallyloom.plans.inbound.minutes import meeting_attendance
from tallyloom.sources.delivered_csv import (
    LINES_PER_CHUNK,
    HeaderSpec,
    get_rejected_lines,
    parse_csv_records,
    get_valid_records,
)
from tallyloom.sources.delivered_json import (
    get_rejected_documents,
    parse_columnar_documents,
    explode_columnar_documents,
)
from tallyloom.sources.landing import collect_deliveries, read_whole_files
from tallyloom.sources.literals import create_df_from_columns
from tests.helpers import collect_sorted_rows, settings


def create_files_df(spark, *contents):
    return create_df_from_columns(spark, {"content": contents}, index="file_id")


def test_each_line_is_valid_or_quarantined_with_line_number(spark):
    files_df = create_files_df(
        spark, 'a,b\r\n1,"x,y"\r\n\r\n2\r\n3,"z', "b,a\n1,2", None, "a,b"
    )
    records_df = parse_csv_records(files_df, ["a", "b"], HeaderSpec.EXACT)
    assert collect_sorted_rows(get_valid_records(records_df)) == [(0, 2, "1", "x,y")]
    assert collect_sorted_rows(get_rejected_lines(records_df)) == [
        (0, 4, "2", "wrong number of fields"),
        (0, 5, '3,"z', "broken quoting"),
        (1, 1, "b,a", "unexpected header"),
        (2, 1, "", "empty file"),
    ]


def test_large_file_is_split_across_partitions_and_preserves_line_numbers(spark):
    line_numbers = range(2, 30 * LINES_PER_CHUNK + 1)
    body = "".join(f"x,{line_no}\n" for line_no in line_numbers)
    files_df = create_files_df(spark, f"b,a\n{body}", f"b\n{body}")
    records_df = parse_csv_records(files_df, ["a", "b"], HeaderSpec.ANY_ORDER)
    assert collect_sorted_rows(get_valid_records(records_df)) == [
        (0, n, str(n), "x") for n in line_numbers
    ]
    assert collect_sorted_rows(get_rejected_lines(records_df)) == [
        (1, 1, "b", "unexpected header")
    ]
    num_partitions = (
        get_valid_records(records_df).select(spark_partition_id()).distinct().count()
    )
    assert num_partitions >= min(spark.sparkContext.defaultParallelism, 4)


def test_columns_are_mapped_by_header_per_file(spark):
    files_df = create_files_df(
        spark, "a,b\n1,2", '"b",a\n2,1', "a,a\n1,2", "a,b,b\n1,2,2", '"a,b\n1,2'
    )
    records_df = parse_csv_records(files_df, ["a", "b"], HeaderSpec.ANY_ORDER)
    assert collect_sorted_rows(get_valid_records(records_df)) == [
        (0, 2, "1", "2"),
        (1, 2, "1", "2"),
    ]
    assert collect_sorted_rows(get_rejected_lines(records_df).select("file_id")) == [
        (2,),
        (3,),
        (4,),
    ]


def test_json_is_accepted_or_rejected_at_file_level(spark):
    reason_by_content = {
        '{"n": [1, null],\n "other": 0, "s": ["\\u0041", ""]}': None,
        '{"n": [], "s": []}': None,
        '{"n": [1], "s": ["a"]} {}': "not one JSON object",
        '{"n": [1], "s": ["a"]}}': "not one JSON object",
        '{"n": [1], "s": ["a"]},"x":1': "not one JSON object",
        '{"n": [1], "s": ["a"]},"body":{"n": [2], "s": ["b"]}': "not one JSON object",
        '{"n": [1], "s": ["a"]},{"n": [2], "s": ["b"]}': "not one JSON object",
        '{"n": [1], "s": ["a"]}]': "not one JSON object",
        '[{"n": [1], "s": ["a"]}]': "not one JSON object",
        "null": "not one JSON object",
        '{"n": [1], "s": ["a"], "cut": ': "not one JSON object",
        '{"n": [1], "S": ["a"]}': "s is missing",
        '{"n": [1], "s": [7]}': "s is not an array of string",
        '{"n": [1, "2"], "s": ["a", "b"]}': "n is not an array of bigint",
        '{"n": [1, 2], "s": ["a"]}': "arrays differ in length",
        None: "empty file",
    }
    documents_df = parse_columnar_documents(
        create_files_df(spark, *reason_by_content), {"s": "string", "n": "bigint"}
    )
    assert collect_sorted_rows(explode_columnar_documents(documents_df)) == [
        (0, 0, "A", 1),
        (0, 1, "", None),
    ]
    rejected = {
        row.content: row.reason
        for row in get_rejected_documents(documents_df).collect()
    }
    assert rejected == {
        content: reason for content, reason in reason_by_content.items() if reason
    }


def test_reads_columnar_json_file_as_rows(spark, tmp_path):
    (tmp_path / "people.json").write_text('{"Name": ["Jo", "Al"],\n "Age": [28, 40]}')
    files_df = read_whole_files(spark, str(tmp_path))
    df = explode_columnar_documents(
        parse_columnar_documents(files_df, {"Name": "string", "Age": "bigint"})
    )
    assert collect_sorted_rows(df.drop("file_id")) == [(0, "Jo", 28), (1, "Al", 40)]


def test_landing_files_are_ingested_once_and_available_to_jobs(
    spark, tmp_path, output_dir
):
    feed_dir = tmp_path / "landing" / "minutes"
    feed_dir.mkdir(parents=True)
    for file_id, name, time_zone in (
        (1, "first one.csv", "UTC"),
        (2, "second.csv", "Asia/Tokyo"),
    ):
        (feed_dir / name).write_text(
            f'Name,Date\nJo,"May {file_id}, 2020"\nJo,"May 1, 2020"\n'
        )
        with settings(spark, {"spark.sql.session.timeZone": time_zone}):
            ingested_df = collect_deliveries(spark, str(feed_dir.parent), output_dir)
        assert collect_sorted_rows(ingested_df.drop("modified_at")) == [
            (file_id, "minutes", name)
        ]
    assert collect_sorted_rows(
        meeting_attendance(spark, output_dir).select("meeting_count")
    ) == [(2,)]
