"""Test the CSV file readers against Python's csv module. All test files are synthetic."""

import csv
import io
import math
import random

import pytest
from pyspark.errors import PySparkException

from tallyloom.plans.inbound.files import (
    csv_as_text,
    csv_fields,
    csv_with_inferred_types,
)
from tallyloom.sources.csv_files import read_csv, read_csv_table, read_csv_text
from tests.helpers import (
    get_executed_plan,
    collect_sorted_rows,
    settings,
    read_stored_rows,
)

SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "1k"}


def by_python(text):
    return [
        tuple(record) for record in csv.reader(io.StringIO(text, newline="")) if record
    ]


def generate_edge_case_csv(rng, num_records):
    """Generate CSV text that covers parsing edge cases.

    Includes mixed line endings, embedded newlines and quotes, unescaped quotes, and cells
    longer than an input split.
    """

    def make_cell():
        tokens = [
            "a",
            " ",
            ",",
            '""',
            "\n",
            "\r\n",
            "\r",
            "é😀",
            "\\",
            "\0",
            "#",
            "\x85",
        ]
        content = "".join(rng.choices(tokens, k=rng.choice([0, 1, 3, 6] * 50 + [2500])))
        return rng.choice(
            [f'"{content}"'] * 4 + ["", " NULL", '5" nail', f'"{content}" "x', "007"]
        )

    line_endings = ["\n", "\r\n", "\r", "\n\n", "\r\r\n"]
    body = "".join(
        f"{make_cell()},{make_cell()},{make_cell()}{rng.choice(line_endings)}"
        for _ in range(num_records)
    )
    header = '\r\n\nx,"two\r\nlines, ""quoted""",z\n'
    return header + body + "plain,and,long\r\n" * 200 + "no,line,end"


def test_multiline_csv_read_across_splits_matches_python_csv(spark, tmp_path):
    texts = [generate_edge_case_csv(random.Random(seed), 400) for seed in range(2)]
    for name, text in zip(("a+ 1.csv", "b.csv"), texts):
        (tmp_path / name).write_bytes(text.encode())
    with settings(spark, SMALL_SPLIT_CONF):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 30
        fields, df = read_csv_table(spark, str(tmp_path))
        indexed_df = read_csv_text(spark, str(tmp_path), source="file", index="place")

    # The DataFrames are evaluated with a different split size than the initial scan used.
    (header, *first_rows), (_, *second_rows) = map(by_python, texts)
    assert tuple(fields) == header and collect_sorted_rows(df) == sorted(
        first_rows + second_rows
    )
    ordered_rows = indexed_df.fillna("").orderBy("place").collect()
    assert [row[:3] for row in ordered_rows] == first_rows + second_rows
    assert [row.file for row in ordered_rows] == ["a+ 1.csv"] * len(first_rows) + [
        "b.csv"
    ] * len(second_rows)


def test_single_line_records_are_not_shuffled(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b\n" + '1,"x, ""y"""\n' * 500)
    with settings(spark, SMALL_SPLIT_CONF):
        df = csv_as_text(spark, str(tmp_path))
    assert "hashpartitioning" not in get_executed_plan(
        df
    ) and "Python" not in get_executed_plan(df)
    assert df.collect() == [("1", 'x, "y"')] * 500


def test_reads_long_header_and_keeps_records_equal_to_header(spark, tmp_path):
    header = f"{'h' * 200_000},y\r\n"
    (tmp_path / "t.csv").write_bytes(f"{header}1,2\r\n{header}".encode())
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), {"y": "string"})) == [
        ("2",),
        ("y",),
    ]


def test_preserves_header_fields_and_makes_column_names_unique(spark, tmp_path):
    (tmp_path / "a.csv").write_text("text,,Text,a.`b\n1,2,3,4\n")
    (tmp_path / "b.csv").write_text("place,text\n5,6\n")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "blank.csv").write_text("\n\n")
    df = csv_as_text(spark, str(tmp_path))
    assert df.columns == ["text", "_1", "Text_2", "a.`b", "place"]
    assert collect_sorted_rows(df) == [("1", "2", "3", "4", ""), ("6", "", "", "", "5")]
    fields = ["text", "", "Text", "a.`b", "place"]
    assert collect_sorted_rows(csv_fields(spark, str(tmp_path))) == list(
        enumerate(fields)
    )


def test_infers_types_across_files_with_different_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,size,gap,note\r\n +01 ,1e999,,"a\r\nb"\r\n')
    (tmp_path / "b.csv").write_bytes(b"note,gap,size,id\n7,3,9223372036854775808,-2\n")
    df = csv_with_inferred_types(spark, str(tmp_path))
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
    ]
    assert collect_sorted_rows(df) == [
        (-2, 2.0**63, 3.0, "7"),
        (1, math.inf, None, "a\r\nb"),
    ]


@pytest.mark.parametrize(
    ("records", "failure", "message"),
    [
        ('1,"open\n2,b\n', ValueError, "t.csv ends inside a quoted cell"),
        ("1,a,extra\n", PySparkException, "t.csv does not fit its header: 1,a,extra"),
        ("1.5,a\n", PySparkException, "id in .*t.csv cannot be 1.5"),
    ],
)
def test_malformed_csv_raises_descriptive_error(
    spark, tmp_path, records, failure, message
):
    (tmp_path / "t.csv").write_text(f"id,note\n{records}")
    with pytest.raises(failure, match=message):
        read_csv(spark, str(tmp_path), {"id": "bigint"}).collect()


def test_malformed_records_are_quarantined_and_excluded_from_type_inference(
    spark, tmp_path, output_dir
):
    (tmp_path / "t.csv").write_text('id,note\n1,a\ncut\nx,"b\nc",d\n')
    df = csv_with_inferred_types(spark, str(tmp_path / "t.csv"), output_dir=output_dir)
    assert collect_sorted_rows(df) == [(1, "a")]
    rejected_rows = read_stored_rows(spark, output_dir, "rejected_csv_records", "text")
    assert rejected_rows == [("cut",), ('x,"b\nc",d',)]


def test_empty_csv_requires_explicit_schema(spark, tmp_path):
    (tmp_path / "t.csv").write_text("")
    assert read_csv(spark, str(tmp_path), {"id": "bigint"}).collect() == []
    with pytest.raises(FileNotFoundError, match="no CSV with a header"):
        csv_as_text(spark, str(tmp_path))
