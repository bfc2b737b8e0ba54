import gzip
import json
import random
from pathlib import Path
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyloom.plans.inbound.files import csv_as_text, csv_with_inferred_types
from tallyloom.sources import csv_files, json_files
from tallyloom.sources.folders import HadoopFolder
from tallyloom.sources.literals import create_df_from_rows
from tests.helpers import (
    LARGE_TABLE_CONF,
    SimulatedCrash,
    list_exported_files,
    read_csv_parts,
    collect_sorted_rows,
    settings,
)

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


@pytest.fixture(scope="module")
def hostile_rows():
    """Generate rows of random strings built from tokens that commonly break text formats."""
    rng = random.Random(10)
    tokens = [
        *'a ,"\\\r\n#\t\0\x85é😀',
        "\r\n",
        "NULL",
        "\N{BYTE ORDER MARK}",
        "\N{LINE SEPARATOR}",
    ]
    strings = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3000)]
    return list(zip([None, *strings], range(3001), [*strings, None]))


def test_csv_round_trip_preserves_strings_but_reads_empty_as_null(
    spark, output_dir, hostile_rows
):
    df = create_df_from_rows(spark, hostile_rows, "a string, id int, b string")
    path = csv_files.export_csv(df, output_dir, order=["id"])
    reloaded_rows = (
        csv_files.read_csv_export(spark, path, df.schema).orderBy("id").collect()
    )
    assert reloaded_rows == [(a or None, n, b or None) for a, n, b in hostile_rows]
    expected_csv_rows = [[a or "", str(n), b or ""] for a, n, b in hostile_rows]
    assert read_csv_parts(path) == (["a", "id", "b"], expected_csv_rows)


def test_json_lines_round_trip_preserves_all_strings(spark, output_dir, hostile_rows):
    df = create_df_from_rows(spark, hostile_rows, "a string, id int, b string")
    path = json_files.export_json_lines(df, output_dir)
    reloaded_df = json_files.read_json_lines(spark, path, df.schema)
    assert reloaded_df.orderBy("id").collect() == hostile_rows


def test_export_preserves_sort_order_across_part_files(spark, output_dir):
    with settings(spark, LARGE_TABLE_CONF):
        path = csv_files.export_csv(
            spark.range(500).repartition(3), output_dir, order=["id"]
        )
    assert len(list_exported_files(path, "part-*.csv")) > 1
    assert read_csv_parts(path)[1] == [[str(n)] for n in range(500)]


def test_rerun_overwrites_export_only_on_success(spark, output_dir):
    csv_files.export_csv(spark.range(3), output_dir)
    csv_files.export_csv(spark.range(1), output_dir)
    with pytest.raises(SPARK_EXCEPTIONS):
        csv_files.export_csv(
            spark.range(9).selectExpr("1 DIV (id - 8) AS id"), output_dir
        )
    assert read_csv_parts(output_dir) == (["id"], [["0"]])
    for options in ({}, {"recursiveFileLookup": True}):
        assert collect_sorted_rows(
            spark.read.csv(output_dir, header=True, **options)
        ) == [("0",)]


@pytest.mark.parametrize("moves", [1, 3, 5])
def test_rerun_recovers_interrupted_export_without_losing_files(
    spark, output_dir, moves
):
    def export(start_id):
        csv_files.export_csv(
            spark.range(start_id, start_id + 2, numPartitions=2), output_dir
        )

    def move_or_crash(
        folder,
        *names,
        original_move=HadoopFolder.move,
        remaining_moves=iter(range(moves)),
    ):
        if next(remaining_moves, None) is None:
            raise SimulatedCrash
        original_move(folder, *names)

    export(0)
    Path(output_dir, "notes.txt").write_text("not part of any export")
    with mock.patch.object(HadoopFolder, "move", move_or_crash), pytest.raises(
        SimulatedCrash
    ):
        export(10)
    assert not list_exported_files(output_dir, "_SUCCESS")
    export(20)
    assert read_csv_parts(output_dir) == (["id"], [["20"], ["21"]])
    assert list_exported_files(output_dir, "_SUCCESS") and list_exported_files(
        output_dir, "notes.txt"
    )
    assert len(list_exported_files(output_dir, "**/part-*.csv")) == 6


def test_columnar_json_export_supports_one_document_per_file(spark, output_dir):
    df = create_df_from_rows(
        spark, [(30, "c"), (10, None), (20, "")], "id bigint, name string"
    )
    path = json_files.export_columnar_json(
        df, output_dir, ["id"], 2, documents_per_file=1
    )
    documents = [
        json.loads(file.read_text())
        for file in list_exported_files(path, "part-*.json")
    ]
    documents.sort(key=lambda document: document["id"])
    assert documents == [
        {"id": [10, 20], "name": [None, ""]},
        {"id": [30], "name": ["c"]},
    ]


def test_read_columnar_json_numbers_documents_in_row_order(spark, output_dir):
    with settings(spark, LARGE_TABLE_CONF):
        path = json_files.export_columnar_json(
            spark.range(-50, 45), output_dir, ["id"], 10
        )
        reloaded_df = json_files.read_columnar_json(
            spark, path, {"id": "bigint"}, ["id"]
        )
    ids = list(range(-50, 45))
    assert collect_sorted_rows(reloaded_df) == [
        (batch, ids[10 * batch :][:10]) for batch in range(10)
    ]


@pytest.fixture
def two_files(tmp_path):
    (tmp_path / "a.csv").write_bytes(b'code,note,id\r\n04586," x, y",2\r\n00001,,1\r\n')
    (tmp_path / "b.csv").write_bytes(b"code,note,id\n7,z,0\n")
    return [str(tmp_path / "b.csv"), str(tmp_path / "a.csv")]


def test_explicit_schema_matches_columns_by_name_and_preserves_leading_zeros(
    spark, two_files
):
    df = csv_files.read_csv(spark, two_files, {"id": "bigint", "code": "string"})
    assert collect_sorted_rows(df) == [(0, "7"), (1, "00001"), (2, "04586")]
    with pytest.raises(ValueError, match="lacks price"):
        csv_files.read_csv(spark, two_files, {"price": "double"})


def test_columns_are_mapped_by_header_per_file(spark, two_files, tmp_path):
    (tmp_path / "b [1].csv.gz").write_bytes(
        gzip.compress(b"\xef\xbb\xbfnote,code\ny,8\n")
    )
    df = csv_files.read_csv(spark, str(tmp_path), {"code": "string", "note": "string"})
    assert collect_sorted_rows(df) == [
        ("00001", None),
        ("04586", " x, y"),
        ("7", "z"),
        ("8", "y"),
    ]
    with pytest.raises(ValueError, match="csv.gz lacks id"):
        csv_files.read_csv(spark, str(tmp_path), {"id": "bigint"})


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_preserves_line_endings_in_quoted_cells(spark, tmp_path, end):
    cells = ["a\r\nb", "c\nd", "e\r"]
    records = ["x,y", *(f'"{cell}","{cell}"' for cell in cells), "f,g", ""]
    (tmp_path / "t.csv").write_bytes(end.join(records).encode())
    typed_df = csv_files.read_csv(spark, str(tmp_path), {"x": "string", "y": "string"})
    for df in (typed_df, csv_files.read_csv_text(spark, str(tmp_path))):
        assert collect_sorted_rows(df) == [*zip(cells, cells), ("f", "g")]


def test_large_csv_of_single_line_records_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "n.csv").write_bytes(
        b"a,b\r\n" + b"".join(b"%d,x\r\n" % n for n in range(5000))
    )
    columns = {"b": "string", "a": "int"}
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = csv_files.read_csv(spark, str(tmp_path), columns)
        assert df.rdd.getNumPartitions() > 5
        assert collect_sorted_rows(df) == [("x", n) for n in range(5000)]


def test_large_numeric_csv_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "n.csv").write_text("a,b\n" + "".join(f"{n},1\n" for n in range(5000)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = csv_files.read_csv(spark, str(tmp_path), {"b": "int", "a": "int"})
        assert df.rdd.getNumPartitions() > 5
        assert collect_sorted_rows(df) == [(1, n) for n in range(5000)]


def test_type_inference_drops_leading_zeros(spark, two_files):
    assert collect_sorted_rows(
        csv_with_inferred_types(spark, two_files[1]).select("code")
    ) == [(1,), (4586,)]


def test_csv_as_text_reads_empty_cell_as_empty_string(spark, two_files):
    assert collect_sorted_rows(csv_as_text(spark, two_files[1]))[0] == (
        "00001",
        "",
        "1",
    )


def test_read_csv_text_adds_source_file_and_row_index(spark, two_files):
    df = csv_files.read_csv_text(spark, two_files, source="file", index="place")
    assert collect_sorted_rows(df.select("place", "file", "id", "note")) == [
        (0, "a.csv", "2", " x, y"),
        (1, "a.csv", "1", None),
        (2, "b.csv", "0", "z"),
    ]
