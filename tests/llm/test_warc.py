"""Tests for reading and writing WARC archives. All pages and archives are synthetic."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tallyloom import execution
from tallyloom.llm import warc, warc_format
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)
from tests.llm.corpus import table

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
RECORD_LIKE_PAYLOAD = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
LARGE_PAYLOAD = "x" * (2**24 + 5)

# (page, refers_to) pairs: refers_to is the original response's page ID for revisits, else None.
PAGES = [
    ((1, "http://a.example/1", "same"), 3),
    ((3, "http://a.example/3", "same"), None),
    ((3, "http://a.example/3", "same"), 3),
    ((None, None, "same"), 3),
    ((4, "http://a.example/\r\nWARC-Type: forged", RECORD_LIKE_PAYLOAD), None),
    ((4, "http://a.example/ü", "another page with that id"), None),
    ((5, "", None), 6),
    ((6, None, ""), None),
    ((7, "http://a.example/huge", LARGE_PAYLOAD), None),
    *(
        ((n, f"http://b.example/{n}", "popular"), 399 if n < 399 else None)
        for n in range(100, 400)
    ),
]


def read(spark, archive_dir, **options):
    files = spark.read.format("binaryFile").load(str(archive_dir))
    return warc.resolve_revisits(warc.read_archives(files, **options))


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "archives"
    warc.write_archives(
        table(spark, [page for page, _ in PAGES], PAGE_SCHEMA), str(path)
    )
    return path


def test_round_trip_preserves_pages_and_payloads(spark, folder):
    expected = [
        (
            page_id,
            payload,
            len(payload),
            digest(payload),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for (page_id, _, html), refers_to in PAGES
        for payload in [(html or "").encode()]
    ]
    columns = (
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert_same_rows(read(spark, folder).select(*columns), expected)


def test_each_record_is_a_gzip_member_and_revisits_reference_their_response(folder):
    records = []
    for remaining in map(Path.read_bytes, folder.glob("part-*")):
        while remaining:
            decompressor = zlib.decompressobj(31)
            parsed = list(warc_format.parse_records(decompressor.decompress(remaining)))
            assert decompressor.eof and len(parsed) <= 1
            records, remaining = records + parsed, decompressor.unused_data
    headers_by_id = {headers["warc-record-id"]: headers for headers, _ in records}
    assert len(headers_by_id) == len(records) == len(PAGES)
    for headers, block in records:
        assert headers["warc-block-digest"] == f"sha1:{digest(block)}"
        if headers["warc-type"] != "response":
            response = headers_by_id[headers["warc-refers-to"]]
            assert response["warc-payload-digest"] == headers["warc-payload-digest"]
            assert response["warc-target-uri"] == headers["warc-refers-to-target-uri"]
            assert warc_format.extract_payload(headers, block) == b""


def test_payloads_below_min_bytes_are_not_deduplicated(spark, output_dir):
    pages = table(
        spark, [(1, "", "é"), (2, "", "é"), (3, "", "e"), (4, "", "e")], PAGE_SCHEMA
    )
    warc.write_archives(pages, output_dir, min_bytes=2)
    records = read(spark, output_dir, payloads=False).select("page_id", "refers_to")
    assert collect_sorted_rows(records) == [(1, 2), (2, None), (3, None), (4, None)]


def test_payloads_are_scanned_once_without_duplicate_rows(spark, output_dir):
    rows = [(n, f"http://a.example/{n}", f"page {min(n, 5)}") for n in range(20)]
    table(spark, rows, PAGE_SCHEMA).write.parquet(output_dir)
    records = warc._assign_record_types(spark.read.parquet(output_dir), 0)
    assert get_executed_plan(records).count("FileScan parquet") == 1
    responses = records.filter("payload IS NOT NULL").select("page_id")
    assert_same_rows(responses, [(n,) for n in (0, 1, 2, 3, 4, 19)])


def test_record_types_are_unchanged_above_broadcast_limit(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", 0)
    pages = [(page, refers_to) for page, refers_to in PAGES if page[2] != LARGE_PAYLOAD]
    with settings(spark, LARGE_TABLE_CONF):
        warc.write_archives(
            table(spark, [page for page, _ in pages], PAGE_SCHEMA), output_dir
        )
    records = read(spark, output_dir, payloads=False).select("page_id", "refers_to")
    assert_same_rows(records, [(page[0], refers_to) for page, refers_to in pages])


THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:ELSEWHERE\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n"
)


def test_reads_uncompressed_archive_with_unresolved_revisit(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(THIRD_PARTY_WARC)
    records = read(spark, tmp_path).select("record_type", "payload")
    assert collect_sorted_rows(records) == [("response", b"abc"), ("revisit", None)]


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC[:-3]))
    with pytest.raises(PythonException, match="cut.warc.gz"):
        read(spark, tmp_path)
