"""Deduplicated WARC archives: one response record per payload and a revisit record per duplicate.

Only headers are shuffled to find duplicates. When the duplicate digests are small enough to
broadcast, payloads are written to the archives from a single scan with no shuffle. A second scan
is needed only to deduplicate responses whose entire row appears more than once.
"""

from __future__ import annotations

import gzip
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    octet_length,
    sha1,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.execution import broadcast_if_small, checkpoint, checkpoint_and_observe
from tallyloom.llm import warc_format
from tallyloom.llm.batches import limit_arrow_batch_size
from tallyloom.llm.documents import text_bytes
from tallyloom.operators.skew import hot_keys, salted_join
from tallyloom.operators.unions import union_by_name

DEFAULT_URL = "about:blank"

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 2**21


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_bytes: int = 0,
    records_per_file: int = 10_000,
) -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to a new ``output_dir``.

    Among identical payloads of at least ``min_bytes``, the page with the largest id becomes the
    response and the rest, including duplicate rows, become revisits. Null ids sort lowest, null
    HTML is treated as empty, and a null URL becomes ``DEFAULT_URL``. Each record gets a newly
    generated id, date, length and digests. Pages are never split across records, and an empty
    input produces an archive with no records.

    Each part file is a standard ``.warc.gz`` archive with a Spark-assigned file name. The files
    are committed by Spark's own writer, so task retries do not produce duplicate output.
    """
    run_id = uuid.uuid4()
    warc_date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (
                _strip_trailing_zero_byte(_build_record(page, run_id, warc_date))
                for page in batch.to_pylist()
            )
            yield pa.record_batch({"record": pa.array(records, pa.binary())})

    limit_arrow_batch_size(pages.sparkSession)
    records = _assign_record_types(pages, min_bytes).mapInArrow(
        serialise_batches, "record binary"
    )
    writer = records.select(col("record").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Parse response and revisit records from ``files``, loaded with Spark's ``binaryFile`` source.

    Each file must fit in a task's memory. If ``payloads`` is false, the payload column is omitted.
    Response digests are computed from the payload. Revisits use the digest in their header and
    have no payload until ``resolve_revisits`` is applied. A corrupt file fails the read with an
    error that includes its path.
    """
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            try:
                yield from _read_record_batches(file["content"], schema)
            except (ValueError, EOFError, OSError) as exc:
                raise ValueError(f"{file['path']}: {exc}") from exc

    limit_arrow_batch_size(files.sparkSession)
    return files.select("path", "content").mapInArrow(
        parse_batches, from_arrow_schema(schema)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload and ``refers_to`` page id from the response with the same digest.

    If several responses match, the one with the largest page id is used. If none match, the
    payload and ``refers_to`` stay null. ``refers_to`` is always null for responses.
    """
    records = checkpoint(records)
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop(*payload_cols)
    originals = (
        responses.groupBy("payload_digest")
        .agg(
            F.max(struct(col("page_id").alias("refers_to"), *payload_cols)).alias(
                "original"
            )
        )
        .select("payload_digest", "original.*")
    )
    resolved = salted_join(revisits, originals, ["payload_digest"], ["record_id"])
    return union_by_name([responses, resolved])


def _assign_record_types(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Classify pages as responses (with a ``payload``) or revisits (with an ``original`` header)."""
    captures = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        unhex(sha1(text_bytes("html"))).alias("digest"),
        octet_length(text_bytes("html")).alias("payload_bytes"),
        text_bytes("html").alias("payload"),
    )
    headers = captures.drop("payload").where(col("payload_bytes") >= min_bytes)
    headers = checkpoint(headers.withColumn("serial", monotonically_increasing_id()))
    duplicates, (duplicate_count, tied_count) = checkpoint_and_observe(
        _find_duplicate_digests(headers), count("*"), count_if("tied")
    )
    hot_digests = hot_keys(headers, ["digest"])
    revisits = salted_join(
        headers, duplicates.drop("tied"), ["digest"], ["serial"], "inner", hot_digests
    )
    revisits = revisits.where("serial != original.serial").drop("serial")

    # Identify each digest's response by a hash of its header, which keeps lookup rows fixed-width.
    response_keys = duplicates.selectExpr(
        "digest", "tied", "xxhash64(original.page_id, original.url) AS by"
    )
    is_response = isnull("by") | (col("by") == xxhash64("page_id", "url"))

    def select_responses(lookup: DataFrame, row_count: int, how: str) -> DataFrame:
        lookup = broadcast_if_small(lookup, row_count)
        joined = salted_join(
            captures, lookup, ["digest"], ["page_id", "url"], how, hot_digests
        )
        return joined.where(is_response)

    responses = select_responses(response_keys, duplicate_count, "left").where(
        "tied IS NOT TRUE"
    )
    if tied_count:
        tied_responses = select_responses(
            response_keys.where("tied"), tied_count, "inner"
        )
        responses = responses.unionByName(tied_responses.dropDuplicates(["digest"]))
    responses = responses.withColumn("revisited", isnotnull("by")).drop("by", "tied")
    return union_by_name([responses, revisits])


def _find_duplicate_digests(headers: DataFrame) -> DataFrame:
    """Return each duplicated ``digest`` with its ``original`` header.

    ``tied`` is true if another row with that digest has the same page id and URL as the original.
    """
    last = F.max(struct("page_id", "url", "serial"))
    first = F.max(struct("page_id", "url", (-col("serial")).alias("negated")))
    return (
        headers.groupBy("digest")
        .agg(last.alias("original"), first.alias("first"), count("*").alias("n"))
        .where("n > 1")
        .selectExpr("digest", "original", "original.serial != -first.negated AS tied")
    )


def _build_record(page: dict, run_id: uuid.UUID, warc_date: str) -> bytes:
    """Serialise a page as a WARC response or revisit record.

    A revisited response's id is derived from its digest so that its revisits can reference it.
    """
    response_id = f"<{uuid.uuid5(run_id, page['digest']).urn}>"
    fields = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": response_id if page["revisited"] else f"<{uuid.uuid4().urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{warc_format.encode_base32(page['digest'])}",
        "Content-Type": warc_format.HTTP_RESPONSE_CONTENT_TYPE,
    }
    if page["original"]:
        fields |= {
            "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": response_id,
            "WARC-Refers-To-Target-URI": _escape_uri(page["original"]["url"]),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Truncated": "length",
        }
    http_header = warc_format.build_http_header(page["payload_bytes"])
    return warc_format.format_record(fields, http_header + (page["payload"] or b""))


def _escape_uri(url: str | None) -> str:
    """Percent-encode characters that are not allowed in a header, such as line breaks."""
    return quote(url or DEFAULT_URL, safe=string.punctuation)


def _strip_trailing_zero_byte(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which the text writer adds back as its separator.

    This is the most significant byte of the uncompressed size. It is non-zero for records of
    16 MB or more, so an empty gzip member is appended to those first.
    """
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _read_record_batches(archive: bytes, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for fields, block in warc_format.parse_records(archive):
        if fields.get("warc-type") in ("response", "revisit"):
            rows.append(_record_to_row(fields, block))
            batch_bytes += len(block)
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    page_id = fields.get("warc-page-id")
    header_digest = fields.get("warc-payload-digest")
    row = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "payload_digest": header_digest and header_digest.removeprefix("sha1:").upper(),
    }
    if row["record_type"] == "revisit":
        return row
    payload = warc_format.extract_payload(fields, block)
    digest = warc_format.sha1_base32(payload)
    return row | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }
