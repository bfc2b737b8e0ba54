"""A splittable CSV parser that lets multiple tasks read a single file.

Spark can split a text file at any line break, but a quoted line break does not end a record, and a
task cannot tell whether its split starts inside quotes. The first pass therefore computes each
split's effect on the quote state, and a running parity over a file's splits gives each its initial
state. In the second pass, splits without quoted line breaks are parsed line by line with no shuffle.
Only lines from the remaining splits are shuffled, to be reassembled into records.

Quoting follows RFC 4180, and a quote that does not start a cell is a literal character. Records end
with any mix of LF, CRLF or CR, and empty lines are skipped. Headers are also read on the executors.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    expr,
    first,
    format_string,
    get,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tallyloom.execution import checkpoint, checkpoint_and_observe, prevent_inlining
from tallyloom.operators.unions import union_by_name

# Each split contributes five numbers. This limit covers 256 TiB at Spark's default split size.
MAX_BROADCAST_SPLITS = 2**21

# Possessive quantifiers keep matching linear and avoid stack overflows on long records.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+'
_QUOTED_CELL = rf'(?s)\A"({_QUOTED_CONTENT})"(.*)'
_ENDS_IN_QUOTES = rf'\A(?:{_CELL},)*+"{_QUOTED_CONTENT}\z'

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33
_CHUNK_BITS = 20


class HeaderLayout(NamedTuple):
    """A distinct ``header``, its hash, and the first file that uses it."""

    file: str
    key: int
    header: list[str]


@dataclass(frozen=True)
class CsvScan:
    """The header ``layouts`` and ``parsed`` data records of a set of CSV files."""

    layouts: Sequence[HeaderLayout]
    parsed: DataFrame

    @property
    def records(self) -> DataFrame:
        """Each record's ``file``, ``layout`` key, raw ``cells`` and position (``place``), which
        increases across files in path order. Reading a record with the wrong field count fails.
        """
        message = format_string(
            "a record of %s does not fit its header: %.200s", "file", "text"
        )
        cells = when(self._fits(), col("cells")).otherwise(raise_error(message))
        return self.parsed.select("file", "place", "layout", cells.alias("cells"))

    def apart(self) -> tuple[CsvScan, DataFrame]:
        """Split by field count into a valid scan and the malformed records' ``file`` and ``text``."""
        is_valid = self._fits()
        malformed_df = self.parsed.filter(~is_valid).select(
            "file", _strip_line_ending("text").alias("text")
        )
        return CsvScan(self.layouts, self.parsed.filter(is_valid)), malformed_df

    def cell(self, indices: Sequence[int | None]) -> Column:
        """Return the unquoted cell at ``indices`` (one index per layout), or null if absent."""
        raw_cell = get("cells", _select_by_layout(self.layouts, indices))
        content, suffix = (
            regexp_extract(raw_cell, _QUOTED_CELL, group) for group in (1, 2)
        )
        unquoted = concat(replace(content, lit('""'), lit('"')), suffix)
        return when(raw_cell.startswith('"'), unquoted).otherwise(raw_cell)

    def _fits(self) -> Column:
        field_counts = [len(layout.header) for layout in self.layouts]
        return size("cells") == _select_by_layout(self.layouts, field_counts)


def scan_csv(spark: SparkSession, paths: str | list[str]) -> CsvScan:
    """Scan UTF-8 CSV files, optionally compressed. Raise ``ValueError`` on an unclosed quote."""
    lines = _read_physical_lines(spark, paths)
    splits, (
        split_count,
        multiline_count,
        spans_splits,
        has_multiline_header,
        unclosed_file,
    ) = checkpoint_and_observe(
        _summarise_splits(lines),
        count(lit(1)),
        count_if("tangled"),
        F.max("inside"),
        bool_or(col("header").rlike(_ENDS_IN_QUOTES)),
        F.min(when(col("unclosed"), col("file"))),
    )
    if unclosed_file:
        raise ValueError(f"{unclosed_file} ends inside a quoted cell")

    def build_records(splits: DataFrame) -> DataFrame:
        metadata = splits.select(
            "split",
            "rank",
            "inside",
            "tangled",
            "header_place",
            _layout_key().alias("layout"),
        )
        joined = lines.join(
            broadcast(metadata) if split_count <= MAX_BROADCAST_SPLITS else metadata,
            "split",
        )
        joined = joined.withColumn("place", _global_position("id"))
        parts = (
            [_assemble_multiline_records(joined.filter("tangled"), spans_splits)]
            if multiline_count
            else []
        )
        parts += (
            [joined.filter("NOT tangled")]
            if multiline_count < split_count or not split_count
            else []
        )
        return union_by_name(
            part.select("file", "place", "header_place", "layout", "text")
            for part in parts
        )

    if has_multiline_header:
        headers = build_records(splits).filter("place = header_place")
        headers = headers.selectExpr("header_place", "text AS header")
        splits = checkpoint(splits.drop("header").join(headers, "header_place"))
    records = (
        build_records(splits)
        .filter("place > header_place")
        .filter(_strip_line_ending("text") != "")
    )
    cells = _split_raw_cells(_strip_line_ending("text"))
    return CsvScan(
        _collect_layouts(splits), records.withColumn("cells", prevent_inlining(cells))
    )


def _read_physical_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read each line's ``text``, with its terminator and an ``id`` increasing within its ``split``."""
    line = concat("value", lit("\n"))
    split_on_cr = when(
        _strip_line_ending("value").contains("\r"), split(line, r"(?<=\r)(?!\n)")
    )
    lines = (
        spark.read.text(paths, lineSep="\n")
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("start"),
            explode(split_on_cr.otherwise(array(line))).alias("text"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    # Spark recomputes file splits for each query from the current config and executors. Planning
    # the scan as an RDD pins the splits, so both passes see the same ones.
    pinned_jdf = spark._jsparkSession.createDataFrame(
        lines._jdf.rdd(), lines._jdf.schema()
    )
    return DataFrame(pinned_jdf, spark).withColumn("split", xxhash64("file", "start"))


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Add whether each line ``opens`` a multiline quoted cell, and its quote state transition.

    A line either ends in a ``forced`` state (0 or 1) from any state, or ``flips`` or preserves it.
    """
    text = col("text")
    opens = text.contains('"') & text.rlike(_ENDS_IN_QUOTES)
    stays_open = ~text.contains('"') | concat(lit('"'), text).rlike(_ENDS_IN_QUOTES)
    return lines.withColumns({"opens": opens, "stays_open": stays_open}).selectExpr(
        "* EXCEPT (stays_open)",
        "IF(opens = stays_open, int(opens), NULL) AS forced",
        "int(opens AND NOT stays_open) AS flips",
    )


def _with_quote_states(
    transitions: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add the quote state ``before`` and ``after`` each transition (``forced``, then ``flips``)."""
    parity_offset = last(expr("forced + flips - flipped"), ignorenulls=True).over(
        window
    )
    return (
        transitions.withColumn("flipped", F.sum("flips").over(window))
        .withColumn(
            "after",
            pmod(coalesce(parity_offset, initial_state) + col("flipped"), lit(2)),
        )
        .withColumn("before", coalesce(lag("after").over(window), initial_state))
    )


def _summarise_splits(lines: DataFrame) -> DataFrame:
    """Return one row per split, with its ``rank`` in path order and its file's first line.

    ``inside`` flags splits that start inside quotes, and ``tangled`` flags splits that contain any
    part of a multiline record.
    """
    non_empty_id = when(_strip_line_ending("text") != "", col("id"))
    chunks = (
        _with_quote_transitions(lines)
        .groupBy("file", "start", shiftright("id", _CHUNK_BITS).alias("stretch"))
        .agg(
            expr("max(2 * id + forced) AS last_forced"),
            expr("collect_list(IF(flips = 1, 2 * id, NULL)) AS flipping"),
            bool_or("opens").alias("opens"),
            F.min(non_empty_id).alias("first_id"),
            min_by("text", non_empty_id).alias("first_text"),
        )
        .withColumn("forced", col("last_forced") % 2)
        .withColumn(
            "flips",
            expr("size(filter(flipping, at -> at > coalesce(last_forced, -1)))"),
        )
    )
    file_window = Window.partitionBy("file")
    full_file_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _with_quote_states(chunks, file_window.orderBy("start", "stretch"), lit(0))
        .groupBy("file", "start")
        .agg(
            min_by("before", "stretch").alias("inside"),
            max_by("after", "stretch").alias("after"),
            expr("bool_or(opens OR before = 1) AS tangled"),
            F.min("first_id").alias("first_id"),
            min_by("first_text", "first_id").alias("first_text"),
        )
        # Ranking in a single partition is safe: Spark's own scan plan already holds every split.
        .repartition(1)
        .sortWithinPartitions("file", "start")
        .withColumn("rank", monotonically_increasing_id())
        .select(
            *("file", "rank", "inside", "tangled"),
            xxhash64("file", "start").alias("split"),
            F.min(_global_position("first_id"))
            .over(full_file_window)
            .alias("header_place"),
            first("first_text", ignorenulls=True)
            .over(full_file_window)
            .alias("header"),
            (last("after").over(full_file_window) == 1).alias("unclosed"),
        )
    )


def _assemble_multiline_records(lines: DataFrame, spans_splits: bool) -> DataFrame:
    """Merge lines into records. At most two fragments per split need merging across splits."""
    split_window = Window.partitionBy("rank").orderBy("place")
    columns = (
        "file",
        "rank",
        "place",
        "header_place",
        "layout",
        "before",
        "after",
        "text",
    )
    line_states = _with_quote_states(
        _with_quote_transitions(lines), split_window, col("inside")
    ).select(*columns)
    fragments = _merge_fragments(line_states, "rank")
    if not spans_splits:
        return fragments
    is_complete = expr("before = 0 AND after = 0")
    return fragments.filter(is_complete).unionByName(
        _merge_fragments(fragments.filter(~is_complete), "file")
    )


def _merge_fragments(fragments: DataFrame, partition_col: str) -> DataFrame:
    """Append each fragment that starts inside quotes to the preceding fragment."""
    record_no = count_if(col("before") == 0).over(
        Window.partitionBy(partition_col).orderBy("place")
    )
    fragment = struct("place", *fragments.drop("place").columns)
    return (
        fragments.withColumn("begun", record_no)
        .groupBy(partition_col, "begun")
        .agg(sort_array(collect_list(fragment)).alias("parts"))
        .selectExpr("parts[0] AS first", "parts")
        .select("first.*", "parts")
        .withColumn("after", element_at("parts", -1)["after"])
        .withColumn("text", array_join("parts.text", ""))
        .drop("parts")
    )


def _collect_layouts(splits: DataFrame) -> list[HeaderLayout]:
    by_layout = splits.filter("header IS NOT NULL").groupBy(_layout_key().alias("key"))
    rows = by_layout.agg(
        F.min("file"), _split_raw_cells(_strip_line_ending(F.min("header")))
    ).collect()
    return sorted(
        HeaderLayout(file, key, [*map(_unquote_header_cell, cells)])
        for key, file, cells in rows
    )


def _unquote_header_cell(written: str) -> str:
    quoted = re.fullmatch(_QUOTED_CELL, written)
    return quoted[1].replace('""', '"') + quoted[2] if quoted else written


def _select_by_layout(
    layouts: Sequence[HeaderLayout], values: Sequence[int | None]
) -> Column:
    """Select the entry in ``values`` for each record's layout, as a literal if all are equal."""
    keys_by_value = defaultdict(list)
    for layout, value in zip(layouts, values, strict=True):
        keys_by_value[value].append(layout.key)
    result = lit(keys_by_value.popitem()[0] if keys_by_value else None).cast("int")
    for value, keys in keys_by_value.items():
        result = when(col("layout").isin(keys), value).otherwise(result)
    return result


def _split_raw_cells(record: Column) -> Column:
    cells = regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL}),"), 1)
    return when(record.contains('"'), cells).otherwise(split(record, ","))


def _strip_line_ending(text: Column | str) -> Column:
    return rtrim(text, lit("\r\n"))


def _layout_key() -> Column:
    return xxhash64(_strip_line_ending("header"))


def _global_position(line_id_col: str) -> Column:
    return shiftleft("rank", _ROW_OFFSET_BITS) + col(line_id_col).bitwiseAND(
        2**_ROW_OFFSET_BITS - 1
    )
