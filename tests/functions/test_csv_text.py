import csv
import io
import random

from pyspark.sql.functions import size

from tallyloom.functions.csv_text import split_cells, split_lines
from tests.helpers import evaluate_column_function


def test_split_lines_splits_only_on_lf_or_crlf(spark):
    contents = ["a\r\nb\n\nc\rd", "a\n", "", None]
    assert evaluate_column_function(spark, split_lines, contents) == [
        ["a", "b", "", "c\rd"],
        ["a", ""],
        [""],
        [""],
    ]


def test_split_cells_round_trips_csv_writer_output(spark):
    rng = random.Random(5)

    def generate_cell():
        return "".join(rng.choices('a ,"\\é😀', k=rng.randrange(4)))

    def to_csv_line(cells):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(cells)
        return buffer.getvalue()

    records = [[generate_cell() for _ in range(rng.randint(1, 5))] for _ in range(3000)]
    assert (
        evaluate_column_function(
            spark, split_cells, [to_csv_line(cells) for cells in records]
        )
        == records
    )


def test_split_cells_returns_null_for_malformed_quoting(spark):
    # Deliberately malformed lines.
    lines = ['"open', 'a,"b"c', 'in"side', ' "padded"', '"a""', '"']
    assert evaluate_column_function(spark, split_cells, lines) == [None] * len(lines)


def test_split_cells_handles_very_long_lines(spark):
    lines = ['"a",' * 100_000, '"' + 'a""' * 100_000 + '"']
    assert evaluate_column_function(
        spark, lambda line: size(split_cells(line)), lines
    ) == [100_001, 1]
