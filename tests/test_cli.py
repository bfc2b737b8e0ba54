from datetime import date

import pytest

from tallyloom.cli import build_parser, main
from tallyloom.jobs import discover_jobs
from tests.helpers import read_stored_rows


def parsed(*args):
    return vars(build_parser().parse_args(args))


def test_option_types_and_defaults_come_from_job_signature():
    assert parsed("renewal_notices", "in", "--month", "2026-03-01")["month"] == date(
        2026, 3, 1
    )
    assert parsed("employee_at_position", "in", "--positions", "4", "-2")[
        "positions"
    ] == [4, -2]
    assert parsed("run_sql", "in", "SELECT :n", '--parameters={"n": 1}')[
        "parameters"
    ] == {"n": 1}
    assert parsed("load_sales_csv", "in", "out")["replace"] is False
    assert parsed("busy_employees", "in")["more_than"] == 5


def test_help_includes_docstring_summary_for_every_job(capsys):
    parser = build_parser()
    assert "order_intake" in parser.format_help()
    for name, job in discover_jobs().items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


@pytest.mark.parametrize(
    "job", ["order_intake", "catalog_upsert", "stream_order_totals"]
)
def test_invalid_input_path_exits_without_writing_output(
    spark, tmp_path, output_dir, job
):
    with pytest.raises(SystemExit, match="mistyped .* no table"):
        main([job, str(tmp_path / "mistyped"), "--output-dir", output_dir])
    assert not list(tmp_path.iterdir())


def test_result_is_printed_and_saved(spark, small_dir, output_dir, capsys):
    main(["cheapest_products", small_dir, "--count", "2", "--save", output_dir])
    assert "price_rank" in capsys.readouterr().out
    assert read_stored_rows(spark, output_dir, "cheapest_products", "price_rank") == [
        (1,),
        (2,),
    ]
