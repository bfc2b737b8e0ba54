"""Command-line interface: one subcommand per job, with options derived from its signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from tallyloom.jobs import Job, discover_jobs
from tallyloom.session import build_session
from tallyloom.sources.store import Replace, Store

# argparse options for each type annotation. Other types are parsed as strings.
_ARGPARSE_OPTIONS_BY_TYPE: dict[str, dict[str, Any]] = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[str]": {"nargs": "+"},
    "Mapping[str, Any] | None": {"type": json.loads, "metavar": "JSON"},
}

# Help text for parameters shared across jobs. The rest are documented in each job's docstring.
_COMMON_PARAMETER_HELP = {
    "data_dir": "the folder of tables to read",
    "output_dir": "the store to write to; running again with the same one resumes",
    "incoming_dir": "a folder in which Parquet files arrive, instead of the table's own",
    "state_partitions": "among how many tasks a stream's state is shared, from its first start on",
    "every": "keep running and look for new files this often, such as '1 minute'",
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for ``tallyloom [--master URL] JOB ARGUMENTS``."""
    parser = argparse.ArgumentParser(
        "tallyloom", description="Run one of the Spark jobs."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named in ``argv``, then save and show its result as requested."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, master, show, save = (
        options.pop(name) for name in ("job", "master", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    spark = build_session(master)
    try:
        result = job(spark, **options)
    except (FileNotFoundError, FileExistsError) as exc:
        raise SystemExit(f"{job.__name__}: {exc}") from exc
    if save:
        store = Store(spark, save)
        store.commit(Replace(job.__name__, result))
        result = store.read(job.__name__)
    if show:
        result.show(show, truncate=60)


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        type_options = _ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation, {})
        help_text = _COMMON_PARAMETER_HELP.get(parameter.name)
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, help=help_text, **type_options)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            help_text = "default: %(default)s" if parameter.default else help_text
            parser.add_argument(
                flag, default=parameter.default, help=help_text, **type_options
            )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="store the result as a table there"
    )
    parser.set_defaults(job=job)
