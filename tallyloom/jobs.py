"""Job discovery for the CLI and tests."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyloom import models, plans, streaming
from tallyloom.sources.landing import collect_deliveries
from tallyloom.sources.sql import run_sql

Job = Callable[..., DataFrame]

# A job's first two parameters are the SparkSession and an input path with one of these names.
_INPUT_PARAMETERS = ("data_dir", "csv_dir", "csv_path")


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions from a session and input path to a DataFrame."""
    jobs: list[Job] = [collect_deliveries, run_sql]
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs += get_module_jobs(importlib.import_module(module_info.name)).values()
    return {job.__name__: job for job in jobs}


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in ``module``, keyed by name."""
    return {
        name: obj for name, obj in vars(module).items() if _is_job(obj, module.__name__)
    }


def _is_job(obj: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(obj)
        or obj.__module__ != module_name
        or obj.__name__[0] == "_"
    ):
        return False
    signature = inspect.signature(obj)
    leading_params = tuple(signature.parameters)[:2]
    return signature.return_annotation == "DataFrame" and any(
        leading_params == ("spark", input_param) for input_param in _INPUT_PARAMETERS
    )
