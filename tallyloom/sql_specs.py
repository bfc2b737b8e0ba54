"""Load the reference SQL that specifies a job's output.

A job whose result can be expressed in SQL has a ``<job name>.sql`` file next to its module. The
query uses the DuckDB dialect and references the input tables by name. Tests compare each job's
output with the result of its query.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from importlib import resources


def get_sql_spec(job: Callable) -> str | None:
    """Return the reference SQL for the job with default parameters, or None if it has none."""
    spec = resources.files(sys.modules[job.__module__]) / f"{job.__name__}.sql"
    return spec.read_text(encoding="utf-8") if spec.is_file() else None
