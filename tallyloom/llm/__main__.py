"""CLI entry point for the corpus jobs: ``python -m tallyloom.llm JOB ARGUMENTS``."""

from tallyloom.cli import main
from tallyloom.jobs import get_module_jobs
from tallyloom.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
