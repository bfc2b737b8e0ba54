"""Check that jobs with a SQL specification match it on small, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyloom.jobs import discover_jobs
from tallyloom.sql_specs import get_sql_spec
from tests.helpers import LARGE_TABLE_CONF, assert_matches_sql, settings

JOBS_WITH_SQL_SPEC = [
    pytest.param(job, id=name)
    for name, job in discover_jobs().items()
    if get_sql_spec(job)
]

CONF_BY_FIXTURE = {
    "small_dir": {},
    "awkward_dir": {
        **LARGE_TABLE_CONF,
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=CONF_BY_FIXTURE)
def comparisons(request, spark):
    """Return a future per selected job. Jobs run concurrently, as one leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)

    def assert_job_matches_spec(job):
        assert_matches_sql(job(spark, data_dir), data_dir, get_sql_spec(job))

    tests = [test for test in request.session.items if test.module is request.module]
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    with settings(spark, CONF_BY_FIXTURE[request.param]), ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(assert_job_matches_spec, job) for job in jobs}


@pytest.mark.parametrize("job", JOBS_WITH_SQL_SPEC)
def test_job_output_matches_sql_spec(comparisons, job):
    comparisons[job].result()
