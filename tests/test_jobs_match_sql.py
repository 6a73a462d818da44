"""Test every job that has reference SQL against that SQL, on sample, edge-case and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_reference_sql
from vouchguard.registry import all_jobs

JOBS = {name: job for name, job in all_jobs().items() if get_reference_sql(job)}

# Input directory fixture -> (session fixture, jobs to skip because their sources are missing).
INPUTS = {
    "sample_dir": ("spark", []),
    "awkward_dir": ("spark_at_scale", ["profile_shared_tables"]),
    "empty_dir": ("spark", ["profile_shared_tables", "audit_csv_export"]),
}


def compare(job, spark, folder):
    assert_matches_sql(job(spark, folder), get_reference_sql(job), folder)


@pytest.fixture(scope="module")
def comparisons(request):
    """Run all selected comparisons concurrently, since small jobs spend most of their time in query planning."""
    pool = ThreadPoolExecutor(6)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            folder = item.callspec.params["folder"]
            name = item.callspec.params["name"]
            session = request.getfixturevalue(INPUTS[folder][0])
            path = request.getfixturevalue(folder)
            futures[folder, name] = pool.submit(compare, JOBS[name], session, path)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("folder", "name"),
    [
        (folder, name)
        for folder in INPUTS
        for name in JOBS
        if name not in INPUTS[folder][1]
    ],
)
def test_job_matches_reference_sql(comparisons, folder, name):
    comparisons[folder, name].result()
