"""Tests that each job matches its SQL spec on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_spec
from turnwise.jobs import discover_jobs
from turnwise.specs import spec_names

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected jobs concurrently and yield their futures, keyed by (name, folder)."""

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    tests = [test for test in request.session.items if "results" in test.fixturenames]
    selected_cases = [test.callspec.params for test in tests]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir", "sample_dir"])
@pytest.mark.parametrize("name", spec_names())
def test_job_matches_sql_spec(request, results, name, folder):
    assert_matches_spec(
        results[name, folder].result(), name, request.getfixturevalue(folder)
    )


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(set(JOBS) - set(spec_names())))
def test_job_without_spec_returns_no_rows_for_empty_tables(results, name, folder):
    assert results[name, folder].result().num_rows == 0
