"""Compare each job with its reference SQL, where available, on sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from scorebox.plans.catalogue import discover_jobs
from scorebox.plans.expected import list_jobs_with_sql
from tests.comparing import assert_job_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_folder, awkward_folder):
    """Yield a future per selected comparison, run concurrently as small jobs leave most cores idle."""
    folders = {"sample": sample_folder, "awkward": awkward_folder}
    selected_cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (job, tables): pool.submit(assert_job_matches_sql, spark, job, folders[tables])
        for job, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_sql_file_belongs_to_a_job():
    assert set(list_jobs_with_sql()) <= set(discover_jobs())


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("job", list_jobs_with_sql())
def test_job_matches_reference_sql(comparisons, job, tables):
    rows_compared = comparisons[job, tables].result()
    assert rows_compared > 0
