"""Test that every job with reference SQL matches DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import assert_same_table, run_sql, get_reference_sql
from touchline.cli import all_jobs

JOBS = {name: job for name, job in all_jobs().items() if get_reference_sql(job)}
JOBS_REQUIRING_TRANSFERS = {
    "minmax_transfer_features",
    "transfer_baseline_scores",
    "transfer_class_balance",
    "transfer_features",
    "transfer_features_by_season",
}


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Yield a future per selected case. Jobs run concurrently since small ones leave cores idle."""

    def run_job(name: str, root: str) -> pa.Table:
        return JOBS[name](spark, root).toArrow()

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in module_items
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        case: pool.submit(run_job, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["small", "messy", "empty"])
def test_job_matches_reference_sql(outcomes, request, name, tables):
    future = outcomes[name, tables]
    if tables == "empty" and name in JOBS_REQUIRING_TRANSFERS:
        with pytest.raises(ValueError, match="no transfer"):
            future.result()
    else:
        expected = run_sql(
            get_reference_sql(JOBS[name]), request.getfixturevalue(tables)
        )
        assert_same_table(future.result(), expected)
