"""Compare every job that has a reference SQL query against DuckDB on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, query_duckdb
from tickerloom import crosscheck
from tickerloom.cli import find_jobs

JOBS = {
    name: job
    for name, job in sorted(find_jobs().items())
    if crosscheck.has_statement(name)
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected jobs. Jobs run concurrently because tables this small leave most cores idle."""

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["market"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["market"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("market", ["sample_market", "odd_market", "empty_market"])
@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql(request, results, name, market):
    expected = query_duckdb(name, request.getfixturevalue(market))
    assert expected.num_rows or market == "empty_market"
    assert_same_rows(results[name, market].result(), expected)
