"""Check that every job with reference SQL matches its output on sample, malformed and empty feeds."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from carestrata.jobs import JOBS
from carestrata.reference_sql import ReferenceSql
from tests.comparison import ReferenceSqlRunner, assert_tables_equal

REFERENCE_SQL = ReferenceSql()
CHECKED_JOBS = [name for name in JOBS if name in REFERENCE_SQL]


@pytest.fixture(scope="module", params=["sample_feed", "odd_feed", "empty_feed"])
def results(request, spark) -> Iterator[tuple[dict[str, Future], ReferenceSqlRunner]]:
    """Run the selected jobs concurrently, since each is too small to saturate the available cores."""
    feed = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_job(name: str):
        return JOBS[name](spark, feed).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_job, name)
        for name in CHECKED_JOBS
        if name in selected_jobs
    }, ReferenceSqlRunner(feed)
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CHECKED_JOBS)
def test_job_matches_reference_sql(results, name):
    futures, expected = results
    assert_tables_equal(futures[name].result(), expected[name])
