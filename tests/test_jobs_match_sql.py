"""Compare each job with its reference SQL query, where one exists, on three source datasets."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from salescube.jobs import JOBS
from tests.comparison import assert_matches_sql


def get_job_sql(name: str) -> str | None:
    """Return the query constant named after the job from its package's ``sql`` module, or None if there is none."""
    module = JOBS[name].__module__.rpartition(".")[0] + ".sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


def check(session, folder: str, name: str) -> None:
    result_df = JOBS[name](session, folder)
    if query := get_job_sql(name):
        assert_matches_sql(result_df, folder, query)
    else:
        result_df.collect()


@pytest.fixture(
    scope="module",
    params=[("spark", "small_data"), ("large", "awkward"), ("spark", "empty")],
    ids=["given tables", "awkward rows on plans for large inputs", "empty tables"],
)
def checks(request):
    """Yield a future for each selected job's check. Checks run concurrently as no single job saturates the machine."""
    session, folder = map(request.getfixturevalue, request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(check, session, folder, name)
        for name in JOBS
        if name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_and_matches_reference_sql(checks, name):
    checks[name].result()
