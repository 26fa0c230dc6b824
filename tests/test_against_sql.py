"""Check every job that has a reference SQL query against that query on dirty data."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import stallbook
from stallbook.catalog import JOBS
from tests.support.compare import assert_matches_sql, create_duckdb
from tests.support.scrambled import write_random_tables

REFERENCE_QUERIES = {
    name.removesuffix("_SQL").lower(): sql
    for module in pkgutil.walk_packages(stallbook.__path__, "stallbook.")
    if module.name.endswith("_sql")
    for name, sql in vars(importlib.import_module(module.name)).items()
    if name.endswith("_SQL")
}
REFERENCE_QUERIES["failures_as_stored"] = REFERENCE_QUERIES["failed_payments"]
REFERENCE_QUERIES["history_as_ledger"] = REFERENCE_QUERIES["ledger_rebuild"]

CASES = [(name, "rough") for name in JOBS if name in REFERENCE_QUERIES]
CASES += [
    (name, "scrambled")
    for name, _ in CASES
    if not JOBS[name].__module__.endswith("_steps")
]


@pytest.fixture(scope="module")
def folders(rough_dir, tmp_path_factory):
    return {
        "rough": rough_dir,
        "scrambled": write_random_tables(tmp_path_factory.mktemp("scrambled"), seed=1),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected cases, run concurrently because no single job saturates all cores."""

    def run_job(name, data):
        return JOBS[name](spark, folders[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_matches_reference_sql(results, folders, name, data):
    row_count = assert_matches_sql(
        results[name, data].result(),
        create_duckdb(folders[data]),
        REFERENCE_QUERIES[name],
    )

    assert row_count > 0 or data == "scrambled"
