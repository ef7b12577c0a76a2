"""Run built-in jobs on realistic, edge-case and empty tables, comparing with reference SQL where available."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from ringfence.cli import discover_jobs
from ringfence.plans import sql
from tests.compare import run_sql

JOBS = discover_jobs()
DATA_DIR_FIXTURES = ["sample_dir"] * ("TEST_DATA_DIR" in os.environ) + [
    "awkward_dir",
    "empty_dir",
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, because a single small job leaves most cores idle."""
    module_items = [item for item in request.session.items if item.path == request.path]
    cases = [
        item.callspec.params for item in module_items if "results" in item.fixturenames
    ]
    data_dirs = {
        case["tables"]: request.getfixturevalue(case["tables"]) for case in cases
    }

    def run_case(job: str, tables: str):
        expected = (
            run_sql(data_dirs[tables], sql.build_statement(job))
            if job in sql.names()
            else None
        )
        result = JOBS[job](spark, data_dirs[tables])
        actual = result.toArrow()
        assert tables != "empty_dir" or result.count() == len(actual)
        return actual, expected

    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("job", sorted(set(JOBS) - set(sql.names())))
def test_job_without_sql_returns_no_results_for_empty_tables(results, job, tables):
    actual, _ = results[job, tables].result()
    if job == "ann_recall_curve":
        assert actual["recall"].to_pylist() == [None] * 5
    else:
        assert len(actual) == 0
