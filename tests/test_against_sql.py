"""Check that every job with a reference SQL statement returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from farelake.cli import JOBS
from tests import rows
from tests.comparing import assert_matches_sql
from tests.statements import get_reference_sql

JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]
END_TO_END_JOBS = [
    name for name in JOBS_WITH_SQL if not JOBS[name].__module__.endswith("_steps")
]
CASES = [("awkward", name) for name in JOBS_WITH_SQL]
CASES += [(tables, name) for tables in ("sample", "empty") for name in END_TO_END_JOBS]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, small_dir, tmp_path_factory):
    """Run the selected cases concurrently, since one job on small tables leaves most cores idle."""
    empty_dir = rows.write_tables(tmp_path_factory.mktemp("empty"), {})
    data_dirs = {"awkward": awkward_dir, "sample": small_dir, "empty": empty_dir}

    def compare(tables: str, name: str) -> list[tuple]:
        data_dir = data_dirs[tables]
        return assert_matches_sql(
            JOBS[name](spark, data_dir), get_reference_sql(name), data_dir
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        item.nodeid: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_matches_reference_sql(request, comparisons, tables, name):
    compared_rows = comparisons[request.node.nodeid].result()
    assert (
        compared_rows or tables != "awkward"
    ), f"the awkward tables give {name} nothing to do"
