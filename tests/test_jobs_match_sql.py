"""Check that every job with a reference SQL query returns the same rows as that query.

Also check that no table write uses a cross join or a row-at-a-time Python UDF.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from viewtally.jobs import all_jobs, load_reference_sql
from viewtally.sources.tables import StoredTable

JOBS_WITH_SQL = {
    name: job for name, job in all_jobs().items() if load_reference_sql(job)
}


@pytest.fixture(scope="module")
def checked_writes():
    def check_plan_and_write(table, df, original_write=StoredTable._write):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        return original_write(table, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_write", check_plan_and_write)
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, messy_dir, checked_writes):
    """Run the selected comparisons concurrently, since a single small job leaves cores idle."""
    data_dirs = {"sample": sample_dir, "messy": messy_dir}

    def compare(name, inputs):
        job = JOBS_WITH_SQL[name]
        data_dir = data_dirs[inputs]
        return assert_matches_sql(
            job(spark, data_dir), load_reference_sql(job), data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["inputs"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("inputs", ["sample", "messy"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, inputs):
    row_count = comparisons[name, inputs].result()
    assert row_count > 0
