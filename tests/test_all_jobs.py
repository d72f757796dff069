"""Run every job against the sample tables, a dirty and skewed copy of them, and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from bitacora.cli import find_jobs
from tests.support.landed import land, write_dirty_copy
from tests.support.plans import written_plans
from tests.support.stated import SqlReference

JOBS = {name: job for name, job in find_jobs().items() if name != "finish_run"}
SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")


class JobResult(NamedTuple):
    rows: pa.Table
    plan: str


def normalized_column_types(table):
    """Return each column's type, ignoring integer width because DuckDB infers it differently from Spark."""
    return {
        field.name: (
            "whole"
            if pa.types.is_integer(field.type) or field.type == pa.decimal128(38, 0)
            else field.type
        )
        for field in table.schema
    }


@pytest.fixture(scope="module", params=["sample", "rough", "empty"])
def tables_dir(request, small_dir, medium_dir, tmp_path_factory):
    if request.param == "sample":
        return medium_dir
    tmp_dir = tmp_path_factory.mktemp(request.param)
    return (
        write_dirty_copy(small_dir, tmp_dir)
        if request.param == "rough"
        else land(tmp_dir)
    )


@pytest.fixture(scope="module")
def stored_plans(tables_dir):
    with written_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def outcomes(spark, tables_dir, stored_plans):
    """Return a future for each job's result. Jobs run concurrently because a single job leaves most cores idle."""

    def run_job(job):
        result_df = job(spark, tables_dir)
        return JobResult(
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, job) for name, job in JOBS.items()}


@pytest.fixture(scope="module")
def stated(tables_dir):
    return SqlReference(tables_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_without_cross_joins_or_row_wise_udfs(name, outcomes):
    assert not SLOW_OPERATORS.search(outcomes[name].result().plan)


def test_intermediate_writes_avoid_cross_joins_and_row_wise_udfs(
    outcomes, stored_plans
):
    assert len(stored_plans) > len(outcomes) and not list(
        filter(SLOW_OPERATORS.search, stored_plans)
    )
