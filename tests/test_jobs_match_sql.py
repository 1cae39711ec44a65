"""Check each job against its reference SQL, where it has one, on sample, edge-case and empty tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from ledgerlens.plans.catalog import all_jobs, sql_statements
from tests.comparing import assert_same_rows, get_query_plan, run_duckdb_query
from tests.sessions import STRESS_SETTINGS, create_session_with_settings

STATEMENTS = sql_statements()
SETTINGS = {"sample_dir": {}, "odd_dir": STRESS_SETTINGS, "empty_dir": {}}
UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


class Result(NamedTuple):
    columns: list[str]
    rows: list[tuple]
    plan: str


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Map each selected test case to a future of its `Result`.

    Jobs run concurrently because a single small job leaves most cores idle.
    """

    def run_job(name: str, data_dir: str, settings: dict[str, str]) -> Result:
        result_df = all_jobs()[name](
            create_session_with_settings(spark, settings), data_dir
        )
        return Result(result_df.columns, result_df.collect(), get_query_plan(result_df))

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(
            run_job, name, request.getfixturevalue(tables), SETTINGS[tables]
        )
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(request, results, name, tables):
    expected_columns, expected_rows = run_duckdb_query(
        STATEMENTS[name], request.getfixturevalue(tables)
    )
    columns, rows, plan = results[name, tables].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    assert rows or tables == "empty_dir"
    assert not re.search(UNSCALABLE_OPERATORS, plan)


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in all_jobs() if name not in STATEMENTS]
)
def test_job_without_reference_sql_handles_edge_case_and_empty_tables(
    results, name, tables
):
    _, rows, plan = results[name, tables].result()
    assert rows or tables == "empty_dir"
    assert not re.search(UNSCALABLE_OPERATORS, plan)
