"""Tests that each query matches its reference SQL on ordinary, very dirty and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.errors import NoReportsError
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.comparison import (
    assert_matches_sql,
    get_physical_plan,
    queries_with_sql,
    written_plans,
)

QUERIES = queries_with_sql()
QUERIES_REQUIRING_REPORTS = {
    "scan_reports",
    "newest_report",
    "extract_reports",
    "elt_run",
    "elt_reset_run",
    "elt_resume_after_stop",
}
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython"
)


def assert_scales(plan: str) -> None:
    assert not UNSCALABLE_OPERATOR_PATTERN.search(plan)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, tmp_path_factory):
    """Run the selected comparisons concurrently, since no single one saturates the cores."""
    data_dirs = {
        "ordinary": str(data_root / "sf0.01"),
        "dirty": write_tables(
            tmp_path_factory.mktemp("dirty"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }

    def run_comparison(name: str, tables: str) -> None:
        query, sql = QUERIES[name]
        result_df = query(spark, data_dirs[tables])
        assert_matches_sql(result_df, sql, data_dirs[tables])
        assert_scales(get_physical_plan(result_df))

    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected_cases = [item.callspec.params for item in module_tests]
    pool = ThreadPoolExecutor(6)
    with written_plans(assert_scales):
        yield {
            (case["name"], case["tables"]): pool.submit(run_comparison, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["ordinary", "dirty", "empty"])
def test_query_matches_reference_sql(comparisons, name, tables):
    if tables == "empty" and name in QUERIES_REQUIRING_REPORTS:
        with pytest.raises(NoReportsError):
            comparisons[name, tables].result()
    else:
        comparisons[name, tables].result()
