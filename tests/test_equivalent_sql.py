"""Tests that each query with a SQL equivalent returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from farelake.registry import QUERIES, equivalent_sql, has_sql
from tests.comparison import assert_matches_sql, get_physical_plan

FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, messy_dir):
    """Run the selected comparisons concurrently, since each uses only one core on small tables."""
    data_dirs = {"sample": data_root / "sf0.001", "messy": messy_dir}

    def compare_with_sql(name, tables):
        result_df = QUERIES[name](spark, str(data_dirs[tables]))
        assert_matches_sql(result_df, data_dirs[tables], equivalent_sql(name))
        return result_df

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare_with_sql, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(filter(has_sql, QUERIES)))
@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_query_matches_equivalent_sql(comparisons, name, tables):
    plan = get_physical_plan(comparisons[name, tables].result())
    assert not any(operator in plan for operator in FORBIDDEN_PLAN_OPERATORS)
