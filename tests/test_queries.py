"""Test built-in queries against reference SQL on sample, edge-case (partitioned as if large) and empty tables."""

import pytest

from platewise.plans.catalog import QUERIES
from tests.comparing import assert_same_table, run_sql, sql_for

EXACT_QUERIES = [name for name in QUERIES if sql_for(name)]


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(runs, tables, name):
    result = runs.result(tables, name)
    assert_same_table(result, run_sql(runs.folders[tables], sql_for(name)))
    assert tables == "empty" or result.num_rows > 0


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["odd"])
def test_intermediate_and_final_plans_avoid_cross_joins_and_row_wise_udfs(
    runs, tables, name
):
    plans = runs.plans(tables, name)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plans
    ]
    assert name != "recommend_everyone" or "FlatMapGroupsInArrow" in plans
