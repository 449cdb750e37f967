"""Check that each query with a SQL equivalent matches DuckDB on the same files and avoids cross joins."""

import re
from importlib import import_module

import pytest

from reelworks.queries.sql_texts import list_sql_queries, load_sql
from tests.support import assert_same_rows, connect_duckdb, get_query_plan

QUERY_MODULES = [
    import_module(f"reelworks.queries.{name}")
    for name in ("catalog", "csv_jobs", "features", "responses", "streams", "updates")
]


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, data_root, name):
    (query,) = (
        getattr(module, name) for module in QUERY_MODULES if hasattr(module, name)
    )
    data_dir = str(data_root / "sf0.01")
    result = query(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result, "simple")
    )
    assert_same_rows(result.toArrow(), connect_duckdb(data_dir), load_sql(name))
