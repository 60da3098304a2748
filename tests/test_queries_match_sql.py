"""Check that each built-in query with reference SQL returns the same rows as DuckDB."""

import pytest

from tests.comparisons import COMPARISON_CASES, SQL
from tests.support import assert_same_table, connect_duckdb


@pytest.mark.parametrize("comparison", COMPARISON_CASES, ids="-".join)
def test_query_matches_reference_sql(request, query_results, comparison):
    data_dir = request.getfixturevalue(f"{comparison.extracts}_dir")
    expected = connect_duckdb(data_dir).sql(SQL[comparison.query]).to_arrow_table()
    assert_same_table(query_results[comparison].result(), expected)
