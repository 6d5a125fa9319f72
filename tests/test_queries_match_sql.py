"""Verify that each query with a SQL equivalent returns the same results as that SQL on realistic and edge-case data."""

import pytest

from tillhouse.queries.plain_sql import list_sql_queries


@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_its_statement(comparisons, name, tables):
    comparisons[name, tables].result()
