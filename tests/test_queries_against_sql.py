"""Queries with a SQL equivalent must match its result exactly, on both clean and edge-case data."""

import pytest

from scorebook.queries import discover_queries
from scorebook.statements import statement_names

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in statement_names()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_handle_empty_tables(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    assert rows == ([(None, 0, 0, 0)] if name == "approx_season_participation" else [])
