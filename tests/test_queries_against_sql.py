"""Check that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from pitchlab.queries import sql
from pitchlab.queries.catalog import QUERIES
from tests.compare import assert_rows_equal


@pytest.mark.parametrize("query", [name for name in QUERIES if name in sql.names()])
def test_query_matches_reference_sql(league, query):
    expected = league.sql(query)
    assert expected
    assert_rows_equal(league.result(query), expected)
