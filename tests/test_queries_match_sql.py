"""Check that each query with a reference SQL statement returns the same columns and rows."""

import pytest

from hailwind.catalog import get_all_queries
from hailwind.sql_files import load_sql, sql_files
from tests.support import assert_matches_sql, in_parallel, get_selected_names


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    def compare(name):
        assert_matches_sql(
            get_all_queries()[name](spark, data_dir), load_sql(name), data_dir
        )

    with in_parallel(compare, get_selected_names(request)) as futures:
        yield futures


@pytest.mark.parametrize("name", sorted(get_all_queries().keys() & sql_files().keys()))
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
