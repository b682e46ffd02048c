"""Tests that every query handles empty input tables."""

import pytest

from hailwind.catalog import get_all_queries
from tests.support import in_parallel, get_physical_plan, get_selected_names

# These queries return rows for rules, columns or global aggregates, even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "driver_earnings": 1,
    "fleet_kpis": 1,
    "fleet_topic_to_dashboard": 1,
    "gps_contract_check": 5,
    "gps_quality_suite": 4,
    "post_malformed_policy": 3,
    "trip_completeness_gate": 1,
    "trip_describe": 7,
    "trip_fare_model": 1,
    "trip_quartiles_approx": 16,
    "trip_table_profile": 12,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, empty_dir):
    def run_query(name):
        result = get_all_queries()[name](spark, empty_dir)
        return result.dtypes, get_physical_plan(result), result.collect()

    with in_parallel(run_query, get_selected_names(request)) as futures:
        yield futures


@pytest.mark.parametrize("name", sorted(get_all_queries()))
def test_query_on_empty_tables(outcomes, name):
    dtypes, plan, rows = outcomes[name].result()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    count_columns = {column for column, dtype in dtypes if dtype == "bigint"} - {
        "driver_id"
    }
    assert all(row[column] == 0 for row in rows for column in count_columns)
