"""Tests that every query with reference SQL returns the same result as that SQL."""

import pytest

from curbgrid import reference_sql
from curbgrid.queries import discover_queries
from tests import town as made_up_town
from tests.comparing import assert_same_rows, by_sql
from tests.frames import get_physical_plan

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if reference_sql.exists(name)]
JOIN_HEAVY = [
    "gold_trips_table",
    "trips_single_zone",
    "parcel_trip_join",
    "gold_changes_merge",
    "shareable_trips",
    "stream_gold_trips",
]


def assert_matches_reference_sql(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    expected = by_sql(name, data_dir)
    assert result_df.columns == expected.column_names
    assert "CartesianProduct" not in get_physical_plan(
        result_df
    ) and "NestedLoopJoin" not in get_physical_plan(result_df)
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_shared_tables(spark, city, name):
    assert_matches_reference_sql(spark, name, city)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, town, name):
    assert by_sql(name, town).num_rows > 0
    assert_matches_reference_sql(spark, name, town)


@pytest.mark.parametrize("name", JOIN_HEAVY)
def test_matches_sql_without_broadcast_joins(spark, town, nothing_is_small, name):
    assert_matches_reference_sql(spark, name, town)


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    tables_by_name = {
        name: table.slice(0, 0) for name, table in made_up_town.tables().items()
    }
    return made_up_town.write(tmp_path_factory.mktemp("empty"), tables_by_name)


@pytest.mark.parametrize("name", QUERIES)
def test_row_count_on_empty_tables(spark, empty_tables, name):
    expected_row_counts = {
        "resolution_metrics": 13,
        "optimal_resolution": 2,
        "resolution_join_cost": 5,
        "borough_flow_rollup": 1,
        "approx_distinct_destinations": 1,
    }
    assert len(QUERIES[name](spark, empty_tables).collect()) == expected_row_counts.get(
        name, 0
    )
