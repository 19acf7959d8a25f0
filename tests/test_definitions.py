"""Compare every query with its SQL definition on sample data, edge-case data and empty tables."""

import pytest

from shoptrail.catalog import discover_queries
from shoptrail.definitions import load_sql_definitions
from shoptrail.operators import incremental
from tests.builders import write_data_dir
from tests.comparing import assert_same_table, connect_duckdb, query_table

QUERIES = discover_queries()
SQL_DEFINITIONS = load_sql_definitions()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


def assert_matches_sql_definition(spark, name, data_dir):
    definition = SQL_DEFINITIONS[name]
    result = QUERIES[name](spark, data_dir).toArrow()
    for column in definition.omitted:
        assert result[column].null_count == 0
    with connect_duckdb(data_dir) as connection:
        assert_same_table(
            result.drop_columns(list(definition.omitted)),
            query_table(connection, definition.sql),
        )


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_on_sample_data(spark, data_root, name):
    assert_matches_sql_definition(spark, name, str(data_root / "sf0.01"))


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_on_edge_case_data(spark, odd_dir, name):
    assert_matches_sql_definition(spark, name, odd_dir)


@pytest.mark.usefixtures("like_a_cluster")
def test_late_events_merge_matches_sql_without_broadcast(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_BYTES", -1)
    assert_matches_sql_definition(spark, "late_events_merge", odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    if name in SQL_DEFINITIONS:
        assert_matches_sql_definition(spark, name, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []
