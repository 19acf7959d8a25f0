"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from itertools import compress

import duckdb
import pyarrow as pa

INPUT_TABLES = (
    "queue_messages",
    "bronze_files",
    "silver_events",
    "silver_items",
    "dim_items",
    "dim_users",
    "old_fact_events",
    "old_fact_event_items",
)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def query_table(connection, sql):
    return pa.table(connection.sql(sql))


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same schema and rows, within floating-point tolerance."""
    actual = _normalize_types(actual)
    expected = _normalize_types(expected)
    assert list(actual.schema) == list(expected.schema)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _normalize_types(table):
    def normalize_type(data_type):
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.string()
            if data_type in (pa.large_string(), pa.string_view())
            else data_type
        )

    return table.cast(
        pa.schema((field.name, normalize_type(field.type)) for field in table.schema)
    )


def _sorted_rows(table):
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    non_float_mask = [not pa.types.is_floating(field.type) for field in table.schema]
    return sorted(
        rows,
        key=lambda row: [
            (value is None, value) for value in compress(row, non_float_mask)
        ],
    )


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
