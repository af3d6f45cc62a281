"""Helpers for comparing tables as multisets of rows."""

import math

import duckdb

from tallymap.sources.tables import SCHEMAS


def collect_rows(df):
    return df.toArrow().to_pylist()


def connect_duckdb(tables_dir):
    """Open a DuckDB connection with a view for each table in ``tables_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'")
    return connection


def fetch_sql_rows(source, sql):
    """Run ``sql`` against a directory of tables or an open connection and return the rows as dicts."""
    result = (connect_duckdb(source) if isinstance(source, str) else source).execute(
        sql
    )
    column_names = [column[0] for column in result.description]
    return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order. Top-level floats use a tolerance; nested floats must match exactly."""
    actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, source, sql):
    assert_same_rows(collect_rows(df), fetch_sql_rows(source, sql))


def _values_close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_key(row):
    non_float_values = [
        repr(row[name]) for name in sorted(row) if not isinstance(row[name], float)
    ]
    return non_float_values, [
        f"{row[name]:.6g}" for name in sorted(row) if isinstance(row[name], float)
    ]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
