"""Helpers for comparing Spark results against DuckDB."""

from datetime import UTC, datetime
from decimal import Decimal

import duckdb
import pytest

from tallyhouse.schemas import INPUT_TABLES


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    result = connection.sql(sql)
    return result.columns, result.fetchall()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, list):
        return repr(value)
    return float(value) if isinstance(value, Decimal) else value


def _sort_rows(rows):
    """Sort by non-float columns first, so floating-point error does not affect the order."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, with a float tolerance well below one penny."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-11, abs=1e-8) if isinstance(v, float) else v
                for v in expected_row
            )


def assert_matches_sql(df, sql, data_dir, ignore_columns=()):
    """Assert that `df` has the columns and rows of `sql`, excluding `ignore_columns`, which SQL cannot express."""
    columns, rows = run_sql(sql, data_dir)
    actual_df = df.drop(*ignore_columns) if ignore_columns else df
    assert actual_df.columns == columns
    assert_same_rows(actual_df.collect(), rows)
