"""Helpers for comparing job results with DuckDB queries and Python reference results."""

import math
from collections import defaultdict
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from stallbook.sources.inputs import INPUT_SCHEMAS


def create_duckdb(input_dir):
    """Create an in-process DuckDB connection with each input table registered by name."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.register(name, pq.read_table(f"{input_dir}/{name}.parquet"))
    return connection


def to_row_dicts(result):
    """Convert a DataFrame or DuckDB result to a list of row dictionaries."""
    return (
        result.toArrow() if hasattr(result, "sparkSession") else result.to_arrow_table()
    ).to_pylist()


def assert_same_rows(actual, expected):
    """Assert that rows and duplicate counts match, ignoring order. Floats are compared with a tolerance."""
    actual_groups = _group_rows(actual)
    expected_groups = _group_rows(expected)
    assert (
        list(actual_groups.keys() - expected_groups.keys())[:3]
        == list(expected_groups.keys() - actual_groups.keys())[:3]
    )
    for key, float_rows in expected_groups.items():
        assert len(actual_groups[key]) == len(float_rows), key
        for actual_row, expected_row in zip(
            sorted(actual_groups[key], key=_round_floats),
            sorted(float_rows, key=_round_floats),
        ):
            assert all(
                math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
                for a, b in zip(actual_row, expected_row)
            ), (key, actual_row, expected_row)


def assert_matches_sql(result, connection, sql):
    """Assert that a DataFrame or Arrow table matches a query's columns, types and rows. Return the row count."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    return actual.num_rows


def _column_types(table):
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]


def _group_rows(rows):
    groups = defaultdict(list)
    for row in rows:
        cells = sorted(row.items())
        key = tuple((name, _mask_float(value)) for name, value in cells)
        groups[key].append([value for _, value in cells if isinstance(value, float)])
    return groups


def _mask_float(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return float if isinstance(value, float) else value


def _round_floats(floats):
    return [float(f"{value:.6g}") for value in floats]
