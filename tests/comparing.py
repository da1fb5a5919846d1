"""Helpers for comparing Spark results with each other and with DuckDB results."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from postflow.schema import TABLE_SCHEMAS
from postflow.sources.dataset import table_path
from postflow.sql_definitions import load_query_definitions, expand_fragments

SQL_DEFINITIONS = load_query_definitions()

Result = DataFrame | pa.Table


def run_duckdb_query(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect(config={"autoinstall_known_extensions": False}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(expand_fragments(statement)).to_arrow_table()


def rows(result: Result) -> list[tuple]:
    """Return the rows as tuples sorted by their non-float values, with timestamps in UTC."""
    table = _as_arrow(result)
    records = zip(
        *(column.to_pylist() for column in table.cast(_normalise_schema(table)).columns)
    )
    return sorted(records, key=_sort_key_without_floats)


def assert_results_equal(actual: Result, expected: Result) -> None:
    """Assert that schemas and rows match, allowing for floating-point rounding."""
    actual = _as_arrow(actual)
    expected = _as_arrow(expected)
    assert _normalise_schema(actual) == _normalise_schema(
        expected
    ), f"{actual.schema}\n\n{expected.schema}"

    actual_rows = rows(actual)
    expected_rows = rows(expected)
    actual_keys, expected_keys = (
        Counter(map(_sort_key_without_floats, side))
        for side in (actual_rows, expected_rows)
    )
    extra = list(actual_keys - expected_keys)
    missing = list(expected_keys - actual_keys)
    assert not extra and not missing, f"unexpected {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for a, b in zip(actual_row, expected_row):
            assert a == b or math.isclose(
                a, b, rel_tol=1e-9
            ), f"{actual_row} is not {expected_row}"


def assert_matches_sql_definition(
    actual: Result, query_name: str, data_dir: str
) -> None:
    """Assert that ``actual`` matches the query's SQL definition run against ``data_dir``."""
    assert_results_equal(
        actual, run_duckdb_query(data_dir, SQL_DEFINITIONS[query_name])
    )


def _as_arrow(result: Result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_key_without_floats(row: tuple) -> str:
    return repr([... if isinstance(value, float) else value for value in row])


def _normalise_schema(table: pa.Table) -> pa.Schema:
    def normalise_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_list(data_type):
            return pa.list_(data_type.value_type)
        return (
            pa.timestamp("us", "UTC")
            if pa.types.is_timestamp(data_type) and data_type.tz
            else data_type
        )

    return pa.schema(
        [(field.name, normalise_type(field.type)) for field in table.schema]
    )
