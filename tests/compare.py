"""Helpers for order-insensitive result comparison with floating-point tolerance."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("polls", "bronze_reports", "silver_reports", "airfields", "airspaces")


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def normalize_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return hashable rows in which NaNs compare equal and timestamps are epoch microseconds."""

    def normalize_value(value):
        if isinstance(value, list):
            return tuple(value)
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in as_arrow(result).columns
    ]
    return list(zip(*[map(normalize_value, column.to_pylist()) for column in columns]))


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        round(value, 5) for value in row if isinstance(value, float)
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = as_arrow(actual), as_arrow(expected)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        *[sorted(normalize_rows(table), key=_sort_key) for table in (actual, expected)]
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
