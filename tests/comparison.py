"""Helpers for comparing query results against reference SQL run in DuckDB."""

import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa

from tests.builders import INPUT_TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def describe_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        if pa.types.is_timestamp(data_type):
            return "instant" if data_type.tz else "wall time"
        return str(data_type)

    return [(field.name, describe_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def normalize_timezone(value):
        return (
            value.astimezone(UTC)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    rows = [tuple(map(normalize_timezone, row.values())) for row in table.to_pylist()]
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12)
    return one == other
