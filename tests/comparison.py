"""Helpers for comparing Spark results with each other or with DuckDB query results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet file in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples, with timezone-aware timestamps in UTC regardless of system or session time zone."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        c.cast(pa.timestamp("us", "UTC")) if getattr(c.type, "tz", None) else c
        for c in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns], strict=True))


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        str(value) if value is not None else "\0"
        for value in row
        if not isinstance(value, float)
    ]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    expected = (
        to_tuples(expected) if isinstance(expected, DataFrame | pa.Table) else expected
    )
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            matches
        ), f"found {actual_row} among {len(actual_rows)} rows, wanted {expected_row} among {len(expected_rows)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"found {_get_column_types(actual)}, wanted {_get_column_types(expected)}"
    assert_rows_equal(actual, expected)
