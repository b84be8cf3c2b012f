"""Helpers for comparing a job's result with its DuckDB reference query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from offblock.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, non-nested types and rows match, ignoring row order."""
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(left.type) or left.type == right.type
        ), f"{left} is not {right}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, left, right)), f"{left} is not {right}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(result.toArrow(), run_sql(sql, data_dir))
