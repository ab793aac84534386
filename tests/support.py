"""Test helpers for comparing results and querying staged tables with DuckDB."""

import math
import os
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillhouse.queries import load_sql_definitions
from tillhouse.sources.feeds import FEEDS

SQL = load_sql_definitions()


def sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(folder: str, statement: str, rows: str = "true") -> pa.Table:
    """Run a DuckDB statement against the staged tables in a folder, each filtered by the ``rows`` predicate."""
    with duckdb.connect() as connection:
        for table in (*[f"{feed.name}_feed" for feed in FEEDS], "landing_lines"):
            path = Path(folder) / f"{table}.parquet"
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{source}' WHERE {rows}"
            )
        return pa.table(connection.sql(statement))


def get_parquet_codecs(folder: str | Path) -> set[str]:
    """Return the compression codecs of the non-empty Parquet files in a folder and its subfolders."""
    footers = [pq.read_metadata(path) for path in Path(folder).rglob("*.parquet")]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return value


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error cannot reorder rows that differ in them."""
    exact_values = [repr(None if isinstance(value, float) else value) for value in row]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with timestamps normalized to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted((_normalize_value(row) for row in table.to_pylist()), key=_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace(", tz=UTC", "")) for field in table.schema
    ]


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that rows match in any order. Also compare column names and types unless ``expected`` is a list."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, list):
        expected_rows = sorted(expected, key=_sort_key)
    else:
        expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
        assert _get_column_types(actual) == _get_column_types(
            expected
        ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
        expected_rows = collect_sorted_rows(expected)
    actual_rows = collect_sorted_rows(actual)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
