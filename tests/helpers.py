"""Test helpers for comparing results and running DuckDB SQL over Parquet tables."""

import csv
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples in a deterministic order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted((_plain(row) for row in table.to_pylist()), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        (
            sorted(map(_plain, rows), key=_sort_key)
            if isinstance(rows, list)
            else collect_sorted_rows(rows)
        )
        for rows in (actual, expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _values_close(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (actual, expected): {mismatches[:3]}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan once ``df`` has been collected."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def read_report(path: Path) -> list[dict]:
    """Read a CSV report as dicts that map column names to string values."""
    parts = [part.read_text().splitlines() for part in sorted(path.glob("part-*.csv"))]
    return [row for lines in parts for row in csv.DictReader(lines)]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def _plain(value):
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    if isinstance(value, (tuple, list)):
        return (tuple if isinstance(value, tuple) else list)(map(_plain, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_values_close, left, right))
    return type(left) is type(right) and left == right
