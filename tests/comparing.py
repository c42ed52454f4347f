"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "topic_log",
    "job_specs",
    "batch_runs",
    "landed_orders",
    "landed_week",
    "lake_tables",
    "table_snapshots",
    "snapshot_files",
    "data_files",
    "storage_listing",
)


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dictionaries, with timestamps as timezone-naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        {name: _strip_timezone(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def to_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as tuples of ``columns`` (all columns by default), sorted with nulls first."""
    rows = (tuple(row[name] for name in columns or row) for row in to_records(result))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(result: DataFrame | pa.Table, column: str) -> list:
    """Return the values of ``column``, sorted with nulls first."""
    return [value for (value,) in to_sorted_tuples(result, column)]


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _normalize_value(value):
    if isinstance(value, float):
        return (
            "NaN" if math.isnan(value) else 0 if abs(value) < 1e-9 else f"{value:.7g}"
        )
    return value


def _count_row_occurrences(result: DataFrame | pa.Table) -> Counter:
    return Counter(
        tuple(map(_normalize_value, row.values())) for row in to_records(result)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names match in order and that rows, including duplicates, match in any order."""
    assert actual.schema.names == expected.schema.names
    actual_counts = _count_row_occurrences(actual)
    expected_counts = _count_row_occurrences(expected)
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert (
        not extra and not missing
    ), f"{extra.total()} rows too many, such as {list(extra)[:3]}; {missing.total()} lacking: {list(missing)[:3]}"


def assert_matches_sql(result: pa.Table, folder: str, statement: str) -> None:
    """Assert that ``result`` matches the DuckDB result on the columns that ``statement`` selects."""
    expected = run_sql(folder, statement)
    assert_same_rows(result.select(expected.column_names), expected)
