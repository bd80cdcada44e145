"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

import math

import duckdb
from pyspark.sql import DataFrame

from pitchlab.queries import sql

TABLES = "match_events match_records feed_lines players teams register_lines requests".split()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_metric(df: DataFrame, metric_name: str) -> int:
    """Sum a metric over all file scans. ``df`` must already be collected, with a non-adaptive plan."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (leaves.apply(index).metrics() for index in range(leaves.size()))
    return sum(
        scan.apply(metric_name).value() for scan in metrics if scan.contains("numFiles")
    )


def rows_scanned(df: DataFrame) -> int:
    return scan_metric(df, "numOutputRows")


def index_by_key(rows: list[dict], *key: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def run_duckdb(data_dir: str, statement: str, tables: list[str] = TABLES) -> list[dict]:
    """Run SQL in DuckDB over the tables in a directory."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(statement).to_arrow_table().to_pylist()


def run_reference_sql(data_dir: str, query_name: str) -> list[dict]:
    """Run one of the library's reference SQL statements in DuckDB."""
    return run_duckdb(data_dir, sql.build_statement(query_name))


def _sort_key(value, digits: int | None):
    if isinstance(value, dict):
        return 1, [_sort_key(value[name], digits) for name in sorted(value)]
    if isinstance(value, list):
        return 1, [_sort_key(item, digits) for item in value]
    if isinstance(value, float):
        return 1, 0 if digits is None else round(value, digits)
    return (0, 0) if value is None else (1, value)


def close(first, second) -> bool:
    """Compare two values recursively, with a tolerance for floating-point numbers."""
    if isinstance(first, dict) and isinstance(second, dict):
        return first.keys() == second.keys() and all(
            close(first[k], second[k]) for k in first
        )
    if isinstance(first, list) and isinstance(second, list):
        return len(first) == len(second) and all(map(close, first, second))
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-10)
    return first == second


def assert_rows_equal(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=lambda row: (_sort_key(row, None), _sort_key(row, 6)),
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert close(
            actual_row, expected_row
        ), f"\n got {actual_row}\nwant {expected_row}"
    assert len(actual) == len(expected)
