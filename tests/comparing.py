"""Compare results as multisets of rows, with a tolerance for floating-point summation order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "log_lines",
    "topic_messages",
    "delivery_reports",
    "group_commits",
    "turbine_readings",
    "export_lines",
    "turbine_roster",
    "metric_domains",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return sorted row tuples with UTC timestamps, regardless of session or system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_row_sort_key)


def collect_records(df: DataFrame) -> list[dict]:
    return [dict(zip(df.columns, row)) for row in collect_rows(df)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().simpleString()


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | pa.Table | list[tuple]
):
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual, expected = (
        (
            sorted(rows, key=_row_sort_key)
            if isinstance(rows, list)
            else collect_rows(rows)
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return got == wanted


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [
        repr(value.astimezone(UTC) if isinstance(value, datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_keys, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]
