"""Helpers for comparing query results regardless of row order."""

import math
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from dateline.sources.tables import SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def evaluate(
    spark, column_fn: Callable[[Column], Column], values: list, dtype="string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"position int, value {dtype}")
    results = collect_rows(df.select("position", column_fn(df.value).alias("result")))
    return [row["result"] for row in sorted(results, key=lambda row: row["position"])]


def run_sql(data_dir: str | Path, sql: str, **extra_tables: list[dict]) -> list[dict]:
    """Run DuckDB SQL with the tables in ``data_dir`` and ``extra_tables`` registered as views."""
    with duckdb.connect() as connection:
        for name, rows in extra_tables.items():
            connection.register(name, pa.Table.from_pylist(rows))
        for name in {*SCHEMAS, "documents"} - extra_tables.keys():
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns match in order and rows match in any order, within float tolerance."""
    actual, expected = (
        sorted(
            map(
                _normalize_row,
                collect_rows(data) if isinstance(data, DataFrame) else data,
            ),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        rows_match = all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        )
        assert (
            rows_match
        ), f"\n     got {str(actual_row)[:600]}\nexpected {str(expected_row)[:600]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_column_values(
    rows: list[dict], columns: str | None, expected: list[tuple]
) -> None:
    """Assert that the space-separated ``columns`` (all if None) match the expected tuples."""
    names = columns.split() if columns else list(rows[0])
    assert_same_rows(
        [{name: row[name] for name in names} for row in rows],
        [dict(zip(names, row, strict=True)) for row in expected],
    )


def _normalize_row(row: dict) -> dict:
    return {
        name: (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )
        for name, value in row.items()
    }


def _sort_key(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        value for value in row.values() if isinstance(value, float)
    ]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return repr(actual) == repr(expected)
