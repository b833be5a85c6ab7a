"""Helpers for comparing Spark and DuckDB results computed from the same files."""

import io
import math
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from tillroll.session import run_concurrently


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run `sql` in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_glob).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so rounding errors do not affect the order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [
        (f.name, "ascending") for f in fields if not pa.types.is_nested(f.type)
    ]
    return list(
        zip(*(column.to_pylist() for column in table.sort_by(sort_keys).columns))
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding errors."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for row, ref_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == ref_row or _values_match(row, ref_row), f"{row} is not {ref_row}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    assert_same_table(result_df.toArrow(), run_sql(sql, data_dir))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply `func` to each item concurrently, since Spark jobs on small tables are mostly idle."""
    return run_concurrently(spark, *(partial(func, item) for item in items))


def collect_sorted_results(
    spark: SparkSession, data_dir: str, *queries: Callable
) -> list[list[Row]]:
    """Run the queries concurrently and return the sorted rows of each."""
    return map_concurrently(
        spark, lambda query: sorted(query(spark, data_dir).collect()), queries
    )
