"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import importlib
import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from tillstream.cli.reports import available_plans
from tillstream.schemas import TABLE_SCHEMAS
from tillstream.sources.tables import table_path

PLANS = available_plans()

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_reference_sql(plan_name: str) -> str | None:
    """Return the reference query for a plan, or None if it has no exact SQL equivalent."""
    module, _, function = plan_name.partition(".")
    if module == "predictions":
        return None
    return getattr(
        importlib.import_module(f"tillstream.plans.{module}_sql"),
        function.upper(),
        None,
    )


def connect(data_dir: str):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
        )
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def _sort_key(row: Sequence) -> list:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [repr(non_float_keys), [value for value in row if isinstance(value, float)]]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``result_df`` has the same column names, column types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result_df.collect(), expected.fetchall())
