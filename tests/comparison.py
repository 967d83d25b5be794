"""Helpers for comparing Spark results with each other and with DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starkiln.schemas import ARCHIVE, SOURCES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for table in (*SOURCES, ARCHIVE):
        path = Path(data_dir) / f"{table}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS FROM '{file_pattern}'")
    return connection


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples, comparing floats last so rounding errors don't reorder them."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    tuples = [tuple(row) for row in rows]
    float_indices = {
        i for row in tuples for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        column_order = sorted(range(len(row)), key=float_indices.__contains__)
        return [(row[i] is not None, row[i]) for i in column_order]

    return sorted(tuples, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        rows_match = len(got) == len(wanted) and all(map(_values_match, got, wanted))
        assert rows_match, f"{got} instead of {wanted}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert (
            result_df.dtypes == expected_dtypes
        ), f"{result_df.dtypes} instead of {expected_dtypes}"
        assert_same_rows(result_df, expected.fetchall())


def measure_exchange_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the row count of each shuffle and broadcast exchange."""

    def collect_row_counts(plan) -> list[int]:
        leaves, counts = plan.collectLeaves(), []
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName().endswith("QueryStage"):
                stage_row_count = int(str(leaf.getRuntimeStatistics().rowCount().get()))
                counts += [*collect_row_counts(leaf.plan()), stage_row_count]
        return counts

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return collect_row_counts(execution.executedPlan().executedPlan().plan())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
