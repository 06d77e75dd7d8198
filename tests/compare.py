"""Helpers for comparing results with reference SQL and with each other, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from demandcast.queries import load_expected_sql
from demandcast.queries.catalog import QUERIES


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB, with a view for each table in the data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
        return pa.table(connection.sql(sql).arrow())


def run_expected_query(name: str, data_dir: str | Path) -> pa.Table:
    """Return the named query's expected result by running its reference SQL on the data directory."""
    return run_sql(load_expected_sql(name), data_dir)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            left != left and right != right
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_cols = [
        field.name
        for field in table.schema
        if field.type != pa.float64() and not pa.types.is_nested(field.type)
    ]
    sorted_table = (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    )
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns, types and rows, comparing floats within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert left == right or _is_close(left, right, tolerance), f"{left} != {right}"


def to_spark(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame, keeping naive timestamps as ``timestamp_ntz``."""
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def to_pandas(result: DataFrame | pa.Table, *sort_cols: str) -> pd.DataFrame:
    """Convert a result to a pandas DataFrame, optionally sorted by the given columns."""
    pdf = (result.toArrow() if isinstance(result, DataFrame) else result).to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


@contextmanager
def started_queries(
    spark: SparkSession, runs: Iterable[tuple[str, str]]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit ``(query name, data directory)`` pairs to a thread pool, since small jobs leave most cores idle."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    try:
        yield {run: pool.submit(run_query, *run) for run in runs}
    finally:
        pool.shutdown(cancel_futures=True)
