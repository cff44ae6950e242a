"""Test helpers for comparing Spark results with DuckDB results and plain Python values."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.loading import check_records
from tillwise.plans.clustering_sql import STANDARDIZED_FEATURES

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the data directory."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        pattern = table_path / "**" / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{pattern}'")
    return connection


def query(sql: str, data_dir: str | Path) -> pd.DataFrame:
    """Run a DuckDB query against the tables in the data directory."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def index_by_customer(df: DataFrame | pd.DataFrame) -> pd.DataFrame:
    """Return a pandas DataFrame indexed and sorted by ``customer_id``, which must be unique."""
    pdf = df.toPandas() if isinstance(df, DataFrame) else df
    return pdf.set_index("customer_id", verify_integrity=True).sort_index()


def compute_reference_z_scores(data_dir: str | Path) -> pd.DataFrame:
    """Compute the five feature z-scores for each customer in DuckDB."""
    return index_by_customer(query(STANDARDIZED_FEATURES, data_dir))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between two sets of points."""
    return sum(
        np.subtract.outer(a, b) ** 2
        for a, b in zip(np.asarray(left).T, np.asarray(right).T)
    )


def get_data_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map each part file under a directory to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point summation error."""
    actual_rows, expected_rows = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_equal, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ, such as (got, wanted) {mismatches[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the column names, types and rows match a DuckDB query over the same tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types)), (
            df.dtypes,
            expected.columns,
            expected_types,
        )
        assert_rows_equal(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_validated_records(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch, module: str
) -> Accumulator:
    """Patch the module's ``check_records`` to count parsed CSV records in an accumulator, including recomputations."""
    record_count = spark.sparkContext.accumulator(0)

    def count_records(batches: Iterator) -> Iterator:
        for batch in batches:
            record_count.add(len(batch))
            yield batch

    def count_and_check_records(records_df: DataFrame, *options: bool) -> DataFrame:
        return check_records(
            records_df.mapInArrow(count_records, records_df.schema), *options
        )

    monkeypatch.setattr(f"{module}.check_records", count_and_check_records)
    return record_count


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            math.inf if math.isnan(value) else round(value, 4)
            for value in row
            if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
