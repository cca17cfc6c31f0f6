"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tickstrata.sources.datasets import INPUT_TABLES, input_path

NAN, INF = math.nan, math.inf
BASE_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(minutes: float = 0, **more: float) -> datetime:
    """Return the timestamp at the given offset from BASE_TIME."""
    return BASE_TIME + timedelta(minutes=minutes, **more)


def tick(
    minute: float,
    price: float = 1.0,
    arrives: float = 0,
    topic: str = "a",
    volume: float = 1.0,
):
    """Build a bronze row with event and ingestion times given in minutes from BASE_TIME."""
    return topic, f"t{minute}", float(price), float(volume), at(minute), at(arrives)


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_data_dir(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            input_path(str(data_dir), name),
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{input_path(data_dir, name)}')"
            )
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, preserving row order and keeping timestamps timezone-aware."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return list(result)


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    floats = [
        (v != v, 0.0 if v != v else float(f"{v:.9g}"))
        for v in row
        if isinstance(v, float)
    ]
    return [
        (is_null, type(value).__name__, value) for is_null, value in non_floats
    ], floats


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match as multisets, tolerating floating-point error from summation order."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}, wanted {expected_row}; {len(actual)} rows against {len(expected)}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
