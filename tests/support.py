"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema


def comparable(value):
    """Convert a value to a hashable form in which NaNs compare equal."""
    if isinstance(value, dict):
        return tuple(map(comparable, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(comparable, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def to_multiset(rows: DataFrame | pa.Table | Iterable) -> Counter:
    """Convert rows to a multiset of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return Counter(
        map(comparable, rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal, reporting a sample of the differences on failure."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:4]}, missing {missing[:4]}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that the schemas (column names, order and types) and rows match."""
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(actual, expected)


def query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
        return connection.sql(sql).to_arrow_table()


def parse_iso_date(text: str | None) -> datetime.date | None:
    """Parse a strict YYYY-MM-DD date, returning None for any other input."""
    try:
        date = datetime.date.fromisoformat(text or "")
    except ValueError:
        return None
    return date if date.isoformat() == text else None


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
