"""Spark session helpers. None of them makes lasting changes to the caller's session."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import reduce
from threading import Event
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_CONCURRENCY = 8


def create_child_session(spark: SparkSession) -> SparkSession:
    """Return a session that shares the catalog and starts with the configuration of ``spark``.

    It has its own current namespace and no temporary views, so it can be changed freely.
    """
    child = spark.newSession()
    inherited_conf = child.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_conf.get(name) != value:
            # Application-wide configs can't be set per session, and are already shared.
            with suppress(AnalysisException):
                child.conf.set(name, value)
    return child


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame from another session to ``spark``, preserving its resolved references."""
    view = f"handover_{uuid.uuid4().hex}"
    # Use positional names: a query result can have duplicate column names, but a view can't.
    df.toDF(*(f"c{index}" for index in range(len(df.columns)))).createGlobalTempView(
        view
    )
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        ).toDF(*df.columns)
    finally:
        spark.catalog.dropGlobalTempView(view)


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for any configs not already set on the session."""
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def as_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a ``StructType``, or return an existing one unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of known size from a few in-memory rows, without using Python workers."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    concurrency: int = DEFAULT_CONCURRENCY,
) -> list[Result]:
    """Run one Spark action per item in a thread pool, so that small jobs don't leave the cluster idle.

    Actions start in the order of ``items`` and inherit the caller's job group. After a failure, pending
    actions are skipped, running ones finish, and the error from the earliest failed item is raised.
    """
    failed = Event()

    def run_action(item: Item) -> Result | None:
        if failed.is_set():
            return None
        try:
            return action(item)
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(concurrency) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), item)
            for item in items
        ]
        return [future.result() for future in futures]
