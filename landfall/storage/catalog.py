"""Manage namespaces and labelled tables in the Spark catalog."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.errors import AlreadyExistsError, InvalidNameError, NotFoundError
from landfall.functions.columns import quote_identifier
from landfall.storage import files

# Names are also used in paths, so restrict them to path-safe characters.
SAFE_NAME = re.compile(r"[a-z_][a-z0-9_]*")


def is_safe_name(name: str) -> bool:
    """Return whether ``name`` is a valid table or namespace name."""
    return SAFE_NAME.fullmatch(name) is not None


def require_safe_name(name: str) -> str:
    """Return ``name`` if it is valid; otherwise raise ``InvalidNameError``."""
    if not is_safe_name(name):
        raise InvalidNameError(f"{name!r} doesn't match {SAFE_NAME.pattern}")
    return name


def qualified_name(namespace: str, name: str) -> str:
    """Return the qualified table name, quoted for use in SQL."""
    return f"{quote_identifier(require_safe_name(namespace))}.{quote_identifier(require_safe_name(name))}"


def namespace_exists(spark: SparkSession, namespace: str) -> bool:
    """Return whether the namespace exists in the catalog."""
    return spark.catalog.databaseExists(require_safe_name(namespace))


def create_namespace(spark: SparkSession, namespace: str, root: str) -> None:
    """Create an empty namespace.

    The namespace directory under ``root`` contains no data, so dropping the namespace never deletes
    table files.
    """
    if namespace_exists(spark, namespace):
        raise AlreadyExistsError(f"namespace {namespace} already exists")
    location = files.qualify_path(spark, f"{root}/namespaces/{namespace}")
    spark.sql(
        f"CREATE NAMESPACE {quote_identifier(namespace)} LOCATION :location",
        {"location": location},
    )


def require_available_names(
    spark: SparkSession, namespace: str, table_names: Iterable[str]
) -> None:
    """Raise if the namespace is missing or any table name is invalid or already in use."""
    if not namespace_exists(spark, namespace):
        raise NotFoundError(f"there is no namespace {namespace}")
    for name in table_names:
        if spark.catalog.tableExists(qualified_name(namespace, name)):
            raise AlreadyExistsError(
                f"namespace {namespace} already has a table {name}"
            )


def register_dataset(
    spark: SparkSession,
    namespace: str,
    name: str,
    location: str,
    label: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Register existing Parquet data as an external table and return the table as a DataFrame.

    Subdirectories such as ``month=2025-01`` become partition columns, placed after the data columns.
    """
    table = qualified_name(namespace, name)
    path = files.qualify_path(spark, location)
    try:
        df = spark.catalog.createTable(
            table, path, "parquet", schema, description=label
        )
    except AnalysisException:
        # Raise the library's own exceptions for a missing namespace or an existing table.
        require_available_names(spark, namespace, [name])
        raise
    # When partition columns are inferred, partitions must be registered in the catalog before they can be read.
    if schema is None and _get_table_detail(spark, table, "partition_columns"):
        spark.catalog.recoverPartitions(table)
        return spark.table(table)
    return df


def registered_label(spark: SparkSession, namespace: str, name: str) -> str:
    """Return the label the table was registered with."""
    return spark.catalog.getTable(qualified_name(namespace, name)).description


def is_registered_at(
    spark: SparkSession, namespace: str, name: str, location: str
) -> bool:
    """Return whether the table exists and points to exactly this location."""
    table = qualified_name(namespace, name)
    if not spark.catalog.tableExists(table):
        return False
    table_location = _get_table_detail(spark, table, "location")
    return bool(table_location) and files.qualify_path(
        spark, table_location
    ) == files.qualify_path(spark, location)


def _get_table_detail(spark: SparkSession, table: str, name: str) -> str | None:
    details_df = spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON")
    return details_df.select(F.get_json_object("json_metadata", f"$.{name}")).first()[0]
