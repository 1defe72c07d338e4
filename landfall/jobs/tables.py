"""Schemas and helpers for the shop tables, each stored as ``<name>.parquet`` in a single folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.manifests import MANIFEST_SCHEMA
from landfall.plans.load import load
from landfall.plans.run import Run
from landfall.session import map_concurrently, union_all
from landfall.sources.model import Resource, Source
from landfall.storage.scratch import scratch_folder
from landfall.streaming.runtime import read_parquet_stream

PRIMARY_KEY = ("id",)

PURCHASES_SCHEMA = (
    "id bigint, customer_id bigint, inventory_id bigint, quantity bigint, date string"
)
INVENTORY_SCHEMA = (
    "id bigint, title string, note string, price decimal(12,2), weight double, active boolean, "
    "added_on date, updated_at timestamp_ntz, tags array<string>, "
    "box struct<width: int, height: int, depth: int>"
)
SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "landed_purchases": PURCHASES_SCHEMA,
    "customers": "id bigint, name string, city string",
    "customer_loads": "run_id string, row_no bigint, id bigint, name string, city string",
    "inventory": INVENTORY_SCHEMA,
    "landed_inventory": INVENTORY_SCHEMA,
    "source_resources": "resource string, position int, primary_key array<string>",
    "raw_records": "record_id bigint, resource string, emitted_at timestamp_ntz, payload string",
    "shipment_records": "record_id bigint, payload string",
    "record_batches": "batch_id bigint, resource string, records string",
    "load_runs": (
        "run_id string, workspace_id string, runtime string, finished_at timestamp_ntz, "
        "exit_code int, stdout string"
    ),
    "load_manifests": MANIFEST_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    return read_parquet_stream(spark, table_path(folder, name), SCHEMAS[name])


def build_shop_source(folder: str, *table_names: str) -> Source:
    """Build a source from the given tables, with inferred schemas and ``id`` as the primary key."""
    return Source(
        [
            Resource.of_parquet(name, table_path(folder, name), PRIMARY_KEY)
            for name in table_names
        ]
    )


def resolve_storage_root(spark: SparkSession, root: str | None) -> str:
    """Return ``root`` if provided, otherwise a new folder in the shared scratch space."""
    return root or scratch_folder(spark)


def publish(spark: SparkSession, root: str | None, source: Source) -> Run:
    """Load a source as a new run under the root returned by :func:`resolve_storage_root`."""
    return load(spark, source, resolve_storage_root(spark, root))


def union_table_reports(
    spark: SparkSession,
    table_names: Sequence[str],
    build_report: Callable[[str], DataFrame],
) -> DataFrame:
    """Build a report for each table and union the results, with a leading ``table_name`` column."""

    def build_named_report(name: str) -> DataFrame:
        return build_report(name).select(F.lit(name).alias("table_name"), "*")

    return union_all(map_concurrently(spark, build_named_report, table_names))


def union_published_table_reports(
    run: Run, table_names: Sequence[str], build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply :func:`union_table_reports` to a run's tables, prepending their ``position`` in ``table_names``."""
    reports = union_table_reports(
        run.spark, table_names, lambda name: build_report(run.table(name))
    )
    position = F.array_position(F.lit(list(table_names)), F.col("table_name")) - 1
    return reports.select(position.cast("int").alias("position"), "*")
