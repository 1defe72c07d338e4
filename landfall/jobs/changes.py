"""Jobs for upserts, incremental loads and change tracking across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.jobs.tables import PRIMARY_KEY, read_table, resolve_storage_root
from landfall.operators import history
from landfall.plans.incremental import IncrementalTable
from landfall.plans.merge import MergeTarget

# Filters that simulate a growing source over four loads; the last load finds no new records.
LOAD_FILTERS = (
    "emitted_at < TIMESTAMP_NTZ '2025-03-01'",
    "emitted_at < TIMESTAMP_NTZ '2025-05-01'",
    "true",
    "true",
)


def merge_customers(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Upsert later runs into a stored customers table and report the changes for each id.

    Returns one row per id, from the latest run that contains it. Rows without an id are
    quarantined.
    """
    target = MergeTarget(spark, resolve_storage_root(spark, root), PRIMARY_KEY)
    if not target.exists():
        target.create(read_table(spark, folder, "customers"))
    target.merge(read_table(spark, folder, "customer_loads"))
    return target.read().drop("row_no")


def incremental_append(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Run four incremental loads from a growing source and report which load wrote each record.

    Each record is stored once, with its payload unchanged. Returns the stored records with their
    payload sizes in bytes.
    """
    source_df = read_table(spark, folder, "raw_records")
    table = IncrementalTable(
        spark, resolve_storage_root(spark, root), key=["record_id"]
    )
    for load_filter in LOAD_FILTERS:
        table.load(source_df.filter(load_filter))
    payload_bytes = F.octet_length("payload").cast("bigint").alias("payload_bytes")
    return table.read().select(
        "record_id", "resource", "emitted_at", payload_bytes, "load_no"
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of customer names and cities for point-in-time lookups by run.

    Returns one row per customer and version, valid from ``from_run`` (inclusive) to ``to_run``
    (exclusive).
    """
    return history.build_version_history(
        read_table(spark, folder, "customer_loads"), PRIMARY_KEY
    )


def changes_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Count each run's incoming customer records by change type.

    Returns one row per run, with counts of keyless, superseded, inserted, unchanged and updated
    records.
    """
    return history.changes_per_run(
        read_table(spark, folder, "customer_loads"), PRIMARY_KEY
    )
