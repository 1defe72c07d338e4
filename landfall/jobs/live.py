"""Streaming jobs that process all available data in the shop tables and return the stored results.

When rerun with the same ``root``, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.jobs.tables import (
    PRIMARY_KEY,
    read_table,
    resolve_storage_root,
    stream_table,
)
from landfall.streaming.records import load_records, track_record_volume
from landfall.streaming.runs import track_run_outcomes, track_run_progress
from landfall.streaming.tables import merge_changes, monitor_key_violations
from landfall.streaming.verify import reconcile


def stream_load_records(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load each incoming record exactly once and report where it was routed.

    Each record has either a destination ``table_name`` or the ``problem`` that caused it to be
    quarantined.
    """
    raw_records = stream_table(spark, folder, "raw_records")
    stream = load_records(
        raw_records,
        read_table(spark, folder, "source_resources"),
        resolve_storage_root(spark, root),
    )
    payload_bytes = F.octet_length("payload").cast("bigint").alias("payload_bytes")
    return stream.catch_up().select(
        "record_id", "table_name", "problem", "emitted_at", payload_bytes
    )


def stream_merge_customers(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Upsert customers from a stream of changes that may arrive out of order.

    Returns each ID's row from its latest run, along with the first run that delivered the ID.
    """
    changes = stream_table(spark, folder, "customer_loads")
    return merge_changes(
        changes, PRIMARY_KEY, resolve_storage_root(spark, root)
    ).catch_up()


def stream_key_check(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Monitor incoming purchases for null, duplicate and conflicting IDs.

    Returns one row per violating ID, with its row count and whether the rows are ``conflicting``.
    """
    purchases = stream_table(spark, folder, "purchases")
    return monitor_key_violations(
        purchases, PRIMARY_KEY, resolve_storage_root(spark, root)
    ).catch_up()


def stream_record_volume(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Monitor hourly record volume and redeliveries per resource.

    ``delivered_rows`` counts every delivery, while ``record_count`` and ``payload_bytes`` count each
    record once.
    """
    raw_records = stream_table(spark, folder, "raw_records")
    return track_record_volume(
        raw_records, resolve_storage_root(spark, root)
    ).catch_up()


def stream_verify_load(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Reconcile source and landed purchases by date while the load is still running.

    Returns, for each date string, the current counts of matched, missing (source only) and unexpected
    (landed only) rows.
    """
    source = stream_table(spark, folder, "purchases")
    landed = stream_table(spark, folder, "landed_purchases")
    return reconcile(
        source, landed, ["date"], resolve_storage_root(spark, root)
    ).catch_up()


def stream_run_progress(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Track each run's progress and whether it finished with all its tables published.

    A run's ``state`` is ``open`` until it has an exit code, then ``failed``, ``complete`` or
    ``entries_missing``.
    """
    runs = stream_table(spark, folder, "load_runs")
    manifests = stream_table(spark, folder, "load_manifests")
    return track_run_progress(
        runs, manifests, resolve_storage_root(spark, root)
    ).catch_up()


def stream_run_outcomes(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Classify runs by exit code and last line of stdout as their log rows arrive.

    A run's ``status`` is ``ok``, ``no_summary``, ``failed`` or ``unfinished``. An ``ok`` run also has the
    table count and namespace from its summary.
    """
    outcomes = track_run_outcomes(
        stream_table(spark, folder, "load_runs"), resolve_storage_root(spark, root)
    )
    return outcomes.catch_up().drop("started_at")
