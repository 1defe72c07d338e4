"""Reports on run manifests, which contain one entry for each table a run publishes.

Input columns follow :data:`MANIFEST_SCHEMA`. An entry may be logged more than once: rows with the
same ``run_id`` and ``position`` are duplicates and are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.columns import count_rows, sum_or_zero

MANIFEST_SCHEMA = (
    "run_id string, position int, table_name string, label string, location string, "
    "row_count bigint, size_bytes bigint, published_at timestamp_ntz, "
    "layout array<struct<name: string, type: string>>"
)


def deduplicate_entries(manifests: DataFrame, *columns: str) -> DataFrame:
    """Return distinct entries, keeping only ``run_id``, ``position`` and the given columns."""
    return manifests.select("run_id", "position", *columns).distinct()


def run_totals(manifests: DataFrame) -> DataFrame:
    """Return ``table_count``, ``total_rows``, ``total_bytes`` and ``last_table`` for each run."""
    return (
        deduplicate_entries(manifests, "table_name", "row_count", "size_bytes")
        .groupBy("run_id")
        .agg(
            F.expr("int(count(*)) AS table_count"),
            sum_or_zero("row_count").alias("total_rows"),
            sum_or_zero("size_bytes").alias("total_bytes"),
            F.expr("max_by(table_name, position) AS last_table"),
        )
    )


def run_summaries(manifests: DataFrame) -> DataFrame:
    """Return each run's JSON summary, the table names parsed from it, and the run's totals."""
    per_run = (
        deduplicate_entries(manifests, "table_name", "row_count", "size_bytes")
        .groupBy("run_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, table_name))).table_name AS tables"
            ),
            sum_or_zero("row_count").alias("total_rows"),
            sum_or_zero("size_bytes").alias("total_bytes"),
        )
    )
    return (
        per_run.selectExpr("*", "to_json(struct(tables)) AS summary")
        .selectExpr(
            "*", "from_json(summary, 'tables array<string>').tables AS table_names"
        )
        .selectExpr(
            "run_id",
            "summary",
            "table_names",
            "size(table_names) AS table_count",
            "total_rows",
            "total_bytes",
        )
    )


def volume_by_day(manifests: DataFrame) -> DataFrame:
    """Return the published volume and cumulative ``stored_bytes`` for each table name and day.

    Entries without a timestamp are grouped under a null day that sorts last. The running total is computed
    over daily aggregates, so its window holds one row per day regardless of how many entries a table has.
    """
    daily_totals = (
        deduplicate_entries(
            manifests, "table_name", "row_count", "size_bytes", "published_at"
        )
        .groupBy("table_name", F.expr("date(published_at) AS day"))
        .agg(
            count_rows().alias("dataset_count"),
            F.expr("count_if(row_count = 0) AS empty_count"),
            sum_or_zero("row_count").alias("total_rows"),
            sum_or_zero("size_bytes").alias("total_bytes"),
        )
    )
    cumulative_window = Window.partitionBy("table_name").orderBy(
        F.asc_nulls_last("day")
    )
    return daily_totals.withColumn(
        "stored_bytes", F.sum("total_bytes").over(cumulative_window)
    )
