"""Track runs from streams of manifest entries and completion events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import sum_or_zero
from landfall.operators.runs import run_outcomes
from landfall.streaming.copies import deduplicate_by_key
from landfall.streaming.runtime import (
    Stream,
    create_append_stream,
    create_upsert_stream,
)

# n distinct positions cover 0 to n - 1 without gaps if the minimum is 0 and the maximum is n - 1.
_STATE_EXPR = """
    CASE WHEN max(exit_code) IS NULL THEN 'open'
         WHEN max(exit_code) <> 0 THEN 'failed'
         WHEN min(position) = 0 AND max(position) = count(position) - 1 THEN 'complete'
         ELSE 'entries_missing' END AS state
"""


def track_run_outcomes(runs: DataFrame, folder: str) -> Stream:
    """Append the :func:`~landfall.operators.runs.run_outcomes` of log rows as they arrive.

    The log has one row per run and each outcome depends only on that row, so no state or shuffle is needed.
    """
    return create_append_stream(run_outcomes(runs), folder, "outcomes")


def track_run_progress(runs: DataFrame, manifests: DataFrame, folder: str) -> Stream:
    """Upsert each run's ``state`` and the number of tables and rows it has published so far.

    The streams are unioned and aggregated instead of joined, so either can lag the other indefinitely.
    """
    entries_df = manifests.select("run_id", "position", "row_count", "published_at")
    events_df = deduplicate_by_key(entries_df, ["run_id", "position"]).unionByName(
        runs.select("run_id", "exit_code"), allowMissingColumns=True
    )
    progress_df = events_df.groupBy("run_id").agg(
        F.expr(_STATE_EXPR),
        F.expr("int(count(position)) AS table_count"),
        sum_or_zero("row_count").alias("total_rows"),
        F.max("published_at").alias("last_published_at"),
    )
    return create_upsert_stream(progress_df, folder, ["run_id"])
