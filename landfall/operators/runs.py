"""Reports on the run log, alone or joined with the manifests.

The run log has one row per ``run_id``, with the ``workspace_id`` that owns the run, its ``runtime``,
its ``stdout``, and its ``finished_at`` and ``exit_code``, which are null if the run was lost.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import json_cells as cells
from landfall.functions.columns import evaluate_once
from landfall.functions.run_ids import started_at
from landfall.operators.manifests import deduplicate_entries, run_totals

SUCCEEDED = "exit_code = 0"


def run_outcomes(runs: DataFrame) -> DataFrame:
    """Return each run's start time and status: ``ok``, ``no_summary``, ``failed`` or ``unfinished``.

    A run is ``ok`` if it exited with 0 and its last line of output is a summary.
    """
    status = F.expr(f"""CASE WHEN exit_code IS NULL THEN 'unfinished'
                 WHEN NOT ({SUCCEEDED}) THEN 'failed'
                 WHEN tables IS NULL THEN 'no_summary'
                 ELSE 'ok' END AS status""")
    return _with_summary(runs).select(
        "run_id",
        started_at("run_id").alias("started_at"),
        status,
        "last_line",
        F.array_size("tables").alias("table_count"),
        "sandbox_id",
    )


def reconcile_summaries(runs: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the positions at which an ``ok`` run's summary and manifest entries list different tables."""
    # The outer explode keeps one row for a run with an empty summary, so it still counts as ok.
    reported_tables = (
        _with_summary(runs.filter(SUCCEEDED))
        .filter("tables IS NOT NULL")
        .select(
            "run_id", F.posexplode_outer("tables").alias("position", "reported_table")
        )
    )
    ok_runs = reported_tables.filter("ifnull(position, 0) = 0").select("run_id")
    recorded_tables = deduplicate_entries(manifests, "table_name").withColumnRenamed(
        "table_name", "recorded_table"
    )
    return (
        reported_tables.join(recorded_tables, ["run_id", "position"], "full")
        .filter("reported_table IS DISTINCT FROM recorded_table")
        .join(ok_runs, "run_id", "left_semi")
        .selectExpr(
            "*",
            """CASE WHEN recorded_table IS NULL THEN 'not_recorded'
                    WHEN reported_table IS NULL THEN 'not_reported'
                    ELSE 'different_name' END AS problem""",
        )
    )


def find_partial_loads(runs: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the runs that published tables but did not succeed, with their orphaned row and byte counts."""
    known_runs = runs.selectExpr(
        "run_id", "workspace_id", "exit_code", "true AS is_known"
    )
    return (
        run_totals(manifests)
        .join(known_runs, "run_id", "left")
        .filter(f"({SUCCEEDED}) IS NOT TRUE")
        .selectExpr(
            "run_id",
            "workspace_id",
            """CASE WHEN is_known IS NULL THEN 'unknown_run'
                    WHEN exit_code IS NULL THEN 'unfinished'
                    ELSE 'failed' END AS status""",
            "exit_code",
            "table_count",
            "last_table",
            "total_rows AS stranded_rows",
            "total_bytes AS stranded_bytes",
        )
    )


def expired_runs(
    runs: DataFrame,
    manifests: DataFrame,
    max_age: datetime.timedelta,
    retain_per_workspace: int,
) -> DataFrame:
    """Return the runs eligible for cleanup and the storage it would free. Nothing is deleted.

    A run expires if it finished more than ``max_age`` before the latest run did, unless it is among its
    workspace's latest ``retain_per_workspace`` successful runs. To rank these, each task shuffles only
    its own latest runs per workspace.
    """
    finished_runs = runs.filter("finished_at IS NOT NULL")
    cutoff = finished_runs.select(F.max("finished_at") - F.lit(max_age)).scalar()
    recency_window = Window.partitionBy("workspace_id").orderBy(
        F.desc("finished_at"), F.desc("run_id")
    )
    retained_runs = (
        finished_runs.filter(SUCCEEDED)
        .select("run_id", F.row_number().over(recency_window).alias("place"))
        .filter(F.col("place") <= retain_per_workspace)
    )
    return (
        finished_runs.filter(F.col("finished_at") < cutoff)
        .join(retained_runs, "run_id", "left_anti")
        .join(run_totals(manifests), "run_id", "left")
        .selectExpr(
            "run_id",
            "workspace_id",
            "finished_at",
            "ifnull(table_count, 0) AS table_count",
            "ifnull(total_bytes, 0) AS freed_bytes",
        )
    )


def _with_summary(runs: DataFrame) -> DataFrame:
    """Add ``last_line`` and, for ``ok`` runs only, the ``tables`` and ``sandbox_id`` parsed from it."""
    trimmed = F.btrim("stdout", F.lit(" \t\r\n"))
    last_line = F.nullif(
        F.substring_index(F.substring_index(trimmed, "\n", -1), "\r", -1), F.lit("")
    )
    summary = F.when(F.expr(SUCCEEDED), cells.parse_object("last_line"))
    table_names = F.transform(
        cells.as_array(cells.get_field("summary", "tables")), cells.as_string
    )
    return (
        runs.withColumn("last_line", last_line)
        .withColumn("summary", evaluate_once(summary))
        .withColumn("names", evaluate_once(table_names))
        .withColumn(
            "tables", F.expr("IF(forall(names, name -> name IS NOT NULL), names, NULL)")
        )
        .withColumn(
            "sandbox_id",
            F.when(
                F.isnotnull("tables"),
                cells.as_string(cells.get_field("summary", "sandbox_id")),
            ),
        )
    )
