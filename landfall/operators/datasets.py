"""Track each workspace's tables across the successful runs that loaded them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import count_rows
from landfall.operators.manifests import deduplicate_entries
from landfall.operators.runs import SUCCEEDED
from landfall.operators.series import OrderedSeries
from landfall.storage.scratch import stage

_TABLE_KEY = ("workspace_id", "table_name")
_LOAD_ORDER = ("published_at", "run_id", "position")


def latest_datasets(runs: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the latest successful run's manifest entry and the version count for each workspace and table."""
    entries_per_run = manifests.groupBy("run_id", "table_name").agg(
        F.expr("max_by(struct(label, location, row_count), position) AS entry")
    )
    return (
        entries_per_run.join(runs.filter(SUCCEEDED), "run_id")
        .groupBy(*_TABLE_KEY)
        .agg(
            F.expr("max(struct(finished_at, run_id, entry)) AS latest"),
            count_rows().alias("version_count"),
        )
        .select(*_TABLE_KEY, "latest.run_id", "latest.entry.*", "version_count")
    )


def row_count_anomalies(
    runs: DataFrame, manifests: DataFrame, history: int = 5, factor: int = 2
) -> DataFrame:
    """Find loads whose row count is more than ``factor`` times below (``drop``) or above (``spike``) the baseline.

    The baseline is the median of the table's previous ``history`` loads. Loads with less history are skipped.
    """
    if history < 1 or history % 2 == 0:
        raise ValueError("history must be odd, so that its median is a row count")
    anomaly_expr = f"""CASE WHEN {factor}BD * row_count < usual_rows THEN 'drop'
                       WHEN row_count > {factor}BD * usual_rows THEN 'spike' END AS problem"""
    return (
        _successful_loads(runs, manifests, "row_count")
        .with_previous("earlier", "row_count", history)
        .rows()
        .filter(f"earlier[{history - 1}] IS NOT NULL")
        .selectExpr("*", f"sort_array(earlier)[{history // 2}] AS usual_rows")
        .selectExpr(
            "run_id", "position", *_TABLE_KEY, "row_count", "usual_rows", anomaly_expr
        )
        .filter("problem IS NOT NULL")
    )


def schema_changes(runs: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the columns ``added``, ``dropped`` or ``retyped`` since each table's previous load.

    Columns with a null name or type are ignored. For duplicate column names, the first occurrence is used.
    """
    is_valid_column = "column -> column.name IS NOT NULL AND column.type IS NOT NULL"
    matches_name = "column -> column.name = column_name"
    return (
        _successful_loads(runs, manifests, "layout")
        .with_previous("earlier", F.struct("run_id", "layout"))
        .rows()
        .filter("layout <> earlier[0].layout")
        .selectExpr(
            "*",
            f"filter(earlier[0].layout, {is_valid_column}) AS old",
            f"filter(layout, {is_valid_column}) AS new",
        )
        .selectExpr("*", "explode(array_union(old.name, new.name)) AS column_name")
        .selectExpr(
            "*",
            f"get(filter(old, {matches_name}), 0).type AS old_type",
            f"get(filter(new, {matches_name}), 0).type AS new_type",
        )
        .filter("old_type IS DISTINCT FROM new_type")
        .selectExpr(
            "run_id",
            "position",
            "column_name",
            *_TABLE_KEY,
            "earlier[0].run_id AS previous_run_id",
            """CASE WHEN old_type IS NULL THEN 'added'
                    WHEN new_type IS NULL THEN 'dropped'
                    ELSE 'retyped' END AS change""",
            "old_type",
            "new_type",
        )
    )


def _successful_loads(
    runs: DataFrame, manifests: DataFrame, column: str
) -> OrderedSeries:
    """Return successful runs' entries with non-null ``published_at`` and ``column``, in load order per table."""
    successful_runs = runs.filter(SUCCEEDED).select("run_id", "workspace_id")
    valid_entries = manifests.dropna(subset=["published_at", column])
    entries = deduplicate_entries(
        valid_entries, "table_name", "published_at", column
    ).join(successful_runs, "run_id")
    return OrderedSeries.of(stage(entries), _TABLE_KEY, _LOAD_ORDER)
