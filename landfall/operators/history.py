"""Track row-level changes to a keyed table across runs.

The input is a DataFrame of *changes*: the table's columns, plus the ``run_id`` that delivered each row
and its ``row_no`` within that run. Runs are applied in ``run_id`` order, and the last row per key in a
run takes precedence. Rows with the same ``run_id`` and ``row_no`` are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.columns import (
    any_null,
    count_rows,
    resolve_name_collisions,
    quote_identifiers,
)
from landfall.operators.series import OrderedSeries

ORDER_COLUMNS = ("run_id", "row_no")


def value_columns(changes: DataFrame, key: Sequence[str]) -> list[str]:
    """Return the quoted names of all columns except the key and ordering columns."""
    return quote_identifiers(
        name for name in changes.columns if name not in (*key, *ORDER_COLUMNS)
    )


def get_latest_per_key(
    changes: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row for each non-null key, plus any extra aggregates. Supports streaming DataFrames."""
    value_cols = value_columns(changes, key)
    latest = (
        changes.filter(~any_null(key))
        .groupBy(quote_identifiers(key))
        .agg(
            F.max_by(
                F.struct(*value_cols, *ORDER_COLUMNS), F.struct(*ORDER_COLUMNS)
            ).alias("_newest"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    return latest.select(*quote_identifiers(key), "_newest.*", *aggregates)


def build_version_history(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history with every version of each key and the range of runs it was valid for.

    A new version starts at a key's first run and whenever its values differ from its previous run.
    ``to_run`` is null for the current version; ``run_count`` is the number of runs that delivered a version.
    """
    key_cols = quote_identifiers(key)
    value_cols = value_columns(changes, key)
    keyed_rows = changes.filter(~any_null(key))
    latest_per_run = keyed_rows.groupBy(*key_cols, "run_id").agg(
        F.max_by(F.struct(value_cols), "row_no").alias("_row")
    )
    is_new_version = "_row IS DISTINCT FROM _before[0]"
    versioned_rows = (
        OrderedSeries.of(latest_per_run, key_cols, ["run_id"], sized_by=keyed_rows)
        .with_previous("_before", "_row")
        .with_running_total("_version", F.expr(f"int({is_new_version})"))
        .rows()
    )
    # Each run belongs to one version. A run that starts a new version also closes the previous one.
    version_events = versioned_rows.selectExpr(
        *key_cols,
        f"""stack(2, _version, _row, run_id, NULL,
                     IF({is_new_version}, _version - 1, 0), NULL, NULL, run_id)
            AS (version_no, _values, _member, _successor)""",
    )
    versions = (
        version_events.filter("version_no > 0")
        .groupBy(*key_cols, "version_no")
        .agg(
            F.expr("any_value(_values, true) AS _values"),
            F.expr("min(_member) AS from_run"),
            F.expr("min(_successor) AS to_run"),
            F.expr("count(_member) AS run_count"),
        )
    )
    return versions.select(
        *key_cols, "version_no", "_values.*", "from_run", "to_run", "run_count"
    )


def changes_per_run(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count each run's null-key, superseded, inserted, unchanged and updated rows."""
    key_cols = quote_identifiers(key)
    value_cols = value_columns(changes, key)
    null_key_rows = changes.filter(any_null(key))
    keyed_rows = changes.filter(~any_null(key))

    def get_latest_per_run(df: DataFrame) -> DataFrame:
        # Duplicates are adjacent in the sort the series already requires; distinct() would add two hash tables.
        (row_number_col,) = resolve_name_collisions(["copy_no"], beside=df.columns)
        dedup_window = Window.partitionBy(
            *key_cols, *ORDER_COLUMNS, *value_cols
        ).orderBy("row_no")
        return (
            df.withColumn(row_number_col, F.row_number().over(dedup_window))
            .filter(F.col(row_number_col) == 1)
            .groupBy(*key_cols, "run_id")
            .agg(
                F.max_by(F.struct(value_cols), "row_no").alias("_row"),
                count_rows().alias("delivered"),
            )
        )

    classified_changes = (
        OrderedSeries.of(keyed_rows, key_cols, ["run_id"], condense=get_latest_per_run)
        .with_previous("_before", "_row")
        .rows()
        .selectExpr(
            "run_id",
            "delivered",
            """CASE WHEN _before[0] IS NULL THEN 'inserted'
                    WHEN _before[0] <=> _row THEN 'unchanged'
                    ELSE 'updated' END AS effect""",
        )
    )
    ignored_changes = (
        null_key_rows.select(*ORDER_COLUMNS)
        .distinct()
        .selectExpr("run_id", "1L AS delivered", "'none' AS effect")
    )
    return (
        classified_changes.unionByName(ignored_changes)
        .groupBy("run_id")
        .agg(
            F.expr("sum(delivered) AS delivered_rows"),
            F.expr("count_if(effect = 'none') AS null_key_rows"),
            F.expr("sum(delivered - 1) AS superseded_rows"),
            F.expr("count_if(effect = 'inserted') AS inserted_rows"),
            F.expr("count_if(effect = 'unchanged') AS unchanged_rows"),
            F.expr("count_if(effect = 'updated') AS updated_rows"),
        )
    )
