"""Compare two published runs to review the effect of a source change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import count_rows, select_with_positional_names
from landfall.operators.verify import summarize_differences
from landfall.plans.run import Run
from landfall.session import map_concurrently, create_small_dataframe

_REPORT_SCHEMA = (
    "table_name string, status string, rows_before bigint, rows_after bigint, added_columns array<string>, "
    "dropped_columns array<string>, retyped_columns array<string>, lost_rows bigint, gained_rows bigint"
)


def compare_runs(before: Run, after: Run) -> DataFrame:
    """Return each table in either run with a ``status`` of ``added``, ``dropped``, ``changed`` or ``same``.

    For tables in both runs, lists the columns that were added, dropped or changed type, and counts removed
    and added rows by exact comparison on the remaining columns. Column order and nullability are
    ignored. Neither run is modified.
    """

    def build_report_row(name: str) -> DataFrame:
        if name not in after.table_names:
            result_df = before.table(name).agg(
                count_rows().alias("rows_before"), F.lit("dropped").alias("status")
            )
        elif name not in before.table_names:
            result_df = after.table(name).agg(
                count_rows().alias("rows_after"), F.lit("added").alias("status")
            )
        else:
            result_df = _compare_tables(before.table(name), after.table(name))
        return result_df.withColumn("table_name", F.lit(name))

    report_df = create_small_dataframe(before.spark, [], _REPORT_SCHEMA)
    for row_df in map_concurrently(
        before.spark,
        build_report_row,
        sorted({*before.table_names, *after.table_names}),
    ):
        report_df = report_df.unionByName(row_df, allowMissingColumns=True)
    return report_df


def _compare_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    old_types = dict(before.dtypes)
    new_types = dict(after.dtypes)
    common_cols = [name for name in old_types if old_types[name] == new_types.get(name)]
    schema_changes = {
        "added_columns": new_types.keys() - old_types.keys(),
        "dropped_columns": old_types.keys() - new_types.keys(),
        "retyped_columns": (old_types.keys() & new_types.keys()) - set(common_cols),
    }
    aligned_dfs = (
        select_with_positional_names(df, common_cols) for df in (before, after)
    )
    totals_df = summarize_differences(*aligned_dfs).toDF(
        "rows_before", "rows_after", "lost_rows", "gained_rows"
    )
    has_changes = F.expr("lost_rows + gained_rows > 0") | F.lit(
        any(schema_changes.values())
    )
    change_cols = {
        column: _sorted_names(names) for column, names in schema_changes.items()
    }
    return totals_df.withColumns(
        {"status": F.when(has_changes, "changed").otherwise("same"), **change_cols}
    )


def _sorted_names(names: set[str]) -> Column:
    return F.lit(sorted(names)).cast("array<string>")
