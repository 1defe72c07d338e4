"""Audit a load by validating each published table against its source and primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import (
    require_same_columns,
    select_with_positional_names,
)
from landfall.operators.keys import count_key_violations
from landfall.operators.verify import summarize_differences
from landfall.plans.run import Run
from landfall.session import map_concurrently, union_all
from landfall.sources.model import Resource, Screened, Source

_METRIC_COLUMNS = (
    "source_rows",
    "published_rows",
    "missing_rows",
    "unexpected_rows",
    "null_key_rows",
    "duplicate_keys",
    "surplus_rows",
)
_STATUS_EXPR = """
    CASE WHEN missing_rows + unexpected_rows > 0 THEN 'mismatch'
         WHEN null_key_rows + duplicate_keys > 0 THEN 'key_warning'
         ELSE 'ok' END AS status
"""


def verify_run(run: Run, source: Source) -> DataFrame:
    """Return one row per published table, with a ``status`` of ``ok``, ``key_warning`` or ``mismatch``.

    Each table is read back from storage and compared in full, row by row, with a fresh evaluation
    of its resource, so the source must be deterministic.
    """

    def audit_table(resource: Resource) -> DataFrame:
        content = resource.build(run.spark)
        expected_df = content.accepted() if isinstance(content, Screened) else content
        published_df = run.table(resource.name)
        require_same_columns(expected_df.schema, published_df.schema)
        aligned_dfs = (
            select_with_positional_names(df, published_df.columns)
            for df in (expected_df, published_df)
        )
        diff_df = summarize_differences(*aligned_dfs).withColumnRenamed(
            "landed_rows", "published_rows"
        )
        keys_df = select_with_positional_names(published_df, resource.primary_key)
        metrics_df = diff_df.unionByName(
            count_key_violations(keys_df, keys_df.columns), allowMissingColumns=True
        )
        position = run.table_names.index(resource.name)
        return metrics_df.withColumns(
            {"position": F.lit(position), "table_name": F.lit(resource.name)}
        )

    return (
        union_all(
            map_concurrently(run.spark, audit_table, source.select(run.table_names))
        )
        .groupBy("position", "table_name")
        .agg(*(F.max(metric).alias(metric) for metric in _METRIC_COLUMNS))
        .selectExpr("*", _STATUS_EXPR)
    )
