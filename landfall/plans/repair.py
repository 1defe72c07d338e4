"""Repair a stored table by reloading only the partitions that differ from its source."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landfall.functions.columns import count_rows, quote_identifier
from landfall.operators.verify import compare_groups
from landfall.storage.partitioned import PartitionedTable
from landfall.storage.scratch import stage

_ACTION_EXPR = """
    CASE WHEN is_match THEN 'kept'
         WHEN landed_rows = 0 THEN 'added'
         WHEN source_rows = 0 THEN 'removed'
         ELSE 'replaced' END AS action
"""


def repair(table: PartitionedTable, source: DataFrame) -> DataFrame:
    """Sync the table with ``source``, which must have the same columns, including the partition column.

    Partitions are compared exactly, and matching ones aren't rewritten. Returns each partition's ``action``
    and its stored row counts, ``rows_before`` and ``rows_after``.
    """
    partition_col = quote_identifier(table.partition_by)
    comparison_df = compare_groups(source, table.read(), partition_col)
    actions_df = stage(
        comparison_df.selectExpr(
            partition_col, _ACTION_EXPR, "landed_rows AS rows_before"
        )
    )
    table.replace(actions_df.filter("action <> 'kept'").select(partition_col), source)
    counts_after_df = (
        table.read().groupBy(partition_col).agg(count_rows().alias("rows_after"))
    )
    return actions_df.join(counts_after_df, table.partition_by, "left").fillna(0)
