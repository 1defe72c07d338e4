"""Assign consecutive row numbers in a given order without moving the table to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import ColumnOrName, quote_identifiers
from landfall.session import create_small_dataframe
from landfall.storage.scratch import stage

# monotonically_increasing_id() stores the zero-based row index within a partition in its lower 33 bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class NumberedRows:
    """A DataFrame with the row number as its first column, and its total row count."""

    rows: DataFrame
    count: int


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> NumberedRows:
    """Number rows consecutively, sorted by ``order_by``. Tied rows get adjacent numbers.

    After a distributed sort, rows are numbered within each partition and offset by the row counts of the
    preceding partitions. A sort resamples its range boundaries on every run, so its result is staged first.
    Only one count per partition is collected and broadcast.
    """
    # Breaking ties by input partition lets the sort split even a huge group of identical rows.
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    staged_df = stage(
        sorted_df.drop("_origin").withColumns(
            {
                "_task": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    offsets, total_rows = [], 0
    for partition_id, row_count in sorted(staged_df.groupBy("_task").count().collect()):
        offsets.append((partition_id, start + total_rows - (partition_id << _ROW_BITS)))
        total_rows += row_count
    offsets_df = F.broadcast(
        create_small_dataframe(df.sparkSession, offsets, "_task int, _shift bigint")
    )
    row_number = F.expr("_serial + _shift").alias(output_col)
    return NumberedRows(
        staged_df.join(offsets_df, "_task").select(
            row_number, *quote_identifiers(df.columns)
        ),
        total_rows,
    )
