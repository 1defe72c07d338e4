"""Streaming reconciliation of a source against its published copy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import quote_identifiers, sum_or_zero
from landfall.operators.verify import union_with_source_flag
from landfall.session import create_small_dataframe, union_all
from landfall.storage.versioned import VersionedTable
from landfall.streaming.runtime import Stream, create_checkpointed_writer


def reconcile(
    source: DataFrame, landed: DataFrame, group_by: Sequence[str], folder: str
) -> Stream:
    """Match identical rows one-to-one, and count the matched, missing and unexpected rows per group.

    The state table holds two kinds of entry: the source row count of each group, and the net count of
    each unmatched row (source occurrences minus landed ones). Each batch appends only its own deltas.
    Segments of similar size are compacted, which drops matched rows, so an entry is rewritten only a
    logarithmic number of times however far one side lags. Each table version records its batch id,
    so replayed batches are skipped.
    """
    group_cols = quote_identifiers(group_by)
    value_struct = F.struct(
        quote_identifiers(name for name in source.columns if name not in group_by)
    )
    deltas_df = (
        union_with_source_flag(source, landed)
        .withColumn("_rest", value_struct)
        .selectExpr(
            *group_cols,
            """stack(2, NULL, bigint(_in_source),
                        _rest, IF(_in_source, 1L, -1L)) AS (_unpaired, _amount)""",
        )
    )
    spark = source.sparkSession
    state_table = VersionedTable(spark, f"{folder}/ledger")

    def sum_deltas(dfs: Sequence[DataFrame]) -> DataFrame:
        net_counts_df = (
            union_all(dfs)
            .groupBy(*group_cols, "_unpaired")
            .agg(F.sum("_amount").alias("_amount"))
        )
        return net_counts_df.filter("_amount <> 0")

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = state_table.latest()
        if batch_id <= version.notes.get("batch_id", -1):
            return
        older_segments, recent_segments = list(version.segments), [
            state_table.write_segment(sum_deltas([batch_df]))
        ]
        while older_segments and older_segments[-1].row_count <= 2 * sum(
            segment.row_count for segment in recent_segments
        ):
            recent_segments.append(older_segments.pop())
        if len(recent_segments) > 1:
            recent_segments = [
                state_table.write_segment(
                    sum_deltas(state_table.scans(recent_segments))
                )
            ]
        state_table.commit(
            version, [*older_segments, *recent_segments], batch_id=batch_id
        )

    def build_report() -> DataFrame:
        state_dfs = state_table.scans(state_table.latest().segments) or [
            create_small_dataframe(spark, [], deltas_df.schema)
        ]
        totals_df = (
            sum_deltas(state_dfs)
            .groupBy(group_cols)
            .agg(
                sum_or_zero(F.expr("IF(_unpaired IS NULL, _amount, 0)")).alias(
                    "_source_rows"
                ),
                sum_or_zero(
                    F.expr("IF(_unpaired IS NULL, 0, greatest(_amount, 0))")
                ).alias("missing_rows"),
                sum_or_zero(F.expr("greatest(-_amount, 0)")).alias("unexpected_rows"),
            )
        )
        matched_expr = "_source_rows - missing_rows AS matched_rows"
        return totals_df.selectExpr(
            *group_cols, matched_expr, "missing_rows", "unexpected_rows"
        )

    return Stream(
        spark,
        create_checkpointed_writer(deltas_df, folder).foreachBatch(commit_batch),
        build_report,
    )
