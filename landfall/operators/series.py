"""Skew-tolerant window functions over series of any length.

A regular window sorts all rows of a key in one task, which fails when one key accounts for much of a
large table. :class:`OrderedSeries` detects these hot keys and range-partitions their rows into slices of
normal size. Slices are processed independently, and only their boundary rows are combined across
slices. All other keys use a regular window with a single shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from landfall.functions.columns import ColumnOrName
from landfall.operators.skew import hot_key_condition
from landfall.session import union_all

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedSeries:
    """Rows partitioned by ``key`` and strictly ordered by ``order`` within each key."""

    key: Sequence[str]
    order: Sequence[str]
    short: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
        condense: Callable[[DataFrame], DataFrame] | None = None,
    ) -> OrderedSeries:
        """Detect hot keys in one scan of the key columns and range-partition their rows into slices.

        ``sized_by`` is an optional DataFrame to detect hot keys from. It should have about the same keys
        and be cheaper to scan, such as the raw input.

        ``condense`` optionally pre-aggregates the rows, in groups that must not span keys. For regular keys
        it shares the window's shuffle. For hot keys it uses separate shuffles, which distribute their rows.
        """
        is_hot_key = hot_key_condition(df if sized_by is None else sized_by, key)
        regular_df = df if is_hot_key is None else df.filter(~is_hot_key)
        if condense:
            regular_df = condense(regular_df.repartition(*key))
        if is_hot_key is None:
            return cls(key, order, regular_df, None)
        skewed_df = df.filter(is_hot_key)
        return replace(
            cls.of_long(condense(skewed_df) if condense else skewed_df, key, order),
            short=regular_df,
        )

    @classmethod
    def of_long(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> OrderedSeries:
        """Slice every series without scanning for hot keys. Use for keys with known low cardinality."""
        sliced_df = df.repartitionByRange(*key, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
        return cls(key, order, None, sliced_df)

    def with_previous(
        self, output_col: str, value: ColumnOrName, num_lags: int = 1
    ) -> OrderedSeries:
        """Add an array of ``value`` from the previous ``num_lags`` rows, nearest first and padded with nulls."""

        def build_lags(window: WindowSpec) -> Column:
            return F.array(
                [F.lag(value, offset).over(window) for offset in range(1, num_lags + 1)]
            )

        def apply_across_slices(df: DataFrame) -> DataFrame:
            slice_window = self._window(_SLICE)
            at_start = F.isnull(F.lag(_SLICE, num_lags).over(slice_window))
            at_end = F.isnull(F.lead(_SLICE, num_lags).over(slice_window))
            partial_df = df.withColumns(
                {
                    output_col: build_lags(slice_window),
                    "_opens_slice": at_start,
                    "_closes_slice": at_end,
                }
            )
            # Rows at the start of a slice only need lag values from other boundary rows.
            boundary_window = self._window(
                F.expr(f"IF(_opens_slice OR _closes_slice, -1, {_SLICE})")
            )
            merged_lags = F.when(
                F.col("_opens_slice"), build_lags(boundary_window)
            ).otherwise(F.col(output_col))
            return partial_df.withColumn(output_col, merged_lags).drop(
                "_opens_slice", "_closes_slice"
            )

        return self._apply(
            lambda df: df.withColumn(output_col, build_lags(self._window())),
            apply_across_slices,
        )

    def with_running_total(self, output_col: str, value: ColumnOrName) -> OrderedSeries:
        """Add the cumulative sum of a non-null ``value`` within each series, including the current row."""

        def build_running_sum(window: WindowSpec) -> Column:
            return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))

        def apply_across_slices(df: DataFrame) -> DataFrame:
            slice_window = self._window(_SLICE)
            at_end = F.isnull(F.lead(_SLICE).over(slice_window))
            partial_df = df.withColumns(
                {output_col: build_running_sum(slice_window), "_closes_slice": at_end}
            )
            # Window over the last row of each slice to get its offset: the sum of the preceding slices' totals.
            boundary_window = self._window(F.expr(f"IF(_closes_slice, -1, {_SLICE})"))
            prefix_sum = F.sum(F.when(F.col("_closes_slice"), F.col(output_col)))
            offsets_df = partial_df.withColumn(
                "_carry",
                prefix_sum.over(
                    boundary_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            )
            offset = F.max("_carry").over(Window.partitionBy(*self.key, _SLICE))
            return offsets_df.withColumn(
                output_col, F.col(output_col) + F.ifnull(offset, F.lit(0))
            ).drop("_closes_slice", "_carry")

        return self._apply(
            lambda df: df.withColumn(output_col, build_running_sum(self._window())),
            apply_across_slices,
        )

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        return union_all(
            df.drop(_SLICE) for df in (self.short, self.sliced) if df is not None
        )

    def _window(self, *extra_partition_cols: ColumnOrName) -> WindowSpec:
        return Window.partitionBy(*self.key, *extra_partition_cols).orderBy(*self.order)

    def _apply(
        self,
        transform_short: Callable[[DataFrame], DataFrame],
        transform_sliced: Callable[[DataFrame], DataFrame],
    ) -> OrderedSeries:
        return replace(
            self,
            short=None if self.short is None else transform_short(self.short),
            sliced=None if self.sliced is None else transform_sliced(self.sliced),
        )
