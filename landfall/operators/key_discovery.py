"""Discover candidate primary keys for tables without a declared key."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import chain, combinations, islice

from pyspark.sql import DataFrame

from landfall.functions.columns import quote_identifiers
from landfall.operators.sketches import estimate_distinct
from landfall.session import map_concurrently, create_small_dataframe

NEAR_KEY_RATIO = Fraction(99, 100)
SETS_PER_SCAN = 32

# About 17 standard errors of the sketch, so estimation error never prunes a real key.
SKETCH_MARGIN = 0.1

ColumnSet = tuple[str, ...]


def discover_keys(
    rows: DataFrame, min_uniqueness: Fraction = NEAR_KEY_RATIO
) -> DataFrame:
    """Find minimal column sets whose cardinality is at least ``min_uniqueness`` times the distinct row count.

    Counts are exact and treat null as a value. Exact counts require a shuffle, so cardinalities are first
    estimated with sketches, many per scan, and only sets that could meet the threshold are counted. The
    search space can double with each column, so pass only the likely key columns of a wide table.
    """
    search = _KeySearch(rows, min_uniqueness)
    key_stats = [
        (",".join(key), search.counts[key], search.counts[search.columns])
        for key in search.run()
    ]
    return create_small_dataframe(
        rows.sparkSession,
        key_stats,
        "key_columns string, distinct_values bigint, distinct_rows bigint",
    )


class _KeySearch:
    """Candidate key search that tracks column set cardinalities and selects which sets to evaluate next."""

    def __init__(self, rows: DataFrame, min_uniqueness: Fraction):
        self.rows = rows
        self.share = min_uniqueness
        self.columns = tuple(rows.columns)
        self.estimates: dict[ColumnSet, int] = {}
        self.counts: dict[ColumnSet, int] = {}

    def run(self) -> list[ColumnSet]:
        """Evaluate candidates until each is pruned or has an exact count, then return the keys."""
        self._sketch([self.columns, *combinations(self.columns, 1)])
        if self.estimates[self.columns] == 0:
            return []
        while True:
            required_sets = chain([self._no_keys_alone()], self._candidates())
            unestimated = (
                cols for cols in required_sets if cols and cols not in self.estimates
            )
            if batch := list(dict.fromkeys(islice(unestimated, SETS_PER_SCAN))):
                self._sketch(batch)
                continue
            viable_sets = [
                cols
                for cols in self._candidates()
                if self._within_reach(self._size(cols))
            ]
            uncounted = [
                cols
                for cols in dict.fromkeys([self.columns, *viable_sets])
                if cols not in self.counts
            ]
            if not uncounted:
                return [cols for cols in viable_sets if self._seems_key(cols)]
            self._count(uncounted)

    def _candidates(self) -> Iterator[ColumnSet]:
        """Yield column sets, smallest first, skipping supersets of likely keys and sets with too few possible values."""
        keys: list[set[str]] = []
        for size in range(1, len(self.columns) + 1):
            column_sets = [
                cols
                for cols in combinations(self.columns, size)
                if not any(key.issubset(cols) for key in keys)
            ]
            if not column_sets:
                return
            keys += [set(cols) for cols in column_sets if self._seems_key(cols)]
            yield from (
                cols for cols in column_sets if self._within_reach(self._ceiling(cols))
            )
            non_key_cols = self._no_keys_alone()
            if non_key_cols in self.estimates and not self._within_reach(
                self._size(non_key_cols)
            ):
                return

    def _no_keys_alone(self) -> ColumnSet:
        """Return columns that are not keys individually. If they are not a key combined, no composite key exists."""
        return tuple(name for name in self.columns if not self._seems_key((name,)))

    def _size(self, cols: ColumnSet) -> int:
        return self.counts.get(cols, self.estimates.get(cols, 0))

    def _ceiling(self, cols: ColumnSet) -> int:
        return math.prod(self._size((name,)) for name in cols)

    def _seems_key(self, cols: ColumnSet) -> bool:
        return self._size(cols) >= self.share * self._size(self.columns)

    def _within_reach(self, cardinality: int) -> bool:
        return cardinality >= (1 - SKETCH_MARGIN) * self.share * self._size(
            self.columns
        )

    def _sketch(self, column_sets: Sequence[ColumnSet]) -> None:
        self.estimates.update(
            zip(column_sets, estimate_distinct(self.rows, column_sets), strict=True)
        )

    def _count(self, column_sets: Sequence[ColumnSet]) -> None:
        def count_distinct(cols: ColumnSet) -> int:
            return self.rows.select(quote_identifiers(cols)).distinct().count()

        counts = map_concurrently(self.rows.sparkSession, count_distinct, column_sets)
        self.counts.update(zip(column_sets, counts, strict=True))
