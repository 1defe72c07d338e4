"""Upsert rows from later runs into a stored table by primary key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.errors import AlreadyExistsError
from landfall.functions.columns import any_null, count_rows, quote_identifiers
from landfall.operators.history import ORDER_COLUMNS, get_latest_per_key, value_columns
from landfall.storage.keyed import KeyedTable

_NULL_ORDER_EXPRS = ("CAST(NULL AS STRING) AS run_id", "CAST(NULL AS BIGINT) AS row_no")


class MergeTarget:
    """A stored table that holds, for each key, the row from the latest run containing that key.

    Each row keeps its original ``run_id`` and ``row_no`` and is only replaced by a later row, so merges
    are idempotent and independent of arrival order and batching. The ``action`` column records whether
    a key was ``kept`` from the initial load, ``updated`` since, or ``inserted`` later.
    """

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str]):
        self.spark = spark
        self.key = list(key)
        self._rows = KeyedTable(spark, f"{folder}/rows", key)
        self._quarantine = KeyedTable(spark, f"{folder}/quarantine", ["row"])

    def exists(self) -> bool:
        """Return whether the initial load has been written."""
        return self._rows.exists()

    def create(self, df: DataFrame) -> None:
        """Write the initial load, deduplicated by keeping the smallest row per key (nulls last)."""
        if self.exists():
            raise AlreadyExistsError(
                f"{self._rows.versions.folder} already holds a table"
            )
        value_cols = value_columns(df, self.key)
        nulls_last_order = F.struct(
            [part for name in value_cols for part in (F.isnull(name), name)]
        )
        initial_df = (
            df.filter(~any_null(self.key))
            .groupBy(quote_identifiers(self.key))
            .agg(F.min_by(F.struct(value_cols), nulls_last_order).alias("_row"))
            .selectExpr(
                *quote_identifiers(self.key),
                "_row.*",
                *_NULL_ORDER_EXPRS,
                "'kept' AS action",
            )
        )
        self._set_aside(
            df.selectExpr(*quote_identifiers(self.key), *value_cols, *_NULL_ORDER_EXPRS)
        )
        self._rows.upsert(initial_df)

    def merge(self, changes_df: DataFrame) -> int:
        """Upsert changes in the :mod:`landfall.operators.history` format; return the number of keys changed.

        Only the latest row per key is written, if new or later than the stored row. The upsert is atomic.
        """
        key_cols = quote_identifiers(self.key)
        value_cols = value_columns(changes_df, self.key)
        existing_df = self._rows.read().select(
            *key_cols, F.struct(*ORDER_COLUMNS).alias("_from"), "action"
        )
        upserts_df = (
            get_latest_per_key(changes_df, self.key)
            .join(existing_df, self.key, "left")
            .filter(F.isnull("_from") | (F.struct(*ORDER_COLUMNS) > F.col("_from")))
            .withColumn(
                "action",
                F.expr(
                    "IF(ifnull(action, 'inserted') = 'inserted', 'inserted', 'updated')"
                ),
            )
            .drop("_from")
        )
        self._set_aside(
            changes_df.select(*key_cols, *value_cols, *ORDER_COLUMNS).distinct()
        )
        return self._rows.upsert(upserts_df)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._rows.read()

    def quarantine(self) -> DataFrame:
        """Return the distinct rows quarantined for a null key, with their count in ``copies``."""
        return self._quarantine.read().select("row.*", "copies")

    def _set_aside(self, df: DataFrame) -> None:
        null_key_df = df.filter(any_null(self.key)).select(F.struct("*").alias("row"))
        self._quarantine.upsert(
            null_key_df.groupBy("row").agg(count_rows().alias("copies"))
        )
