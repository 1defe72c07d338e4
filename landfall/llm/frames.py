"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.columns import evaluate_once, quote_identifier
from landfall.llm.batches import rebatch_by_group
from landfall.session import default_settings, shuffle_partitions
from landfall.storage.scratch import stage

KEY_TYPE = "struct<id: bigint, hash: bigint>"
GROUP_BLOCK_BYTES = 2**19


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files when a query ends instead of at garbage collection."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and let Spark clean up its upstream shuffle files.

    Downstream steps read the checkpoint, so only the current step is recomputed if an executor is lost.
    """
    with shuffle_cleanup(df.sparkSession):
        return stage(df)


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` as a string."""
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def document_key() -> Column:
    """Build a join key from the ID and text hash, which distinguishes documents even with null or duplicate IDs."""
    return F.struct(
        F.col("doc_id").cast("bigint"), F.xxhash64(F.col("text").cast("string"))
    ).cast(KEY_TYPE)


def join_by_document_key(
    documents: DataFrame, attributes: DataFrame
) -> tuple[DataFrame, Column]:
    """Left join ``documents`` with ``attributes``, which must have at most one row per ``key``.

    Returns the joined DataFrame and the attributes as a struct column, which is null for unmatched documents.
    """
    key_col = unique_column_name()
    struct_col = unique_column_name()
    nested = attributes.select(
        F.col("key").alias(key_col),
        F.struct(*attributes.drop("key").columns).alias(struct_col),
    )
    return documents.withColumn(key_col, document_key()).join(
        nested, key_col, "left"
    ), F.col(struct_col)


def with_text(df: DataFrame, columns: Sequence[str], text: Column) -> DataFrame:
    """Select ``columns``, replacing ``text`` and recomputing ``n_chars`` if it is selected."""
    temp_col = unique_column_name()
    replacements = {
        "text": F.col(temp_col),
        "n_chars": F.length(temp_col).cast("bigint"),
    }
    return df.withColumn(temp_col, text).select(
        [
            replacements.get(column, F.col(quote_identifier(column))).alias(column)
            for column in columns
        ]
    )


def unique_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` with an aggregate on ``key`` in a way that lets Spark split skewed keys across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides read directly from a shuffle. Recomputing
    the aggregate's join key prevents Spark from running the join in the same stage as the aggregation.
    """
    return df.join(agg_df.withColumn(key, evaluate_once(F.col(key))), key, how)


def map_groups(
    df: DataFrame,
    key: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by ``key``. The caller must bound the group size.

    Unlike ``applyInArrow``, this has no per-group call overhead, so it scales to millions of small groups.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(func, rebatch_by_group(batches, key, GROUP_BLOCK_BYTES))

    repartitioned = df.repartition(shuffle_partitions(df.sparkSession), *key)
    return repartitioned.sortWithinPartitions(*key).mapInArrow(
        process_partition, schema
    )
