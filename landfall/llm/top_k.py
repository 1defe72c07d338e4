"""Exact top-k search by integer inner product.

Queries are partitioned into blocks and candidates into shards. Each (block, shard) pair is a tile processed
by one task, which multiplies the two matrices and keeps ``k`` candidates per query by partial selection.
Partial results are merged by tree aggregation. Neither side is broadcast, so both can be as large as the corpus.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import sizes_to_bounds, expand_part_indices
from landfall.session import shuffle_partitions

# Results are sorted by ``cost``, the bitwise complement of the score, which unlike negation can't overflow.
_TOP_K_SCHEMA = "query_id bigint, query_hash bigint, shard bigint, best array<struct<cost: bigint, vec_id: bigint>>"
_SCORES_PER_BATCH = 2**20
_INT64 = np.iinfo(np.int64)


def quantize(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null, NaN or infinite."""
    values = embedding.cast("array<double>")
    is_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    return F.when(is_finite, F.transform(values, lambda value: F.floor(value * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_rows: int = 8192,
    shard_rows: int = 8192,
    fan_in: int = 32,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``; rows where either is null are dropped. Ties are
    broken by the smaller id. A query never matches its own id, and gets all candidates if there are fewer
    than ``k``. Queries are deduplicated, but candidates are not. Shorter vectors are zero-padded, and scores
    are clamped to the int64 range.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    queries = _select_valid_vectors(queries).distinct()
    candidates = _select_valid_vectors(candidates)
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_shards = max(1, math.ceil(candidates.count() / shard_rows))
    by_block = _replicate_to_tiles(
        queries.withColumn("hash", F.xxhash64("vector")),
        ("block", n_blocks),
        ("shard", n_shards),
    )
    by_shard = _replicate_to_tiles(candidates, ("shard", n_shards), ("block", n_blocks))
    tiles = by_block.groupBy("block", "shard").cogroup(
        by_shard.groupBy("block", "shard")
    )
    top_k_df = tiles.applyInArrow(
        lambda block, shard: _search_tile(block, shard, k), _TOP_K_SCHEMA
    )
    while n_shards > 1:
        parent_shard = F.expr(f"shard div {fan_in}").alias("shard")
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
            "best"
        )
        top_k_df = top_k_df.groupBy("query_id", "query_hash", parent_shard).agg(merged)
        n_shards = math.ceil(n_shards / fan_in)
    return top_k_df.select("query_id", F.posexplode("best")).select(
        "query_id",
        (F.col("pos") + 1).alias("rank"),
        "col.vec_id",
        F.bitwise_not("col.cost").alias("score"),
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_columns = F.col("vec_id").cast("bigint").alias("vec_id"), F.col(
        "vector"
    ).cast("array<bigint>").alias("vector")
    return vectors.select(*typed_columns).dropna()


def _replicate_to_tiles(
    vectors: DataFrame,
    partition_axis: tuple[str, int],
    replication_axis: tuple[str, int],
) -> DataFrame:
    """Hash-partition rows along one axis of the tile grid and replicate them along the other.

    The hash is salted with the input partition id to avoid skew when many rows share one id.
    """
    (partition_column, n_partitions), (replica_column, n_replicas) = (
        partition_axis,
        replication_axis,
    )
    partitioned_df = vectors.withColumn(
        partition_column,
        F.pmod(F.xxhash64("vec_id", F.spark_partition_id()), F.lit(n_partitions)),
    )
    replicated_df = partitioned_df.withColumn(
        replica_column,
        F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1).cast("bigint"))),
    )
    return replicated_df.repartition(
        shuffle_partitions(vectors.sparkSession), "block", "shard"
    )


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries, candidates = _to_matrices(block["vector"], shard["vector"])
    batch_results = [np.empty((3, 0), np.int64)]
    batch_size = max(1, _SCORES_PER_BATCH // max(len(candidate_ids), 1))
    for start in range(0, len(queries) if len(candidate_ids) else 0, batch_size):
        products = queries[start : start + batch_size] @ candidates.T
        scores = (
            products.clip(_INT64.min, _INT64.max)
            if products.dtype == object
            else products
        ).astype(np.int64)
        row, column = _top_k_indices(
            scores, query_ids[start : start + batch_size, None] != candidate_ids, k
        )
        batch_results.append(
            np.stack([row + start, ~scores[row, column], candidate_ids[column]])
        )
    row, cost, vec_id = np.concatenate(batch_results, axis=1)
    order = np.lexsort((vec_id, cost, row))
    entries = pa.StructArray.from_arrays(
        [cost[order], vec_id[order]], ["cost", "vec_id"]
    )
    top_candidates = pa.ListArray.from_arrays(
        sizes_to_bounds(np.bincount(row, minlength=len(block))), entries
    )
    return pa.table(
        {
            "query_id": query_ids,
            "query_hash": block["hash"],
            "shard": block["shard"],
            "best": top_candidates,
        }
    )


def _top_k_indices(
    scores: np.ndarray, valid_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's ``k`` highest valid scores without sorting, breaking ties by lowest index."""
    cutoff_index = max(scores.shape[1] - k, 0)
    cutoff = np.partition(
        np.where(valid_mask, scores, _INT64.min), cutoff_index, axis=1
    )[:, cutoff_index, None]
    above_cutoff = valid_mask & (scores > cutoff)
    at_cutoff = valid_mask & (scores == cutoff)
    return np.nonzero(
        above_cutoff
        | at_cutoff
        & (at_cutoff.cumsum(axis=1) <= k - above_cutoff.sum(axis=1, keepdims=True))
    )


def _to_matrices(*vector_columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to equal-width matrices: float64 if their products are exact, else Python integers."""
    lengths = [pc.list_value_length(column).to_numpy() for column in vector_columns]
    width = max(int(sizes.max(initial=0)) for sizes in lengths)
    matrices = [np.zeros((len(column), width), np.int64) for column in vector_columns]
    for matrix, column, sizes in zip(matrices, vector_columns, lengths, strict=True):
        matrix[expand_part_indices(sizes)] = (
            pc.list_flatten(column).fill_null(0).to_numpy()
        )
    score_bound = width * math.prod(
        max(int(values.max(initial=0)), -int(values.min(initial=0)))
        for values in matrices
    )
    return [
        matrix.astype(np.float64 if score_bound < 2**53 else object)
        for matrix in matrices
    ]
