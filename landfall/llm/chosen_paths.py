"""Candidate generation for a Jaccard join using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

A set's tokens are its MinHash values. A bucket is split by sampling tokens, each with probability
``1 / (threshold * number of tokens)``: the sets that share a sampled token form a new bucket. Two similar
sets are expected to collide in one child bucket, while dissimilar ones are quickly separated. Small buckets are
compared by brute force and large ones are split again. A single run has only moderate recall, so enough
independent runs are executed, in parallel within the same Spark jobs, to reach the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import byte_view
from landfall.llm.components import find_local_roots
from landfall.llm.frames import skew_join_aggregate, map_groups, checkpoint_dataframe
from landfall.llm.shingles import SIGNATURE_LENGTH
from landfall.session import union_all

# The split depth is chosen to produce small buckets even if all sets in the corpus had this similarity.
_BACKGROUND_SIMILARITY = 0.2
_HASH_RANGE = 2**30


@dataclass(frozen=True)
class SimilaritySearchConfig:
    """Search settings. Pairs with Jaccard similarity >= ``threshold`` are found with probability >= ``recall``."""

    threshold: float = 0.8
    recall: float = 0.999999
    bucket_limit: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_limit > 1
        ):
            raise ValueError(
                "threshold and recall must be shares, and bucket_limit at least 2"
            )
        if self.min_agreement == 0:
            raise ValueError(
                "signatures are too short for this recall at so low a threshold"
            )

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching tokens for a candidate pair. Uses up to half of the false negative budget."""
        return sum(
            cdf <= (1 - self.recall) / 2
            for cdf in accumulate(self._agreement_chances())
        )

    def depth(self, n_sets: int) -> int:
        """Return the maximum number of times a bucket can be split."""
        return max(
            1,
            math.ceil(
                math.log(max(n_sets, 1) / self.bucket_limit, 1 / _BACKGROUND_SIMILARITY)
            ),
        )

    def runs(self, depth: int) -> int:
        """Return the minimum number of runs that reaches the target recall, even after ``depth`` bucket splits."""
        probabilities = np.array(self._agreement_chances())
        match_counts = np.arange(SIGNATURE_LENGTH + 1)
        min_samples, extra_sample_prob = divmod(1 / self.threshold, 1)
        miss_prob = np.where(match_counts < self.min_agreement, 1.0, 0.0)
        for _ in range(depth):
            sample_miss_prob = 1 - match_counts / SIGNATURE_LENGTH * (1 - miss_prob)
            miss_prob = sample_miss_prob**min_samples * (
                1 - extra_sample_prob + extra_sample_prob * sample_miss_prob
            )
        return next(
            n_runs
            for n_runs in count(1)
            if probabilities @ miss_prob**n_runs <= 1 - self.recall
        )

    def _agreement_chances(self) -> list[float]:
        n, p = SIGNATURE_LENGTH, self.threshold
        return [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]


def candidate_clusters(sets: DataFrame, search: SimilaritySearchConfig) -> DataFrame:
    """Group ``sets`` (``set_id``, ``signature``, ``sketch``) into overlapping clusters so that similar sets share one.

    Returns one row per member: its ``set_id`` and its cluster, identified by the bucket ``path`` and the smallest
    member, ``leader``. In a small bucket, sketches are compared pairwise and sets with enough matches are clustered.
    A bucket that is still large at maximum depth contains highly similar sets and is treated as a single cluster.
    """
    depth = search.depth(sets.count())
    run_ids = F.sequence(F.lit(1), F.lit(search.runs(depth)))
    root_paths = F.transform(
        run_ids, lambda run_id: F.xxhash64(F.lit(search.seed), run_id)
    )
    frontier = sets.withColumn("paths", root_paths)
    small_buckets = []
    for _ in range(depth):
        members = frontier.select(
            "set_id", F.explode(_child_buckets(search.threshold)).alias("path")
        )
        bucket_sizes = (
            members.groupBy("path").agg(F.count("*").alias("size")).filter("size > 1")
        )
        level = checkpoint_dataframe(skew_join_aggregate(members, bucket_sizes, "path"))
        small_buckets.append(level.filter(F.col("size") <= search.bucket_limit))
        large_buckets = level.filter(F.col("size") > search.bucket_limit)
        if large_buckets.isEmpty():
            break
        frontier = _join_bucket_paths(sets, large_buckets)

    sketches = _join_bucket_paths(sets, union_all(small_buckets)).select(
        F.explode("paths").alias("path"), "set_id", "sketch"
    )
    filter_sketches = partial(
        _filter_by_sketch_agreement, min_agreement=search.min_agreement
    )
    sketch_clusters = map_groups(
        sketches, ["path"], filter_sketches, "path bigint, set_id bigint, leader bigint"
    )
    dense_clusters = skew_join_aggregate(
        large_buckets,
        large_buckets.groupBy("path").agg(F.min("set_id").alias("leader")),
        "path",
    ).drop("size")
    return checkpoint_dataframe(sketch_clusters.unionByName(dense_clusters))


def _join_bucket_paths(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Inner join sets with their bucket paths. A set is in only a few buckets per run, regardless of corpus size."""
    return sets.join(
        members.groupBy("set_id").agg(F.collect_list("path").alias("paths")), "set_id"
    )


def _child_buckets(threshold: float) -> Column:
    """Return a set's child bucket paths. Sampling is seeded by path, so a bucket's members sample the same positions."""

    def split_bucket(path: Column) -> Column:
        def child_path(sample: Column) -> Column:
            token_index = F.pmod(
                F.xxhash64(path, sample), F.lit(SIGNATURE_LENGTH)
            ).cast("int")
            return F.xxhash64(
                path, sample, F.substring("signature", 4 * token_index + 1, 4)
            )

        n_samples = F.floor(
            1 / threshold + F.pmod(path, F.lit(_HASH_RANGE)) / _HASH_RANGE
        )
        return F.transform(F.sequence(F.lit(1).cast("bigint"), n_samples), child_path)

    return F.flatten(F.transform("paths", split_bucket))


def _filter_by_sketch_agreement(
    rows: pa.RecordBatch, min_agreement: int
) -> pa.RecordBatch:
    """Cluster the sets in each bucket by sketch agreement and drop singletons.

    The pairwise comparison is vectorized across buckets: adjacent rows first, then rows two apart, and so on.
    """
    rows = rows.sort_by([("path", "ascending"), ("set_id", "ascending")])
    paths = rows["path"].to_numpy()
    sketches = byte_view(rows["sketch"])[0].reshape(len(rows), -1)
    bucket_ends = paths.searchsorted(paths, side="right")
    left = np.arange(len(rows))
    pairs = []
    for offset in count(1):
        left = left[left + offset < bucket_ends[left]]
        matches = left[
            (sketches[left] == sketches[left + offset]).sum(axis=1, dtype=np.uint8)
            >= min_agreement
        ]
        pairs.append([matches, matches + offset])
        if not len(left):
            break
    roots = find_local_roots(len(rows), *np.concatenate(pairs, axis=1))
    members = rows.drop_columns("sketch").append_column(
        "leader", rows["set_id"].take(roots)
    )
    return members.filter(np.bincount(roots)[roots] > 1)
