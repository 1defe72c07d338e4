"""Jaccard similarity join and near-duplicate removal on word shingle sets.

Identical shingle sets are deduplicated first. :mod:`landfall.llm.chosen_paths` then finds candidate clusters.
Candidates are verified against their full shingle sets in bounded-size tiles, with each pair in only one tile.
A tile returns a link count and one edge per set instead of all pairs, so output stays linear even for a very
large group of near-duplicates. Pairs within such a group's core (see :mod:`landfall.llm.cores`) are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from landfall.functions.columns import quote_identifiers
from landfall.llm.batches import binary_array, split_batches, run_bounds
from landfall.llm.chosen_paths import SimilaritySearchConfig, candidate_clusters
from landfall.llm.components import find_component_roots, find_local_roots
from landfall.llm.cores import find_core_links
from landfall.llm.frames import (
    KEY_TYPE,
    document_key,
    unique_column_name,
    skew_join_aggregate,
    map_groups,
    checkpoint_dataframe,
    select_texts,
)
from landfall.llm.shingles import (
    SIGNATURE_LENGTH,
    TEXT_BLOCK_BYTES,
    count_shared_shingles,
    shingle_sets,
    signature,
)
from landfall.session import default_settings

_SUMMARY_SCHEMA = (
    f"key {KEY_TYPE}, digest binary, size bigint, signature binary, sketch binary"
)
_SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(TEXT_BLOCK_BYTES)
}
# Minimum size assumed for each set when sizing blocks, which also bounds the number of sets per block.
_MIN_LOAD = 512
_NO_CORE = -1


def find_similarity_classes(
    documents: DataFrame,
    search: SimilaritySearchConfig = SimilaritySearchConfig(),
    shingle_words: int = 5,
    block_shingles: int = 2**18,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for every input row.

    Two rows are linked if the Jaccard similarity of their shingles is at least ``search.threshold``. ``n_links``
    counts a row's links, including those to identical texts and duplicate rows. A class is a connected component,
    identified by its smallest ``doc_id``. A text shorter than ``shingle_words`` words is treated as one shingle.
    A text that is null or has no words has no links and forms a singleton class.
    """
    classes = _assign_classes(documents, search, shingle_words, block_shingles)
    return classes.select(
        F.col("key.id").alias("doc_id"), F.col("first.id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    search: SimilaritySearchConfig = SimilaritySearchConfig(),
    shingle_words: int = 5,
    block_shingles: int = 2**18,
) -> DataFrame:
    """Keep one unmodified row, with the smallest ``doc_id``, per class (see :func:`find_similarity_classes`)."""
    key_col = unique_column_name()
    classes = _assign_classes(documents, search, shingle_words, block_shingles)
    duplicate_keys = classes.filter("key != first").select(F.col("key").alias(key_col))
    distinct_docs = documents.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    return distinct_docs.join(duplicate_keys.distinct(), key_col, "left_anti").select(
        quote_identifiers(documents.columns)
    )


def _assign_classes(
    documents: DataFrame,
    search: SimilaritySearchConfig,
    width: int,
    block_shingles: int,
) -> DataFrame:
    """Return each row's ``key``, the smallest key in its class as ``first``, and ``n_links``."""
    texts = select_texts(documents).select(document_key().alias("key"), "text")
    with default_settings(documents.sparkSession, _SMALL_ARROW_BATCH_CONF):
        summaries = checkpoint_dataframe(
            texts.mapInArrow(
                partial(_summarize_shingle_sets, width=width), _SUMMARY_SCHEMA
            )
        )
    summary_aggs = (
        F.first(name).alias(name) for name in ("size", "signature", "sketch")
    )
    copies = F.count("*").alias("copies")
    distinct_sets = (
        summaries.filter("size > 0")
        .groupBy("digest")
        .agg(_min_key("key"), copies, *summary_aggs)
    )
    sets = checkpoint_dataframe(
        distinct_sets.withColumn("set_id", F.monotonically_increasing_id())
    )

    links = _find_links(sets, texts, search, width, block_shingles)
    roots = find_component_roots(
        links.filter("set_id != root").withColumnRenamed("set_id", "node")
    ).toDF("set_id", "root")

    linked_sets = checkpoint_dataframe(
        sets.join(
            links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"
        )
        .filter("copies > 1 OR links > 0")
        .join(roots, "set_id", "left")
        .selectExpr(
            "digest",
            "key",
            "coalesce(root, set_id) AS root",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    set_classes = skew_join_aggregate(
        linked_sets.drop("key"),
        linked_sets.groupBy("root").agg(_min_key("first")),
        "root",
    )
    return summaries.join(set_classes, "digest", "left").selectExpr(
        "key", "coalesce(first, key) AS first", "coalesce(n_links, 0) AS n_links"
    )


def _min_key(name: str) -> Column:
    """Return an aggregate expression for the key with the smallest ID, ordering nulls last."""
    return F.min(F.struct(F.isnull("key.id"), "key")).key.alias(name)


def _find_links(
    sets: DataFrame,
    texts: DataFrame,
    search: SimilaritySearchConfig,
    width: int,
    block_shingles: int,
) -> DataFrame:
    """Return rows of ``set_id``, a connected ``root`` (``root <= set_id``), and a partial ``links`` count.

    Candidates with the same minimum cluster leader form a family. Each link is counted in exactly one core or tile.
    """
    members = candidate_clusters(sets, search)
    families = members.groupBy("set_id").agg(F.min("leader").alias("family"))
    families = _partition_families(
        families.join(sets.select("set_id", "key", "copies", "size"), "set_id"),
        block_shingles,
    )
    candidates = checkpoint_dataframe(
        families.join(texts.dropDuplicates(["key"]), "key").drop("key")
    )
    with default_settings(sets.sparkSession, _SMALL_ARROW_BATCH_CONF):
        core_links = find_core_links(
            candidates.filter("parts > 1"), width, search.threshold
        )
    tiles = _build_tiles(members, candidates, core_links, block_shingles)
    compare = partial(_compare_tile_sets, width=width, threshold=search.threshold)
    tile_links = map_groups(
        tiles, ["low", "high"], compare, "set_id bigint, root bigint, links bigint"
    )
    return checkpoint_dataframe(tile_links.unionByName(core_links))


def _partition_families(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each ``family`` into blocks, adding the partition count ``parts`` and each set's ``part``."""
    family_size = F.sum(F.greatest("size", F.lit(_MIN_LOAD)))
    part_counts = sets.groupBy("family").agg(
        F.ceil(family_size / block_shingles).alias("parts")
    )
    return skew_join_aggregate(sets, part_counts, "family").withColumn(
        "part", F.pmod(F.xxhash64("set_id"), "parts")
    )


def _find_block_pairs(cluster_blocks: DataFrame) -> DataFrame:
    """Return the (``block``, ``other``) pairs that share a cluster, excluding pairs within the same core.

    Blocks are joined to a cluster's cores before those are expanded to blocks, so same-core pairs are never generated.
    """
    cluster_key = ["path", "leader"]
    other_blocks = cluster_blocks.withColumnsRenamed(
        {"core": "other_core", "block": "other"}
    )
    block_core_pairs = cluster_blocks.join(
        other_blocks.drop("other").distinct(), cluster_key
    )
    pairs_to_compare = block_core_pairs.filter(
        (F.col("core") == _NO_CORE) | (F.col("core") != F.col("other_core"))
    )
    return (
        pairs_to_compare.join(other_blocks, [*cluster_key, "other_core"])
        .select("block", "other")
        .distinct()
    )


def _build_tiles(
    members: DataFrame,
    candidates: DataFrame,
    core_links: DataFrame,
    block_shingles: int,
) -> DataFrame:
    """Return the texts for each tile. A tile is a single block, or two blocks with sets in a common cluster.

    Each candidate is assigned to one block with others from its family, so a family of near-duplicates is usually a
    single tile. In an oversized family, core and non-core sets are partitioned into separate blocks.
    """
    with_cores = candidates.join(core_links, "set_id", "left").withColumn(
        "core", F.coalesce("root", F.lit(_NO_CORE))
    )
    partitioned = _partition_families(
        with_cores.select(
            "set_id", "size", "core", F.xxhash64("family", "core").alias("family")
        ),
        block_shingles,
    )
    set_blocks = checkpoint_dataframe(
        partitioned.select(
            "set_id", "core", F.xxhash64("family", "part").alias("block")
        )
    )

    cluster_blocks = (
        members.join(set_blocks, "set_id")
        .select("path", "leader", "core", "block")
        .distinct()
    )
    tile_members = candidates.join(
        set_blocks.join(_find_block_pairs(cluster_blocks), "block"), "set_id"
    )
    return tile_members.selectExpr(
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "block <= other AS is_low",
        "set_id",
        "copies",
        "text",
    )


def _summarize_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Compute the digest, size, signature and sketch (one byte per MinHash value) of each text's shingle set."""
    for batch in split_batches(batches, "text", TEXT_BLOCK_BYTES):
        sets = shingle_sets(batch["text"], width)
        signatures = np.concatenate(list(map(signature, sets)))
        bounds = np.arange(len(sets) + 1) * SIGNATURE_LENGTH
        yield pa.record_batch(
            {
                "key": batch["key"],
                "digest": list(map(xxh3_128_digest, sets)),
                "size": list(map(len, sets)),
                "signature": binary_array(signatures, bounds),
                "sketch": binary_array(signatures.astype(np.uint8), bounds),
            }
        )


def _compare_tile_sets(
    rows: pa.RecordBatch, width: int, threshold: float
) -> pa.RecordBatch:
    """For each set with links in a tile, return its linked document count and its component root within that tile."""
    rows = rows.sort_by([(name, "ascending") for name in ("low", "high", "set_id")])
    sets = shingle_sets(rows["text"], width)
    copies = rows["copies"].to_numpy()
    is_low = rows["is_low"].to_numpy(False)
    sizes = np.array(list(map(len, sets)))
    links = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for tile in np.split(
        np.arange(len(rows)),
        run_bounds(rows["low"].to_numpy(), rows["high"].to_numpy())[1:-1],
    ):
        left, right = tile[is_low[tile]], tile[~is_low[tile]]
        intersection_sizes = count_shared_shingles(
            [sets[row] for row in left], [sets[row] for row in right]
        )
        if not len(right):
            right, intersection_sizes = left, np.triu(intersection_sizes, 1)
        is_similar = (
            intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)
            >= threshold
        )
        links[left] += is_similar @ copies[right]
        links[right] += copies[left] @ is_similar
        left_matches, right_matches = is_similar.nonzero()
        roots[tile] = tile[
            find_local_roots(
                len(tile), left[left_matches] - tile[0], right[right_matches] - tile[0]
            )
        ]
    result = pa.record_batch(
        {"set_id": rows["set_id"], "root": rows["set_id"].take(roots), "links": links}
    )
    return result.filter(links > 0)
