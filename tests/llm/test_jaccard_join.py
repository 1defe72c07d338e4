"""Tests that the Chosen Path similarity join finds the same links and clusters as an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from landfall.llm import jaccard_join
from landfall.llm.chosen_paths import SimilaritySearchConfig
from landfall.llm.components import find_component_roots, find_local_roots
from landfall.llm.frames import map_groups
from landfall.llm.jaccard_join import drop_near_duplicates, find_similarity_classes
from landfall.session import create_small_dataframe
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    random_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows


def brute_force_jaccard_clusters(rows, threshold=0.8, width=5):
    doc_words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    shingles = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in doc_words
    ]
    clusters = [{n} for n in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    cluster_ids = [
        min({rows[n][0] for n in members} - {None}, default=None)
        for members in clusters
    ]
    return [
        (row[0], cluster_id, count)
        for row, cluster_id, count in zip(rows, cluster_ids, link_counts, strict=True)
    ]


def edited(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def corpus():
    words = random_text(3, 700).split()
    chain = [" ".join(words[start : start + 104]) for start in range(0, 600, 10)]
    near_duplicates = [
        edited(random_text(1, 150), seed % 4, seed) for seed in range(120)
    ]
    pairs = [
        edited(random_text(seed // 2, 90), seed % 2 * (seed % 3 + 1), seed)
        for seed in range(200, 280)
    ]
    boilerplate = [
        f"{random_text(2, 40)}\n{random_text(seed, 15)}" for seed in range(300, 380)
    ]
    long_text = random_text(4, 60_000)
    texts = [
        *near_duplicates,
        *chain,
        *pairs,
        *boilerplate,
        long_text,
        edited(long_text, 500, 0),
        "one",
        "a  b\tc ",
        "a b c",
    ]
    random.Random(0).shuffle(texts)
    return with_edge_case_rows(texts)


@pytest.mark.parametrize(
    "search, block_shingles",
    [
        (SimilaritySearchConfig(), 2**18),
        (SimilaritySearchConfig(bucket_limit=8), 10_000),
        (SimilaritySearchConfig(threshold=0.5, bucket_limit=32), 2**18),
    ],
    ids=["defaults", "deep splits and many tiles", "low threshold"],
)
def test_links_and_clusters_match_brute_force(spark, search, block_shingles):
    rows = corpus()
    clusters_df = find_similarity_classes(
        documents(spark, rows), search, block_shingles=block_shingles
    )
    assert_same_rows(clusters_df, brute_force_jaccard_clusters(rows, search.threshold))


def test_large_dense_cluster_is_fully_linked_without_tile_comparisons(
    spark, monkeypatch
):
    tile_row_counts = []

    def map_groups_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_spy)
    texts = [edited(random_text(1, 200), 1, seed % 1500) for seed in range(2000)]
    clusters_df = find_similarity_classes(
        documents(spark, enumerate(texts)), block_shingles=2**14
    )
    assert_same_rows(clusters_df, [(n, 0, 1999) for n in range(2000)])
    assert tile_row_counts == [0]


def test_links_within_and_between_dense_clusters_match_brute_force(spark):
    words = random_text(5, 400).split()
    originals = [
        " ".join(words[start : start + 150]) for start in (0, 12, 60, 130, 200)
    ]
    texts = [
        edited(text, seed % 4, seed % 50) for text in originals for seed in range(60)
    ]
    texts += [" ".join(random_text(6, 104).split()[:size]) for size in range(70, 105)]
    rows = with_edge_case_rows(texts)
    assert_same_rows(
        find_similarity_classes(documents(spark, rows), block_shingles=2**13),
        brute_force_jaccard_clusters(rows),
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = [
        " ".join(random_text(seed, 54).split()[:size])
        for seed in range(400)
        for size in (54, 44 - seed % 2)
    ]
    link_counts_df = find_similarity_classes(documents(spark, enumerate(texts))).select(
        "doc_id", "n_links"
    )
    assert_same_rows(link_counts_df, [(n, 1 - n // 2 % 2) for n in range(800)])


def test_lower_recall_target_is_met_with_fewer_runs(spark):
    search = SimilaritySearchConfig(recall=0.8, bucket_limit=1000)
    assert (
        search.runs(1)
        < SimilaritySearchConfig().runs(1)
        < SimilaritySearchConfig().runs(6)
    )
    texts = [
        " ".join(random_text(seed, 54).split()[:size])
        for seed in range(500)
        for size in (54, 44)
    ]
    assert (
        0.75
        < find_similarity_classes(documents(spark, enumerate(texts)), search)
        .filter("n_links = 1")
        .count()
        / 1000
        < 1
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    rows = [
        (5, text),
        (3, edited(text, 1, 0)),
        (None, text),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert_same_rows(
        deduplicated_df,
        [(*rows[n], *CONFLICTING_COLUMN_NAMES) for n in (1, 3, 5, 6, 7)],
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_resolve_shuffled_chain_and_star_to_minimum_node(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *((max(pair), min(pair)) for pair in zip(chain, chain[1:])),
        *((99, n) for n in range(50, 90)),
    ]
    expected = [(n, 0) for n in range(1, 40)] + [(n, 50) for n in [*range(51, 90), 99]]
    assert_same_rows(
        find_component_roots(
            create_small_dataframe(spark, edges, "node bigint, root bigint")
        ),
        expected,
    )
    assert [
        (n, root)
        for n, root in enumerate(find_local_roots(100, *np.array(edges).T))
        if n != root
    ] == expected
