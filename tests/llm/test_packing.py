"""Tests that bin completion minimizes the bin count and packed sequences contain every token exactly once."""

import random
import struct
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm import bin_completion, packing
from landfall.session import create_small_dataframe
from tests.llm.support import (
    documents,
    random_text,
    tokenizer_file,
    with_edge_case_rows,
)
from tests.support import assert_same_rows


def min_bin_count(sizes, capacity):
    """Return the optimal bin count using bitmask DP, minimizing (bin count, last bin load) for each subset."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(sizes)):
        transitions = (
            (best[subset ^ 1 << n], size)
            for n, size in enumerate(sizes)
            if subset >> n & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for (n, load), size in transitions
            )
        )
    return best[-1][0]


def assert_valid_packing(bins, sizes, capacity):
    assert Counter(size for bin_items in bins for size in bin_items) == Counter(sizes)
    assert all(0 < sum(bin_items) <= capacity for bin_items in bins)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.integers(1, 30) | st.integers(6, 14), min_size=1, max_size=10),
    st.integers(30, 33),
)
def test_bin_completion_finds_and_proves_optimum(sizes, capacity):
    bins, is_optimal = bin_completion.pack(np.array(sizes), capacity, max_steps=10**6)
    assert_valid_packing(bins, sizes, capacity)
    assert is_optimal and len(bins) == min_bin_count(sizes, capacity)


@pytest.mark.parametrize("seed", range(5))
def test_finds_exact_fit_triples_missed_by_best_fit(seed):
    rng = random.Random(seed)
    pairs = [(rng.randint(380, 480), rng.randint(251, 265)) for _ in range(12)]
    sizes = np.array([size for pair in pairs for size in (*pair, 1000 - sum(pair))])
    assert len(bin_completion.best_fit_decreasing(sizes, 1000)) > 12
    assert len(bin_completion.pack(sizes, 1000, max_steps=10**5).bins) == 12


def test_zero_step_budget_falls_back_to_best_fit():
    sizes = np.array([5, 4, 4, 3, 2, 2])
    assert bin_completion.pack(sizes, 10, max_steps=0) == (
        bin_completion.best_fit_decreasing(sizes, 10),
        False,
    )
    assert len(bin_completion.pack(sizes, 10, max_steps=9).bins) == 2


def test_packed_sequences_preserve_document_tokens_in_order_without_gaps(spark):
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    capacity = 64
    boundary_texts = [" a" * (capacity - 1), " a" * capacity, " a" * (2 * capacity - 1)]
    rows = with_edge_case_rows(
        [
            *(random_text(seed, seed % 40) for seed in range(1, 150)),
            *boundary_texts,
            random_text(0, 20_000),
        ]
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -capacity))):
            chunk = token_ids[max(end - capacity, 0) : end]
            expected.append(
                (
                    doc_id,
                    piece,
                    end - len(chunk),
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )

    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(documents(spark, rows), tokenizer_path, capacity),
        capacity,
        shard_pieces=90,
    )
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
            == piece.ids
        )
    assert all(
        len(row.ids) == 4 * row.length <= 4 * capacity for row in sequences.values()
    )
    best_fit_bins = bin_completion.best_fit_decreasing(
        np.array([row[3] for row in expected]), capacity
    )
    assert len(sequences) <= len(best_fit_bins) + 3


def test_invalid_length_pieces_get_null_offsets_and_extra_columns_are_preserved(spark):
    pieces_df = create_small_dataframe(
        spark,
        [(4, "a", 9)] * 2 + [(None, "b", 9), (0, "c", 9), (9, "d", 9)],
        "length int, serial string, offset int",
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=8)
    assert_same_rows(
        packed_df.drop("sequence_id"),
        [(4, "a", 0), (4, "a", 4), (None, "b", None), (0, "c", None), (9, "d", None)],
    )


def test_empty_input_produces_no_sequences(spark):
    pieces_df = packing.tokenize_into_pieces(
        documents(spark, []), tokenizer_file("byte_bpe_50k.json")
    )
    assert packing.assemble_sequences(packing.pack_pieces(pieces_df)).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        packing.tokenize_into_pieces(
            documents(spark, []), tokenizer_file("word_bpe_49k.json")
        )
