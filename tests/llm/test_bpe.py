"""Tests that BPE encoding matches tiktoken's ids and that decoding restores the original text."""

import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from landfall.llm import bpe, lexicon
from landfall.llm.wordwise import encode_by_word
from landfall.session import create_small_dataframe
from tests.llm.support import (
    documents,
    random_text,
    tokenizer_file,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def ranks(request):
    return bpe.read_ranks(tokenizer_file(request.param))


def expected_ids(ranks, texts):
    encoding = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [
        struct.pack(f"<{len(ids)}I", *ids)
        for ids in (encoding.encode_ordinary(text or "") for text in texts)
    ]


def replayed_ids(ranks, texts):
    merges = bpe._MergeTable.of(ranks)
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    encoded_batches = encode_by_word(
        [batch], lambda words: bpe._encode_words(words, merges)
    )
    return [
        ids
        for encoded_batch in encoded_batches
        for ids in encoded_batch["ids"].to_pylist()
    ]


def test_ids_match_tiktoken_and_decode_to_original_text(spark, ranks):
    rows = with_edge_case_rows(
        [
            random_text(1, 300),
            "a" * 5001,
            "ab" * 999 + " " * 300,
            random_text(2, 300_000),
            "=-" * 64 + "=" * 77,
        ]
    )
    ids = expected_ids(ranks, [text for _, text in rows])
    result_df = bpe.decode(bpe.encode(documents(spark, rows), ranks), ranks)
    assert_same_rows(
        result_df,
        [
            (row[0], packed_ids, (row[1] or "").encode())
            for row, packed_ids in zip(rows, ids, strict=True)
        ],
    )


@pytest.mark.parametrize(
    "lexicon_bytes", [0, 2_000], ids=["no word fits", "some words fit"]
)
def test_lexicon_size_does_not_affect_ids(spark, ranks, lexicon_bytes):
    rows = with_edge_case_rows(
        [f"{random_text(seed, 50)} and so on, and so forth" for seed in range(20)]
    )
    ids = expected_ids(ranks, [text for _, text in rows])
    result_df = bpe.round_trip(documents(spark, rows), ranks, lexicon_bytes)
    assert_same_rows(
        result_df,
        [
            (row[0], packed_ids, (row[1] or "").encode())
            for row, packed_ids in zip(rows, ids, strict=True)
        ],
    )


def test_lexicon_selects_most_frequent_words_across_partitions_within_size_limit(spark):
    counts_df = lexicon.word_counts(
        documents(spark, enumerate(["a b", "a b c", "a", "a d", None]))
    )
    assert_same_rows(counts_df, [("a", 4), (" b", 2), (" c", 1), (" d", 1)])
    assert_same_rows(
        lexicon.select_frequent_words(counts_df, 66), [("a", 4), (" b", 2)]
    )
    assert_same_rows(lexicon.select_frequent_words(counts_df, 67), counts_df)


def test_whitespace_and_symbol_splitting_matches_tiktoken(ranks):
    chars = [
        chr(code_point)
        for code_point in [
            *range(0x250),
            0x1680,
            0x180E,
            *range(0x2000, 0x2065),
            0x3000,
            0xFEFF,
        ]
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([char, char, " ", " ", "\n", "a", "1", "'s", "."], k=40))
        for char in chars
    ]
    assert replayed_ids(ranks, texts) == expected_ids(ranks, texts)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text("ab", min_size=2, max_size=5), min_size=3, max_size=25, unique=True
    ),
    st.lists(st.text("ab", max_size=30), min_size=1, max_size=8),
)
def test_ids_match_tiktoken_for_any_rank_order(tokens, texts):
    """Cover merges that create a lower-ranked pair, which is rare in trained vocabularies."""
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        token.encode(): 256 + n for n, token in enumerate(tokens)
    }
    assert replayed_ids(ranks, texts) == expected_ids(ranks, texts)


def test_batch_without_words_returns_empty_ids(ranks):
    assert replayed_ids(ranks, [None, ""]) == [b"", b""]


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark, ranks):
    result_df = bpe.decode(
        bpe.encode(
            create_small_dataframe(spark, [], "doc_id bigint, text string"), ranks
        ),
        ranks,
    )
    assert result_df.isEmpty()
    assert "Exchange" not in get_physical_plan(result_df)


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark):
    ranks = {b"a": 0, b"c": 2}
    schema = "doc_id bigint, ids binary"
    assert_same_rows(
        bpe.decode(create_small_dataframe(spark, [(1, None)], schema), ranks),
        [(1, None, b"")],
    )
    with pytest.raises(PythonException, match="aren't in the vocabulary"):
        bpe.decode(
            create_small_dataframe(spark, [(1, struct.pack("<I", 1))], schema), ranks
        ).collect()
