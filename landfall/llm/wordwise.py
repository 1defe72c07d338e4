"""Tokenize batches of text by encoding each distinct word once, since most words in a batch are repeats."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from landfall.llm.batches import (
    binary_array,
    split_batches,
    sizes_to_bounds,
    byte_view,
    concat_parts,
    slices_by_size,
)

ID_TYPE = np.dtype("<u4")
IDS_SCHEMA = "doc_id bigint, ids binary"
WORD_BLOCK_BYTES = 2**21

_TEXT_BLOCK_BYTES = 2**20


def encode_by_word(
    batches: Iterable[pa.RecordBatch], encode_words: Callable[[pa.Array], pa.Array]
) -> Iterator[pa.RecordBatch]:
    """Tokenize batches of ``doc_id`` and ``text`` into ``doc_id`` and ``ids``, packed as ``ID_TYPE``.

    ``encode_words`` receives each distinct word in a batch once, including its leading whitespace, and
    returns its packed token IDs. The result is exact for tokenizers with the standard byte-level
    pre-tokenization pattern, since each word consists of one or more complete matches of that pattern.
    """
    for batch in filter(len, batches):
        blocks = list(split_batches([batch], "text", _TEXT_BLOCK_BYTES))
        word_indices, distinct_words, text_bounds = _dictionary_encode_words(
            [block["text"] for block in blocks]
        )
        encoded = [
            encode_words(distinct_words[word_slice])
            for word_slice in slices_by_size(distinct_words, WORD_BLOCK_BYTES)
        ]
        token_ids = pa.concat_arrays([pa.array([], pa.binary()), *encoded])
        block_offsets = sizes_to_bounds([bounds[-1] for bounds in text_bounds])[:-1]
        for block, bounds, offset in zip(
            blocks, text_bounds, block_offsets, strict=True
        ):
            ids_by_word = token_ids.take(
                word_indices.slice(offset, bounds[-1]).combine_chunks()
            )
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "ids": concat_parts(ids_by_word, bounds)}
            )


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each distinct ``word`` and its count (``uses``) per batch, splitting ``text`` like :func:`encode_by_word`."""
    for batch in filter(len, batches):
        word_indices, distinct_words, _ = _dictionary_encode_words(
            [
                block["text"]
                for block in split_batches([batch], "text", _TEXT_BLOCK_BYTES)
            ]
        )
        yield pa.record_batch(
            {"word": distinct_words, "uses": np.bincount(word_indices.to_numpy())}
        )


def _dictionary_encode_words(
    text_blocks: list[pa.Array],
) -> tuple[pa.ChunkedArray, pa.Array, tuple[np.ndarray, ...]]:
    """Return each word's dictionary index, the dictionary, and each block's text boundaries as word offsets."""
    words, text_bounds = zip(*map(_split_words, text_blocks), strict=True)
    chunks = pa.chunked_array(words).dictionary_encode().chunks
    distinct_words = chunks[-1].dictionary if chunks else pa.array([], pa.string())
    return (
        pa.chunked_array([chunk.indices for chunk in chunks], pa.int32()),
        distinct_words,
        text_bounds,
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where simple byte checks guarantee that the pre-tokenization pattern would also split."""
    data, text_bounds = byte_view(texts)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    ends_non_whitespace = (data > 0x20) & (data < 0x7F)
    is_digit_or_punct = ends_non_whitespace & ~is_letter
    is_line_feed = data == 0x0A
    # Two-byte UTF-8 characters from U+00C0 onward are never whitespace.
    ends_non_whitespace[1:] |= data[:-1] >= 0xC3

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_non_whitespace[:-1] & (
        (data[1:] == 0x20) | is_line_feed[1:]
    )
    is_boundary[1:-1] |= is_boundary[:-2] & is_line_feed[:-1] & is_letter[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_digit_or_punct[1:]
    is_boundary[text_bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    return binary_array(data, word_bounds).view(pa.string()), np.searchsorted(
        word_bounds, text_bounds
    )
